-- Blobs that are not binary and strictly under 2,000,000 bytes.
SELECT id, size FROM repo_contents WHERE "binary" = false AND size < 2000000
