-- Blobs whose content is neither NULL nor empty.
SELECT id, size, "binary" FROM repo_contents WHERE content IS NOT NULL AND content <> ''
