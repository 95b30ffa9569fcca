-- Stored objects no catalog row names, and repository blobs no file names.
SELECT 'store_object' AS kind, blob_id AS id FROM blob_store
WHERE blob_id NOT IN (SELECT blob_id FROM file_catalog WHERE blob_id IS NOT NULL)
UNION ALL
SELECT 'repo_blob' AS kind, id FROM repo_contents
WHERE id NOT IN (SELECT id FROM repo_files WHERE id IS NOT NULL)
