-- Catalog rows of the default languages, tagged with the language asked for.
SELECT blob_id, src_encoding, detected_licenses, license_type, repo_name, path, language, extension,
       branch_name, revision_id, committer_date, language AS requested_language
FROM file_catalog
WHERE language IN ('COBOL', 'REXX', 'RPGLE')
