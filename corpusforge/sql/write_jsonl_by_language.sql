-- Written as one JSONL output per language and read back: the published rows, unchanged.
SELECT content, repo_name, file_path, language, extension, license_type, licenses, host_url, source,
       num_tokens, revision_id, commit_date, branch
FROM published_rows
