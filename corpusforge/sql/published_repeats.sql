-- Published rows occurring two or more times, all 13 columns equal.
SELECT repo_name, file_path, source, num_tokens, count(*)::BIGINT AS copies
FROM published_rows
GROUP BY content, repo_name, file_path, language, extension, license_type, licenses, host_url, source,
         num_tokens, revision_id, commit_date, branch
HAVING count(*) >= 2
