-- Catalog blob ids listed two or more times.
SELECT blob_id, any_value(language) AS language, any_value(repo_name) AS repo_name, any_value(path) AS path,
       count(*)::BIGINT AS copies
FROM file_catalog GROUP BY blob_id HAVING count(*) >= 2
