-- Lower-cased text after the last dot of each distinct path.
SELECT path, CASE WHEN contains(path, '.') THEN lower(regexp_extract(path, '\.([^.]*)$', 1)) ELSE '' END AS extension
FROM (SELECT DISTINCT path FROM repo_files) t
