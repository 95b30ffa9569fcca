-- One file per blob id: greatest path, ties to the smallest repository name.
SELECT id, repo_name, path
FROM (
    SELECT id, repo_name, path,
           row_number() OVER (PARTITION BY id ORDER BY path DESC, repo_name ASC) AS rk
    FROM repo_files
) t
WHERE rk = 1
