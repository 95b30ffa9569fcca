-- Blob ids whose greatest path is held by two or more repositories.
WITH top AS (SELECT id, max(path) AS path FROM repo_files GROUP BY id)
SELECT f.id, f.path, count(DISTINCT f.repo_name)::BIGINT AS n_repos, min(f.repo_name) AS winner
FROM repo_files f JOIN top t ON f.id = t.id AND f.path = t.path
GROUP BY f.id, f.path
HAVING count(DISTINCT f.repo_name) >= 2
