WITH held AS (SELECT DISTINCT repo_name, id FROM repo_files),
shared AS (
  SELECT a.repo_name, b.repo_name AS other, count(*) AS n
  FROM held a JOIN held b ON a.id = b.id AND a.repo_name <> b.repo_name
  GROUP BY ALL
),
best AS (SELECT * FROM shared QUALIFY row_number() OVER (PARTITION BY repo_name ORDER BY n DESC, other) = 1)
SELECT s.repo_name, s.n_ids, b.other AS closest_repo, coalesce(b.n, 0) AS n_shared
FROM (SELECT repo_name, count(*) AS n_ids FROM held GROUP BY repo_name) s LEFT JOIN best b USING (repo_name)
