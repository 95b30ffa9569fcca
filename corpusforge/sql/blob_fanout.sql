-- File rows, distinct repositories and distinct paths per blob id.
SELECT id, count(*)::BIGINT AS n_rows, count(DISTINCT repo_name)::BIGINT AS n_repos,
       count(DISTINCT path)::BIGINT AS n_paths
FROM repo_files GROUP BY id
