-- Blobs whose greatest path fails the suffix test while another of its paths passes.
SELECT id, kept_path, n_passing
FROM (
    SELECT id, max(path) AS kept_path,
           count(DISTINCT CASE WHEN regexp_matches(path, '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$') THEN path END)::BIGINT AS n_passing
    FROM repo_files GROUP BY id
) t
WHERE NOT regexp_matches(kept_path, '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$') AND n_passing > 0
