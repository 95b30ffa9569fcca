-- Deduplicated files whose suffix matches only with ASCII case folded, per extension.
WITH kept AS (
    SELECT path FROM (
        SELECT path, row_number() OVER (PARTITION BY id ORDER BY path DESC, repo_name ASC) AS rk FROM repo_files
    ) t WHERE rk = 1
)
SELECT regexp_extract(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
                      '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$', 1) AS extension,
       count(*)::BIGINT AS n_files
FROM kept
WHERE regexp_matches(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$')
  AND NOT regexp_matches(path, '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$')
GROUP BY 1
