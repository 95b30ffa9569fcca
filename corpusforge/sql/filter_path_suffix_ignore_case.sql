-- As filter_path_suffix, with ASCII letter case folded.
SELECT repo_name, path, id
FROM repo_files
WHERE regexp_matches(translate(path, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$')
