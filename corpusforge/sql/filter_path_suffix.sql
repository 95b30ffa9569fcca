-- File rows whose path ends in a dot and a mainframe extension, case-sensitively.
SELECT repo_name, path, id
FROM repo_files
WHERE regexp_matches(path, '\.(jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc)$')
