-- File rows whose lower-cased text after the last dot is a mainframe extension.
SELECT repo_name, path, id, extension
FROM (
    SELECT repo_name, path, id,
           CASE WHEN contains(path, '.') THEN lower(regexp_extract(path, '\.([^.]*)$', 1)) ELSE '' END AS extension
    FROM repo_files
) t
WHERE regexp_full_match(extension, 'jcl|job|proc|prc|cntl|pli|pl1|plinc|hla|hlasm|assemble|bms|bmc')
