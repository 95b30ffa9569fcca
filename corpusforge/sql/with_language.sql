-- Extension and language of each distinct path.
SELECT path, extension,
       CASE
           WHEN ltrim(extension, '.') IN ('jcl', 'job', 'proc', 'prc', 'cntl') THEN 'JCL'
           WHEN ltrim(extension, '.') IN ('pli', 'pl1', 'plinc') THEN 'PL/I'
           WHEN ltrim(extension, '.') IN ('hla', 'hlasm', 'assemble', 'asm') THEN 'HLASM'
           WHEN ltrim(extension, '.') IN ('bms', 'bmc') THEN 'BMS'
           ELSE 'UNKNOWN'
       END AS language
FROM (
    SELECT path, CASE WHEN contains(path, '.') THEN lower(regexp_extract(path, '\.([^.]*)$', 1)) ELSE '' END AS extension
    FROM (SELECT DISTINCT path FROM repo_files) p
) t
