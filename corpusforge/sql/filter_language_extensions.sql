-- Scanned catalog rows whose normalized extension is on the requested language's list.
SELECT blob_id, language AS requested_language, language, extension
FROM (
    SELECT *, ltrim(lower(coalesce(extension, '')), '.') AS e FROM file_catalog
    WHERE language IN ('COBOL', 'REXX', 'RPGLE')
) t
WHERE (upper(language) = 'COBOL' AND e IN ('cbl', 'cob', 'cobol', 'cpy', 'ccp', 'wks', 'pco'))
   OR (upper(language) = 'REXX' AND e IN ('rexx', 'rex', 'rx', 'rxj', 'pprx', 'orx', 'rexg', 'exec'))
   OR (upper(language) = 'RPGLE' AND e IN ('rpgle', 'sqlrpgle', 'rpg', 'dds'))
