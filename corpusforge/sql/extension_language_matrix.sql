-- Catalog rows per language and normalized extension, with the allow-list decision.
SELECT language, e AS extension, count(*)::BIGINT AS n_rows,
       CASE upper(language)
           WHEN 'COBOL' THEN e IN ('cbl', 'cob', 'cobol', 'cpy', 'ccp', 'wks', 'pco')
           WHEN 'REXX' THEN e IN ('rexx', 'rex', 'rx', 'rxj', 'pprx', 'orx', 'rexg', 'exec')
           WHEN 'RPGLE' THEN e IN ('rpgle', 'sqlrpgle', 'rpg', 'dds')
           ELSE true
       END AS kept
FROM (SELECT language, ltrim(lower(coalesce(extension, '')), '.') AS e FROM file_catalog) t
GROUP BY language, e
