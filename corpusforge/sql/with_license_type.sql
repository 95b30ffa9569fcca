-- License label of each distinct name: permissive key, or contains mit/apache, or starts with bsd.
SELECT license,
       CASE
           WHEN k IS NULL OR k = '' THEN 'no_license'
           WHEN k IN ({permissive_keys}) OR contains(k, 'mit') OR contains(k, 'apache') OR starts_with(k, 'bsd')
               THEN 'permissive'
           ELSE 'no_license'
       END AS license_type
FROM (
    SELECT license, lower(regexp_replace(license, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k
    FROM (SELECT DISTINCT license FROM repo_licenses) d
) t
