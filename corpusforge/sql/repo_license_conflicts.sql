-- Repositories with two or more license rows, their distinct names and number of labels.
SELECT repo_name, count(*)::BIGINT AS n_rows,
       coalesce(list_sort(list_distinct(list(license) FILTER (WHERE license IS NOT NULL))), []::VARCHAR[]) AS licenses,
       count(DISTINCT label)::BIGINT AS n_labels
FROM (
    SELECT repo_name, license,
           CASE
               WHEN k IS NULL OR k = '' THEN 'no_license'
               WHEN k IN ({permissive_keys}) OR contains(k, 'mit') OR contains(k, 'apache') OR starts_with(k, 'bsd')
                   THEN 'permissive'
               ELSE 'no_license'
           END AS label
    FROM (SELECT repo_name, license, lower(regexp_replace(license, '^[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+|[\t-\r\x{1C}-\x{20}\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$', '', 'g')) AS k FROM repo_licenses) s
) t
GROUP BY repo_name
HAVING count(*) >= 2
