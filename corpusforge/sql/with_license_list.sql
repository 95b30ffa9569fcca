-- Each distinct license name as a one-element list, [] when NULL or empty.
SELECT license, CASE WHEN license IS NULL OR license = '' THEN []::VARCHAR[] ELSE [license] END AS licenses
FROM (SELECT DISTINCT license FROM repo_licenses) d
