-- Every file row with each license row of its repository, NULL when none.
SELECT f.repo_name, f.path, f.id, l.license
FROM repo_files f LEFT JOIN repo_licenses l ON f.repo_name = l.repo_name
