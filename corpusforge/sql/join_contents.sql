-- Every file row with its blob row.
SELECT f.repo_name, f.path, f.id, c.content, c."binary", c.size
FROM repo_files f JOIN repo_contents c ON f.id = c.id
