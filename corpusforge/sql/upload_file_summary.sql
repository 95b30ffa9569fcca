-- Per upload file: lines, accepted suffix, lines that are not one JSON object, object lines without source.
SELECT file_path, count(*)::BIGINT AS n_lines, ends_with(file_path, '.jsonl') AS accepted,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS bad_lines,
       count(*) FILTER (WHERE ok AND NOT list_contains(json_keys(CASE WHEN ok THEN line ELSE '{}' END), 'source'))::BIGINT
           AS no_source
FROM (
    SELECT file_path, line,
           CASE WHEN json_valid(line) THEN json_type(CASE WHEN json_valid(line) THEN line ELSE '{}' END) = 'OBJECT'
                ELSE false END AS ok
    FROM jsonl_uploads
) t
GROUP BY file_path
