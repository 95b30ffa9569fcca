-- ISO-8601 commit time per distinct catalog blob id, microseconds only when not zero.
SELECT blob_id,
       strftime(ts, '%Y-%m-%dT%H:%M:%S')
       || CASE WHEN epoch_us(ts) % 1000000 <> 0 THEN '.' || lpad(CAST(epoch_us(ts) % 1000000 AS VARCHAR), 6, '0') ELSE '' END
       AS commit_date
FROM (SELECT blob_id, any_value(committer_date) AS ts FROM file_catalog GROUP BY blob_id) t
