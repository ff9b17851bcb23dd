SELECT upload_id, CAST(count(*) AS BIGINT) AS rows_written FROM upload_rows GROUP BY upload_id
