-- decode_cf_time: reference statement over the tables as views, default parameters.
SELECT DISTINCT r.file_id, r.time_value,
       CASE WHEN starts_with(f.time_units, 'hours since 1900-01-01')
            THEN TIMESTAMP '1900-01-01 00:00:00' + to_microseconds(CAST(round(r.time_value * 3600000000) AS BIGINT))
            ELSE TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST(round(r.time_value * 1000000) AS BIGINT))
       END AS time
FROM raw_values r JOIN archive_files f ON f.file_id = r.file_id
WHERE starts_with(f.time_units, 'hours since 1900-01-01') OR starts_with(f.time_units, 'seconds since 1970-01-01')
