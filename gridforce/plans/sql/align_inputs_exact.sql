-- align_inputs_exact: reference statement over the tables as views, default parameters (2023, Qair).
-- Where the inputs are not aligned the job raises; this statement then returns no rows.
WITH params(position, parameter, short_name) AS (
    VALUES (1, '2m_temperature', 't2m'), (2, '2m_dewpoint_temperature', 'd2m'),
           (3, 'surface_pressure', 'sp'), (4, '10m_u_component_of_wind', 'u10'),
           (5, '10m_v_component_of_wind', 'v10'), (6, 'surface_solar_radiation_downwards', 'ssrd'),
           (7, 'surface_thermal_radiation_downwards', 'strd'), (8, 'total_precipitation', 'tp'),
           (9, 'snowfall', 'sf'), (10, 'total_cloud_cover', 'tcc')
),
named AS (
    SELECT file_id, path,
           regexp_extract(path, '^/archive/reanalysis/(([0-9]{4})/)?reanalysis-single-levels_([^/]+)_([0-9]{4})\.nc$', 2) AS folder,
           regexp_extract(path, '^/archive/reanalysis/(([0-9]{4})/)?reanalysis-single-levels_([^/]+)_([0-9]{4})\.nc$', 3) AS parameter,
           regexp_extract(path, '^/archive/reanalysis/(([0-9]{4})/)?reanalysis-single-levels_([^/]+)_([0-9]{4})\.nc$', 4) AS year_text
    FROM archive_files
    WHERE regexp_full_match(path, '^/archive/reanalysis/([0-9]{4}/)?reanalysis-single-levels_[^/]+_[0-9]{4}\.nc$')
),
matched AS (
    SELECT n.file_id, n.path, n.parameter, p.short_name, CAST(n.year_text AS INTEGER) AS year,
           CASE WHEN n.folder = '' THEN 0 ELSE 1 END AS priority
    FROM named n JOIN params p ON p.parameter = n.parameter
    WHERE n.folder = '' OR n.folder = n.year_text
),
catalog AS (
    SELECT parameter, year, short_name, file_id, path, CAST(copies AS INTEGER) AS copies
    FROM (SELECT *, row_number() OVER (PARTITION BY parameter, year ORDER BY priority, file_id) AS rn,
                 count(*) OVER (PARTITION BY parameter, year) AS copies
          FROM matched)
    WHERE rn = 1
),
decoded AS (
    SELECT DISTINCT c.short_name, c.year AS file_year,
           CASE WHEN starts_with(f.time_units, 'hours since 1900-01-01')
                THEN TIMESTAMP '1900-01-01 00:00:00' + to_microseconds(CAST(round(r.time_value * 3600000000) AS BIGINT))
                WHEN starts_with(f.time_units, 'seconds since 1970-01-01')
                THEN TIMESTAMP '1970-01-01 00:00:00' + to_microseconds(CAST(round(r.time_value * 1000000) AS BIGINT))
           END AS time,
           r.latitude,
           abs(((r.longitude % 360.0) + 360.0) % 360.0) AS longitude,
           CASE WHEN r.packed IS NULL OR r.packed = f.fill_value THEN NULL
                ELSE CAST(r.packed * f.scale_factor + f.add_offset AS FLOAT) END AS value
    FROM raw_values r
    JOIN catalog c ON c.file_id = r.file_id
    JOIN archive_files f ON f.file_id = r.file_id
),
decoded_ok AS (
    SELECT * FROM decoded WHERE time IS NOT NULL
),
boundary AS (
    SELECT file_year AS year, short_name, time, latitude, longitude, value
    FROM decoded_ok WHERE year(time) = file_year
    UNION ALL
    SELECT file_year - 1 AS year, short_name, time, latitude, longitude, value
    FROM decoded_ok WHERE time = make_timestamp(file_year, 1, 1, 0, 0, 0)
),
cells AS (
    SELECT year, time, latitude, longitude,
           count(*) FILTER (WHERE short_name = 'd2m') AS n_d2m, max(value) FILTER (WHERE short_name = 'd2m') AS d2m,
           count(*) FILTER (WHERE short_name = 'sp') AS n_sp, max(value) FILTER (WHERE short_name = 'sp') AS sp
    FROM boundary
    WHERE year = 2023 AND short_name IN ('d2m', 'sp')
    GROUP BY year, time, latitude, longitude
)
SELECT year, time, latitude, longitude, d2m AS a_value, sp AS b_value
FROM cells
WHERE NOT EXISTS (SELECT 1 FROM cells WHERE n_d2m <> 1 OR n_sp <> 1)
