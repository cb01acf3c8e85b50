-- derive_targets: reference statement over the tables as views, default parameters (2023).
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
           count(*) FILTER (WHERE short_name = 't2m') AS n_t2m, max(value) FILTER (WHERE short_name = 't2m') AS t2m,
           count(*) FILTER (WHERE short_name = 'd2m') AS n_d2m, max(value) FILTER (WHERE short_name = 'd2m') AS d2m,
           count(*) FILTER (WHERE short_name = 'sp') AS n_sp, max(value) FILTER (WHERE short_name = 'sp') AS sp,
           count(*) FILTER (WHERE short_name = 'u10') AS n_u10, max(value) FILTER (WHERE short_name = 'u10') AS u10,
           count(*) FILTER (WHERE short_name = 'v10') AS n_v10, max(value) FILTER (WHERE short_name = 'v10') AS v10,
           count(*) FILTER (WHERE short_name = 'ssrd') AS n_ssrd, max(value) FILTER (WHERE short_name = 'ssrd') AS ssrd,
           count(*) FILTER (WHERE short_name = 'strd') AS n_strd, max(value) FILTER (WHERE short_name = 'strd') AS strd,
           count(*) FILTER (WHERE short_name = 'tp') AS n_tp, max(value) FILTER (WHERE short_name = 'tp') AS tp,
           count(*) FILTER (WHERE short_name = 'sf') AS n_sf, max(value) FILTER (WHERE short_name = 'sf') AS sf,
           count(*) FILTER (WHERE short_name = 'tcc') AS n_tcc, max(value) FILTER (WHERE short_name = 'tcc') AS tcc
    FROM boundary
    WHERE year = 2023 AND short_name IN ('t2m', 'd2m', 'sp', 'u10', 'v10', 'ssrd', 'strd', 'tp', 'sf', 'tcc')
    GROUP BY year, time, latitude, longitude
),
qair AS (
    SELECT year, time, latitude, longitude, CAST(sp AS DOUBLE) AS p,
           611.21 * exp(17.502 * (CAST(d2m AS DOUBLE) - 273.16) / (CAST(d2m AS DOUBLE) - 32.19)) AS e
    FROM cells WHERE n_d2m = 1 AND n_sp = 1
),
qair_q AS (
    SELECT *, CASE WHEN p - (1 - 0.621981) * e > 0 THEN 0.621981 * e / (p - (1 - 0.621981) * e) END AS q FROM qair
),
-- a two-input target is left out when any cell its inputs hold is absent from one or repeated
aligned AS (
    SELECT NOT EXISTS (SELECT 1 FROM cells WHERE (n_d2m > 0 OR n_sp > 0) AND NOT (n_d2m = 1 AND n_sp = 1)) AS qair_ok,
           NOT EXISTS (SELECT 1 FROM cells WHERE (n_u10 > 0 OR n_v10 > 0) AND NOT (n_u10 = 1 AND n_v10 = 1)) AS wind_ok,
           NOT EXISTS (SELECT 1 FROM cells WHERE (n_tp > 0 OR n_sf > 0) AND NOT (n_tp = 1 AND n_sf = 1)) AS rainf_ok
)
SELECT year, 'Tair' AS variable, time, latitude, longitude, t2m AS value FROM cells WHERE n_t2m = 1
UNION ALL
SELECT year, 'Qair', time, latitude, longitude, CAST(CASE WHEN q < 0 THEN 0 ELSE q END AS FLOAT)
FROM qair_q WHERE (SELECT qair_ok FROM aligned)
UNION ALL
SELECT year, 'PSurf', time, latitude, longitude, sp FROM cells WHERE n_sp = 1
UNION ALL
SELECT year, 'Wind', time, latitude, longitude, CAST(sqrt(CAST(u10 AS DOUBLE) * u10 + CAST(v10 AS DOUBLE) * v10) AS FLOAT)
FROM cells WHERE n_u10 = 1 AND n_v10 = 1 AND (SELECT wind_ok FROM aligned)
UNION ALL
SELECT year, 'SWdown', time, latitude, longitude, ssrd FROM cells WHERE n_ssrd = 1
UNION ALL
SELECT year, 'LWdown', time, latitude, longitude, strd FROM cells WHERE n_strd = 1
UNION ALL
SELECT year, 'Precip', time, latitude, longitude, tp FROM cells WHERE n_tp = 1
UNION ALL
SELECT year, 'Rainf', time, latitude, longitude,
       CAST(CASE WHEN CAST(tp AS DOUBLE) - sf > 0 THEN CAST(tp AS DOUBLE) - sf ELSE 0 END AS FLOAT)
FROM cells WHERE n_tp = 1 AND n_sf = 1 AND (SELECT rainf_ok FROM aligned)
UNION ALL
SELECT year, 'Snowf', time, latitude, longitude, sf FROM cells WHERE n_sf = 1
UNION ALL
SELECT year, 'CCover', time, latitude, longitude,
       CAST(CASE WHEN tcc < 0 THEN 0 WHEN tcc > 1 THEN 1 ELSE tcc END AS FLOAT)
FROM cells WHERE n_tcc = 1
