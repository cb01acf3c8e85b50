-- conservative_weights: reference statement over the tables as views, default parameters
-- (target step twice the source spacing).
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
nodes AS (SELECT DISTINCT latitude, longitude FROM decoded_ok),
axes AS (
    SELECT min(latitude) AS lat0, (max(latitude) - min(latitude)) / (count(DISTINCT latitude) - 1) AS s,
           min(longitude) AS lon0, count(DISTINCT latitude) AS n_lat, count(DISTINCT longitude) AS n_lon
    FROM nodes
),
grid AS (SELECT *, 2 * s AS t, CAST(round(180 / (2 * s)) AS INTEGER) AS nj, CAST(round(360 / (2 * s)) AS INTEGER) AS ni FROM axes),
src_lat AS (
    SELECT lat0 + k * s AS c, greatest(lat0 + k * s - s / 2, -90.0) AS lo, least(lat0 + k * s + s / 2, 90.0) AS hi, t, nj
    FROM grid, (SELECT unnest(generate_series(0, 4000)) AS k) kk WHERE k < n_lat
),
lat_w AS (
    SELECT c AS src, -90 + t / 2 + t * jt AS lat,
           sin(radians(least(hi, -90 + t * (jt + 1)))) - sin(radians(greatest(lo, -90 + t * jt))) AS w
    FROM src_lat, (SELECT unnest(generate_series(0, 2000)) AS jt) jj
    WHERE jt < nj AND least(hi, -90 + t * (jt + 1)) - greatest(lo, -90 + t * jt) > 1e-9 * t
),
src_lon AS (
    SELECT lon0 + k * s AS c, lon0 + k * s - s / 2 AS lo, lon0 + k * s + s / 2 AS hi, t, ni
    FROM grid, (SELECT unnest(generate_series(0, 8000)) AS k) kk WHERE k < n_lon
),
lon_w AS (
    SELECT c AS src, t / 2 + t * it AS lon,
           sum(greatest(least(hi + sh, t * (it + 1)) - greatest(lo + sh, t * it), 0)) AS w
    FROM src_lon, (SELECT unnest(generate_series(0, 4000)) AS it) ii, (VALUES (-360.0), (0.0), (360.0)) v(sh)
    WHERE it < ni
    GROUP BY c, t, it
    HAVING sum(greatest(least(hi + sh, t * (it + 1)) - greatest(lo + sh, t * it), 0)) > 1e-9 * t
)
SELECT n.latitude AS src_lat, n.longitude AS src_lon, a.lat, b.lon, a.w AS w_lat, b.w AS w_lon, a.w * b.w AS weight
FROM nodes n JOIN lat_w a ON a.src = n.latitude JOIN lon_w b ON b.src = n.longitude
