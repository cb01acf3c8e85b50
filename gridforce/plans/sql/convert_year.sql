-- convert_year: reference statement over the tables as views, default parameters (2023, conservative):
-- the targets converted before the first one that cannot be prepared, in final units.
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
),
fieldrows AS (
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
),
-- inputs of each target
inputs(variable, short_name) AS (
    VALUES ('Tair', 't2m'), ('Qair', 'd2m'), ('Qair', 'sp'), ('PSurf', 'sp'), ('Wind', 'u10'), ('Wind', 'v10'), ('SWdown', 'ssrd'), ('LWdown', 'strd'), ('Precip', 'tp'), ('Rainf', 'tp'), ('Rainf', 'sf'), ('Snowf', 'sf'), ('CCover', 'tcc')
),
-- the time-axis gate per input: at least two steps, the last at 1 January of the next year,
-- every gap between consecutive steps one hour
gate_steps AS (SELECT DISTINCT short_name, time FROM boundary WHERE year = 2023),
gate_gaps AS (
    SELECT short_name, time, epoch(time) - epoch(lag(time) OVER (PARTITION BY short_name ORDER BY time)) AS gap
    FROM gate_steps
),
gate AS (
    SELECT short_name,
           count(*) >= 2 AND max(time) = TIMESTAMP '2024-01-01 00:00:00'
           AND coalesce(min(gap) = 3600 AND max(gap) = 3600, false) AS ok
    FROM gate_gaps GROUP BY short_name
),
gate_ok AS (
    SELECT i.variable, count(g.short_name) = count(*) AND bool_and(g.ok) AS ok
    FROM inputs i LEFT JOIN gate g ON g.short_name = i.short_name GROUP BY i.variable
),
-- a target fails when any cell its inputs hold is absent from one of them or repeated
align_ok AS (
    SELECT 'Tair' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_t2m > 1) AS ok
    UNION ALL
    SELECT 'PSurf' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_sp > 1) AS ok
    UNION ALL
    SELECT 'SWdown' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_ssrd > 1) AS ok
    UNION ALL
    SELECT 'LWdown' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_strd > 1) AS ok
    UNION ALL
    SELECT 'Precip' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_tp > 1) AS ok
    UNION ALL
    SELECT 'Snowf' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_sf > 1) AS ok
    UNION ALL
    SELECT 'CCover' AS variable, NOT EXISTS (SELECT 1 FROM cells WHERE n_tcc > 1) AS ok
    UNION ALL
    SELECT 'Qair', (SELECT qair_ok FROM aligned)
    UNION ALL
    SELECT 'Wind', (SELECT wind_ok FROM aligned)
    UNION ALL
    SELECT 'Rainf', (SELECT rainf_ok FROM aligned)
),
-- conversion order; the first target that cannot be prepared stops the year
conversion_order(variable, position) AS (
    VALUES ('Tair', 1), ('Qair', 2), ('PSurf', 3), ('Wind', 4), ('SWdown', 5), ('LWdown', 6),
           ('Precip', 7), ('Rainf', 8), ('Snowf', 9), ('CCover', 10)
),
prepared AS (
    SELECT o.variable, o.position,
           coalesce(g.ok AND a.ok, false) AND EXISTS (SELECT 1 FROM fieldrows f WHERE f.variable = o.variable) AS ok
    FROM conversion_order o
    LEFT JOIN gate_ok g ON g.variable = o.variable
    LEFT JOIN align_ok a ON a.variable = o.variable
),
converted AS (
    SELECT variable FROM prepared
    WHERE position < coalesce((SELECT min(position) FROM prepared WHERE NOT ok), 11)
),
field AS (SELECT * FROM fieldrows WHERE variable IN (SELECT variable FROM converted)),
-- the time step of each variable: its one gap between consecutive steps, 3600 s with fewer than two steps
gaps AS (
    SELECT year, variable,
           epoch(time) - epoch(lag(time) OVER (PARTITION BY year, variable ORDER BY time)) AS gap
    FROM (SELECT DISTINCT year, variable, time FROM field)
),
steps AS (
    SELECT year, variable, CASE WHEN count(gap) = 0 THEN 3600.0 ELSE CAST(max(gap) AS DOUBLE) END AS dt
    FROM gaps GROUP BY year, variable
),
axes AS (
    SELECT min(latitude) AS lat0, (max(latitude) - min(latitude)) / (count(DISTINCT latitude) - 1) AS s,
           min(longitude) AS lon0, count(DISTINCT latitude) AS n_lat, count(DISTINCT longitude) AS n_lon
    FROM field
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
),
n_lat AS (SELECT lat, count(*) AS n FROM lat_w GROUP BY lat),
n_lon AS (SELECT lon, count(*) AS n FROM lon_w GROUP BY lon),
joined AS (
    SELECT f.year, f.variable, f.time, a.lat, b.lon, a.w * b.w AS w, CAST(f.value AS DOUBLE) AS v
    FROM field f JOIN lat_w a ON a.src = f.latitude JOIN lon_w b ON b.src = f.longitude
),
agg AS (
    SELECT year, variable, time, lat, lon, count(*) AS n, count(v) AS nv, sum(w * v) AS swv, sum(w) AS sw
    FROM joined GROUP BY year, variable, time, lat, lon
),
-- rates are computed from the regridded values as stored (float)
regridded AS (
    SELECT g.year, g.variable, g.time, g.lat, g.lon,
           CAST(CAST(CASE WHEN g.n = x.n * y.n AND g.nv = g.n THEN g.swv / g.sw END AS FLOAT) AS DOUBLE) AS value
    FROM agg g JOIN n_lat x ON x.lat = g.lat JOIN n_lon y ON y.lon = g.lon
)
SELECT r.year, r.variable, r.time, r.lat, r.lon,
       CAST(CASE WHEN r.variable IN ('SWdown', 'LWdown') THEN r.value / s.dt
                 WHEN r.variable IN ('Precip', 'Rainf', 'Snowf') THEN 1000.0 * r.value / s.dt
                 WHEN r.variable = 'CCover' THEN CASE WHEN r.value < 0 THEN 0 WHEN r.value > 1 THEN 1 ELSE r.value END
                 WHEN r.variable = 'Qair' THEN CASE WHEN r.value < 0 THEN 0 ELSE r.value END
                 ELSE r.value END AS FLOAT) AS value
FROM regridded r
JOIN steps s ON s.year = r.year AND s.variable = r.variable
