-- regrid_bilinear: reference statement over the tables as views, default parameters
-- (2023, Tair, target step twice the source spacing).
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
           count(*) FILTER (WHERE short_name = 't2m') AS n_t2m, max(value) FILTER (WHERE short_name = 't2m') AS t2m
    FROM boundary
    WHERE year = 2023 AND short_name IN ('t2m')
    GROUP BY year, time, latitude, longitude
),
field AS (SELECT year, time, latitude, longitude, t2m AS value FROM cells WHERE n_t2m = 1),
-- regular source axes: first coordinate, spacing and node count
ax AS (
    SELECT min(latitude) AS lat0, (max(latitude) - min(latitude)) / (count(DISTINCT latitude) - 1) AS slat,
           count(DISTINCT latitude) AS nlat,
           min(longitude) AS lon0, max(longitude) AS lon_last,
           (max(longitude) - min(longitude)) / (count(DISTINCT longitude) - 1) AS slon,
           count(DISTINCT longitude) AS nlon
    FROM field
),
-- target step: twice the source latitude spacing; centres -90 + t/2 + tJ and t/2 + tI
tg AS (SELECT 2 * slat AS t FROM ax),
tlat AS (SELECT -90 + t / 2 + t * j AS x FROM (SELECT t, unnest(range(0, CAST(round(180 / t) AS BIGINT))) AS j FROM tg)),
tlon AS (SELECT t / 2 + t * i AS x FROM (SELECT t, unnest(range(0, CAST(round(360 / t) AS BIGINT))) AS i FROM tg)),
plat AS (
    SELECT x, nlat AS n, least(floor(p), nlat - 2) AS k, p
    FROM (SELECT x, ax.nlat, CASE WHEN abs(p0 - round(p0)) < 1e-9 THEN round(p0) ELSE p0 END AS p
          FROM (SELECT x, (x - lat0) / slat AS p0 FROM tlat, ax), ax)
),
plon AS (
    SELECT x, nlon AS n, least(floor(p), nlon - 2) AS k, p, lon0, lon_last
    FROM (SELECT x, ax.nlon, ax.lon0, ax.lon_last, CASE WHEN abs(p0 - round(p0)) < 1e-9 THEN round(p0) ELSE p0 END AS p
          FROM (SELECT x, (x - lon0) / slon AS p0 FROM tlon, ax), ax)
),
-- per-axis weights: bracketing nodes x0 <= x < x1 (last interval closed); zero weights dropped
wlat AS (
    SELECT lat, node, w FROM (
        SELECT x AS lat, k AS node, 1 - (p - k) AS w FROM plat WHERE p >= 0 AND p <= n - 1
        UNION ALL
        SELECT x, k + 1, p - k FROM plat WHERE p >= 0 AND p <= n - 1)
    WHERE abs(w) > 1e-9
),
wlon AS (
    SELECT lon, node, w FROM (
        SELECT x AS lon, k AS node, 1 - (p - k) AS w FROM plon WHERE p >= 0 AND p <= n - 1
        UNION ALL
        SELECT x, k + 1, p - k FROM plon WHERE p >= 0 AND p <= n - 1
        -- past either end: the last node pairs with the first shifted by 360 degrees
        UNION ALL
        SELECT x, n - 1, 1 - (CASE WHEN p > n - 1 THEN x - lon_last ELSE x - (lon_last - 360) END) / (lon0 + 360 - lon_last)
        FROM plon WHERE p < 0 OR p > n - 1
        UNION ALL
        SELECT x, 0, (CASE WHEN p > n - 1 THEN x - lon_last ELSE x - (lon_last - 360) END) / (lon0 + 360 - lon_last)
        FROM plon WHERE p < 0 OR p > n - 1)
    WHERE abs(w) > 1e-9
),
nlat_of AS (SELECT lat, count(*) AS m FROM wlat GROUP BY lat),
nlon_of AS (SELECT lon, count(*) AS m FROM wlon GROUP BY lon),
indexed AS (
    SELECT f.year, f.time, CAST(round((f.latitude - ax.lat0) / ax.slat) AS BIGINT) AS jn,
           CAST(round((f.longitude - ax.lon0) / ax.slon) AS BIGINT) AS inode, CAST(f.value AS DOUBLE) AS v
    FROM field f, ax
),
sums AS (
    SELECT d.year, d.time, a.lat, b.lon, count(*) AS cnt, count(d.v) AS nv,
           sum(a.w * b.w * d.v) AS swv, sum(a.w * b.w) AS sw
    FROM indexed d JOIN wlat a ON a.node = d.jn JOIN wlon b ON b.node = d.inode
    GROUP BY d.year, d.time, a.lat, b.lon
)
SELECT s.year, 'Tair' AS variable, s.time, s.lat, s.lon,
       CAST(CASE WHEN s.cnt = p.m * q.m AND s.nv = s.cnt THEN s.swv / s.sw END AS FLOAT) AS value
FROM sums s JOIN nlat_of p ON p.lat = s.lat JOIN nlon_of q ON q.lon = s.lon
