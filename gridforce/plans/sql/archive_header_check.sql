-- archive_header_check: reference statement over the tables as views, default parameters.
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
checked AS (
    SELECT c.file_id, c.path,
           coalesce(f.time_name IN ('time', 'valid_time'), false) AS time_ok,
           coalesce(f.lat_name IN ('latitude', 'lat'), false) AS lat_ok,
           coalesce(f.lon_name IN ('longitude', 'lon'), false) AS lon_ok,
           coalesce(f.short_name = c.short_name, false) AS variable_ok,
           f.scale_factor IS NOT NULL AND f.add_offset IS NOT NULL AND f.fill_value IS NOT NULL AS packing_ok,
           coalesce(starts_with(f.time_units, 'hours since 1900-01-01')
                    OR starts_with(f.time_units, 'seconds since 1970-01-01'), false) AS units_known
    FROM catalog c JOIN archive_files f ON f.file_id = c.file_id
)
SELECT *, time_ok AND lat_ok AND lon_ok AND variable_ok AND packing_ok AND units_known AS usable FROM checked
