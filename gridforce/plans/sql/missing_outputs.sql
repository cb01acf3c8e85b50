-- missing_outputs: reference statement over the tables as views, default parameters.
WITH year_items AS (
    SELECT request_id, trim(unnest(string_split(years, ','))) AS item FROM backfill_requests
),
year_checks AS (
    SELECT request_id,
           bool_and(regexp_full_match(item, '[0-9]{4}')
                    OR (regexp_full_match(item, '[0-9]{4}\s*-\s*[0-9]{4}')
                        AND TRY_CAST(left(item, 4) AS INTEGER) <= TRY_CAST(right(item, 4) AS INTEGER))) AS years_ok
    FROM year_items GROUP BY request_id
),
var_items AS (
    SELECT request_id, trim(unnest(string_split(variables, ','))) AS item
    FROM backfill_requests WHERE variables IS NOT NULL AND trim(variables) <> ''
),
var_checks AS (
    SELECT request_id, bool_and(item IN ('Tair', 'Qair', 'PSurf', 'Wind', 'SWdown', 'LWdown', 'Precip', 'Rainf', 'Snowf', 'CCover')) AS vars_ok FROM var_items GROUP BY request_id
),
validation AS (
    SELECT r.request_id,
           CASE WHEN r.years IS NULL OR trim(r.years) = '' OR NOT coalesce(y.years_ok, false) THEN 'bad_years'
                WHEN NOT coalesce(v.vars_ok, true) THEN 'bad_variable'
                WHEN trim(r.method) IS NOT NULL AND trim(r.method) <> ''
                     AND trim(r.method) NOT IN ('conservative', 'bilinear', 'block_mean_2x2') THEN 'bad_method'
                WHEN r.lat_order IS NOT NULL AND r.lat_order NOT IN ('ascending', 'descending') THEN 'bad_lat_order'
           END AS reason
    FROM backfill_requests r
    LEFT JOIN year_checks y ON y.request_id = r.request_id
    LEFT JOIN var_checks v ON v.request_id = r.request_id
),
valid AS (
    SELECT r.* FROM backfill_requests r JOIN validation v ON v.request_id = r.request_id WHERE v.reason IS NULL
),
ws_years AS (
    SELECT DISTINCT request_id,
           CAST(unnest(generate_series(CAST(left(item, 4) AS INTEGER), CAST(right(item, 4) AS INTEGER))) AS INTEGER) AS year
    FROM (SELECT request_id, trim(unnest(string_split(years, ','))) AS item FROM valid)
),
ws_vars AS (
    SELECT DISTINCT request_id, variable FROM (
        SELECT request_id, trim(unnest(string_split(variables, ','))) AS variable
        FROM valid WHERE variables IS NOT NULL AND trim(variables) <> ''
        UNION ALL
        SELECT request_id, unnest(['Tair', 'Qair', 'PSurf', 'Wind', 'SWdown', 'LWdown', 'Precip', 'Rainf', 'Snowf', 'CCover']) AS variable
        FROM valid WHERE variables IS NULL OR trim(variables) = ''
    )
),
work_set AS (
    SELECT y.request_id, y.year, v.variable FROM ws_years y JOIN ws_vars v ON v.request_id = y.request_id
),
latest AS (
    SELECT *, count(*) OVER (PARTITION BY stage, year, variable) AS attempts,
           max(CASE WHEN status = 'committed' THEN write_id END) OVER (PARTITION BY stage, year, variable) AS latest_id
    FROM output_log
),
published AS (
    SELECT stage, year, variable, write_id, units, n_rows, method, written_at, attempts
    FROM latest WHERE status = 'committed' AND write_id = latest_id
),
flags AS (
    SELECT year, variable, bool_or(stage = 'stage1') AS has_stage1, bool_or(stage = 'final') AS has_final
    FROM published GROUP BY year, variable
),
plan AS (
    SELECT w.request_id, w.year, w.variable,
           coalesce(f.has_stage1, false) AS has_stage1, coalesce(f.has_final, false) AS has_final,
           r.overwrite
    FROM work_set w JOIN backfill_requests r ON r.request_id = w.request_id
    LEFT JOIN flags f ON f.year = w.year AND f.variable = w.variable
)
SELECT request_id, count(*) AS pairs,
       count(*) FILTER (WHERE overwrite OR NOT has_final) AS scheduled,
       count(*) FILTER (WHERE NOT (overwrite OR NOT has_final)) AS skipped
FROM plan GROUP BY request_id
