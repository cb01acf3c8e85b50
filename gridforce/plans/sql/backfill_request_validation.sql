-- backfill_request_validation: reference statement over the tables as views, default parameters.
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
)
SELECT request_id, reason IS NULL AS valid, reason FROM validation
