-- resolve_target: reference statement over the tables as views, default parameters.
WITH lookup(name, target) AS (VALUES ('Tair', 'Tair'), ('Qair', 'Qair'), ('PSurf', 'PSurf'), ('Wind', 'Wind'), ('SWdown', 'SWdown'), ('LWdown', 'LWdown'), ('Precip', 'Precip'), ('Rainf', 'Rainf'), ('Snowf', 'Snowf'), ('CCover', 'CCover'), ('t2m', 'Tair'), ('d2m', 'Qair'), ('sp', 'PSurf'), ('u10', 'Wind'), ('v10', 'Wind'), ('ssrd', 'SWdown'), ('strd', 'LWdown'), ('tp', 'Precip'), ('sf', 'Snowf'), ('tcc', 'CCover')),
listed AS (
    SELECT request_id, CAST(generate_subscripts(string_split(variables, ','), 1) AS INTEGER) AS position,
           trim(unnest(string_split(variables, ','))) AS item
    FROM backfill_requests WHERE variables IS NOT NULL AND trim(variables) <> ''
),
implied AS (
    SELECT request_id, CAST(generate_subscripts(['Tair', 'Qair', 'PSurf', 'Wind', 'SWdown', 'LWdown', 'Precip', 'Rainf', 'Snowf', 'CCover'], 1) AS INTEGER) AS position,
           CAST(NULL AS VARCHAR) AS item, unnest(['Tair', 'Qair', 'PSurf', 'Wind', 'SWdown', 'LWdown', 'Precip', 'Rainf', 'Snowf', 'CCover']) AS target
    FROM backfill_requests WHERE variables IS NULL OR trim(variables) = ''
)
SELECT l.request_id, l.position, l.item, k.target, k.target IS NOT NULL AS known
FROM listed l LEFT JOIN lookup k ON k.name = l.item
UNION ALL
SELECT request_id, position, item, target, true AS known FROM implied
