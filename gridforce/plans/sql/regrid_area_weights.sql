-- Covered area and coverage fraction per area and 0.5 degree target cell.
WITH nodes AS (
    SELECT DISTINCT area_id, latitude, ((longitude % 360) + 360) % 360 AS longitude FROM area_values
    WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND area_id IS NOT NULL
),
gaps AS (
    SELECT area_id, latitude - lag(latitude) OVER (PARTITION BY area_id ORDER BY latitude) AS gap
    FROM (SELECT DISTINCT area_id, latitude FROM nodes)
),
spacing AS (SELECT area_id, min(gap) / 2 AS half FROM gaps WHERE gap IS NOT NULL GROUP BY area_id),
lat_cells AS (SELECT -90 + j * 0.5 AS lower, -89.5 + j * 0.5 AS upper FROM range(360) t(j)),
-- Three turns of longitude, so that a node across longitude 0 meets both of its sides.
lon_cells AS (SELECT i * 0.5 AS lower, (i + 1) * 0.5 AS upper, (((i % 720) + 720) % 720) * 0.5 + 0.25 AS lon FROM range(-720, 1440) t(i)),
shared AS (
    SELECT n.area_id, (a.lower + a.upper) / 2 AS lat, o.lon, a.lower AS cell_lower, a.upper AS cell_upper,
           (sin(radians(least(a.upper, n.latitude + half))) - sin(radians(greatest(a.lower, n.latitude - half))))
           * (least(o.upper, n.longitude + half) - greatest(o.lower, n.longitude - half)) AS area
    FROM nodes n JOIN spacing USING (area_id)
    JOIN lat_cells a ON n.latitude + half > a.lower + 1e-9 AND n.latitude - half < a.upper - 1e-9
    JOIN lon_cells o ON n.longitude + half > o.lower + 1e-9 AND n.longitude - half < o.upper - 1e-9
)
SELECT area_id, lat::DOUBLE AS lat, lon::DOUBLE AS lon, count(*) AS nodes, sum(area) AS covered_area,
       (sin(radians(cell_upper)) - sin(radians(cell_lower))) * 0.5 AS cell_area,
       sum(area) / ((sin(radians(cell_upper)) - sin(radians(cell_lower))) * 0.5) AS fraction
FROM shared GROUP BY area_id, lat, lon, cell_lower, cell_upper
