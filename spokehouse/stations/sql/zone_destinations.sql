WITH points AS MATERIALIZED (
    SELECT row_number() OVER () AS point, year, end_lng AS x, end_lat AS y FROM ${described_trips} WHERE end_usable
), edges AS (
    SELECT
        zone_id, boundary[corner].lng AS x1, boundary[corner].lat AS y1,
        boundary[corner % len(boundary) + 1].lng AS x2, boundary[corner % len(boundary) + 1].lat AS y2
    FROM (SELECT *, generate_subscripts(boundary, 1) AS corner FROM postal_zones)
), inside AS (
    SELECT point, zone_id
    FROM points JOIN edges ON y BETWEEN least(y1, y2) AND greatest(y1, y2)
    GROUP BY point, zone_id
    HAVING bool_or(x BETWEEN least(x1, x2) AND greatest(x1, x2) AND (x2 - x1) * (y - y1) = (y2 - y1) * (x - x1))
        OR count(*) FILTER ((y1 > y) <> (y2 > y) AND x < x1 + (y - y1) * (x2 - x1) / nullif(y2 - y1, 0)) % 2 = 1
)
SELECT year, zone_id, zone_name, count(*) AS arrivals, count(*) / sum(count(*)) OVER (PARTITION BY year) AS share
FROM points
LEFT JOIN (SELECT point, min(zone_id) AS zone_id FROM inside GROUP BY point) USING (point)
LEFT JOIN postal_zones USING (zone_id)
GROUP BY year, zone_id, zone_name
