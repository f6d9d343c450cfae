WITH RECURSIVE dense AS MATERIALIZED (
    SELECT floor(end_lat * 512)::INT AS cell_y, floor(end_lng * 512)::INT AS cell_x, count(*) AS arrivals
    FROM ${described_trips}
    WHERE end_usable
    GROUP BY 1, 2
    QUALIFY count(*) >= avg(count(*)) OVER ()
), reached AS (
    SELECT cell_y, cell_x, [cell_y, cell_x] AS origin FROM dense
    UNION
    SELECT dense.cell_y, dense.cell_x, origin
    FROM reached
    JOIN dense ON dense.cell_y BETWEEN reached.cell_y - 1 AND reached.cell_y + 1 AND abs(dense.cell_x - reached.cell_x) <= 1
)
SELECT
    cell_y, cell_x, arrivals, hotspot[1] AS hotspot_y, hotspot[2] AS hotspot_x,
    count(*) OVER (PARTITION BY hotspot) AS hotspot_cells, (sum(arrivals) OVER (PARTITION BY hotspot))::BIGINT AS hotspot_arrivals
FROM dense JOIN (SELECT cell_y, cell_x, min(origin) AS hotspot FROM reached GROUP BY ALL) USING (cell_y, cell_x)
