WITH RECURSIVE exchanges AS MATERIALIZED (
    SELECT station_id, partner, count(*) AS counted, (sum(count(*)) OVER (PARTITION BY station_id))::BIGINT AS traffic
    FROM (
        SELECT unnest([start_station_id, end_station_id]) AS station_id, unnest([end_station_id, start_station_id]) AS partner
        FROM trips
        WHERE start_station_id <> end_station_id
    )
    GROUP BY station_id, partner
), links AS MATERIALIZED (
    SELECT forth.station_id, forth.partner
    FROM exchanges AS forth JOIN exchanges AS back ON back.station_id = forth.partner AND back.partner = forth.station_id
    WHERE 20 * forth.counted >= greatest(forth.traffic, back.traffic)
), reached AS (
    SELECT station_id, traffic, station_id AS member FROM exchanges
    UNION
    SELECT reached.station_id, traffic, partner FROM reached JOIN links ON links.station_id = member
)
SELECT station_id, traffic, min(member) AS community_id, count(*) AS community_size FROM reached GROUP BY ALL
