WITH series AS (
    SELECT year, month, season, count(*) AS total_trips, min(year * 12 + month) OVER (PARTITION BY season) AS first_seen
    FROM ${described_trips}
    GROUP BY year, month, season
)
SELECT
    year, month, total_trips, (row_number() OVER (ORDER BY year, month) - 1)::INT AS series_position,
    CASE WHEN month = 1 THEN year::VARCHAR END AS year_tick,
    season,
    CASE season WHEN 'Spring' THEN '#58D68D' WHEN 'Summer' THEN '#F5B041' WHEN 'Autumn' THEN '#AF7AC5' ELSE '#5DADE2' END AS colour,
    dense_rank() OVER (ORDER BY first_seen)::INT AS legend_rank
FROM series
