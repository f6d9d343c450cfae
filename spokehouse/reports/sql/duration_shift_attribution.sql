WITH kinds AS (
    SELECT
        year, CASE WHEN rider_type IN ('member', 'casual') THEN rider_type ELSE 'other' END AS rider,
        isodow(started_at) >= 6 AS is_weekend, count(*) AS trips, avg(band_us) / 6e7 AS mean,
        trips / sum(trips) OVER (PARTITION BY year) AS share
    FROM ${described_trips} WHERE band_us IS NOT NULL GROUP BY 1, 2, 3
), base AS (
    SELECT rider, is_weekend, mean AS base_mean, share AS base_share FROM kinds WHERE year = 2019
), years AS (
    SELECT
        year, sum(trips)::BIGINT AS band_trips, sum(share * mean) AS avg_duration_min,
        (SELECT sum(base_share * base_mean) FROM base) AS base_duration_min,
        coalesce(sum(share * (mean - base_mean)), 0) AS within_effect_min
    FROM kinds LEFT JOIN base USING (rider, is_weekend) WHERE year <> 2019 GROUP BY year
)
SELECT *, avg_duration_min - base_duration_min - within_effect_min AS mix_effect_min
FROM years WHERE base_duration_min IS NOT NULL
