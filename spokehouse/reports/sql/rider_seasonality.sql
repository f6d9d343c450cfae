WITH months AS (
    SELECT rider_type, season, year, month, count(*) AS counted
    FROM ${described_trips}
    WHERE rider_type IS NOT NULL
    GROUP BY ALL
)
SELECT
    rider_type, season, mean_monthly_trips, mean_monthly_trips / overall AS seasonal_index,
    max(mean_monthly_trips) OVER same_type / min(mean_monthly_trips) OVER same_type AS peak_to_trough
FROM (SELECT rider_type, season, avg(counted::DOUBLE) AS mean_monthly_trips FROM months GROUP BY ALL)
JOIN (SELECT rider_type, avg(counted::DOUBLE) AS overall FROM months GROUP BY ALL) USING (rider_type)
WINDOW same_type AS (PARTITION BY rider_type)
