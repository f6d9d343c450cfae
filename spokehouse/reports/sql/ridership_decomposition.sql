WITH trended AS (
    SELECT
        *,
        (
            sum(total_trips) OVER (in_time ROWS BETWEEN 5 PRECEDING AND 5 FOLLOWING)
            + lag(total_trips, 6) OVER in_time / 2 + lead(total_trips, 6) OVER in_time / 2
        ) / 12 AS trend
    FROM ${feed_month_series}
    WINDOW in_time AS (PARTITION BY feed ORDER BY year, month)
), seasonal AS (
    SELECT *, avg(total_trips / nullif(trend, 0)) OVER (PARTITION BY feed, month) AS seasonal_factor FROM trended
)
SELECT *, total_trips / nullif(trend * seasonal_factor, 0) AS remainder FROM seasonal
