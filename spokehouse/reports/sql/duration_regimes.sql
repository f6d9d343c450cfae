WITH points AS (
    SELECT
        feed, make_date(year, month, 1) AS month_start, avg(band_us) / 1e6 / 60 AS mean,
        row_number() OVER (PARTITION BY feed ORDER BY year, month) AS place, count(*) OVER (PARTITION BY feed) AS places
    FROM ${described_trips}
    WHERE band_us IS NOT NULL
    GROUP BY feed, year, month
), runs AS (
    SELECT
        points.feed, one.place AS first_cut, two.place AS second_cut,
        1 + (points.place > one.place)::INT + (points.place > two.place)::INT AS regime,
        min(points.month_start) AS first_month, max(points.month_start) AS last_month, count(*)::INT AS month_count,
        avg(points.mean) AS mean_duration_min, var_pop(points.mean) * count(*) AS error
    FROM points
    JOIN points AS one ON one.feed = points.feed AND one.place >= 3
    JOIN points AS two ON two.feed = points.feed AND two.place BETWEEN one.place + 3 AND two.places - 3
    GROUP BY 1, 2, 3, 4
)
SELECT feed, regime, first_month, last_month, month_count, mean_duration_min
FROM (SELECT *, round(sum(error) OVER (PARTITION BY feed, first_cut, second_cut), 9) AS total_error FROM runs)
QUALIFY rank() OVER (PARTITION BY feed ORDER BY total_error, first_cut, second_cut) = 1
