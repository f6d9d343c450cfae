SELECT
    season, season_rank, avg_duration_sec, avg_duration_sec / 60 AS avg_duration_min,
    printf('%.1f', round_even(avg_duration_sec / 6, 0) / 10) AS bar_label,
    max(avg_duration_sec / 60) OVER () AS max_duration_min
FROM (VALUES ('Spring', 1), ('Summer', 2), ('Autumn', 3), ('Winter', 4)) AS seasons (season, season_rank)
LEFT JOIN (
    SELECT start_season AS season, avg(band_us) / 1e6 AS avg_duration_sec FROM ${described_trips} GROUP BY start_season
) USING (season)
