SELECT
    feed, year, count(*)::INT AS months_present,
    first(month ORDER BY counted DESC, month) AS peak_month, max(counted) AS peak_trips,
    first(season ORDER BY counted DESC, month) AS peak_season,
    first(month ORDER BY counted, month) AS trough_month, min(counted) AS trough_trips,
    first(season ORDER BY counted, month) AS trough_season
FROM (SELECT feed, year, month, season, count(*) AS counted FROM ${described_trips} GROUP BY ALL)
GROUP BY feed, year
