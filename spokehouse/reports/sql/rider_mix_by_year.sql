WITH counts AS (
    SELECT year, rider_type, count(*) AS total_trips FROM ${described_trips} WHERE rider_type IS NOT NULL GROUP BY ALL
)
SELECT
    this.*,
    this.total_trips / sum(this.total_trips) OVER (PARTITION BY this.year) AS share,
    this.total_trips / earlier.total_trips - 1 AS yoy_growth
FROM counts AS this
LEFT JOIN counts AS earlier ON earlier.rider_type = this.rider_type AND earlier.year = this.year - 1
