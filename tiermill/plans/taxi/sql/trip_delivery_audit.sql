WITH timing AS (
    SELECT file_month, count(*) AS row_count,
           count(*) FILTER (tpep_pickup_datetime IS NULL) AS undated,
           count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') < file_month) AS late,
           count(*) FILTER (strftime(tpep_pickup_datetime, '%Y-%m') > file_month) AS future_dated
    FROM taxi_trips
    GROUP BY file_month
), different AS (
    SELECT DISTINCT file_month, row(*COLUMNS(* EXCLUDE file_month)) AS trip FROM taxi_trips
), novelty AS (
    SELECT file_month, count(*) AS trips, count(*) FILTER (file_month > first_file) AS resent
    FROM (SELECT *, min(file_month) OVER (PARTITION BY trip) AS first_file FROM different)
    GROUP BY file_month
)
SELECT timing.*, row_count - trips AS repeated, resent FROM timing JOIN novelty USING (file_month)
