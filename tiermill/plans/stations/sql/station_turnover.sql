WITH documents AS (
    SELECT poll_id, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM station_status_feed
), entries AS (
    SELECT poll_id, generate_subscripts(stations, 1) AS entry_no, unnest(stations) AS entry
    FROM (SELECT poll_id, json_extract(document, '$.data.stations[*]') AS stations FROM documents)
), readings AS (
    SELECT entry ->> 'station_id' AS station_id,
           try_cast(entry ->> 'last_reported' AS BIGINT) AS reported,
           try_cast(entry ->> 'num_bikes_available' AS INT) AS bikes,
           try_cast(entry ->> 'num_docks_available' AS INT) AS docks
    FROM entries
    WHERE station_id IS NOT NULL AND reported IS NOT NULL AND bikes IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY station_id, reported ORDER BY poll_id DESC, entry_no DESC
    ) = 1
), steps AS (
    SELECT station_id, reported, lead(reported) OVER in_time - reported AS gap,
           lead(bikes) OVER in_time - bikes AS change
    FROM readings
    WINDOW in_time AS (PARTITION BY station_id ORDER BY reported)
)
SELECT station_id, count(*) AS readings,
       (max(reported) - min(reported))::BIGINT AS observed_seconds,
       coalesce(sum(-change) FILTER (change < 0), 0)::BIGINT AS bikes_taken,
       coalesce(sum(change) FILTER (change > 0), 0)::BIGINT AS bikes_returned,
       count(*) FILTER (gap > 3600) AS long_gaps
FROM steps
GROUP BY station_id
