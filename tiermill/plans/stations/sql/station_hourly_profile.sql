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
)
SELECT station_id, hour(make_timestamp(reported * 1000000))::INT AS report_hour,
       count(*) AS readings, avg(bikes) AS mean_bikes, 100 * avg((bikes = 0)::INT) AS empty_pct,
       100 * avg((docks = 0)::INT) AS full_pct
FROM readings
GROUP BY station_id, report_hour
