WITH documents AS (
    SELECT poll_id, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM station_status_feed
), lists AS (
    SELECT poll_id, try_cast(document ->> 'last_updated' AS BIGINT) AS last_updated,
           json_extract(document, '$.data.stations[*]') AS stations
    FROM documents
), entries AS (
    SELECT poll_id, (generate_subscripts(stations, 1) - 1)::INT AS entry_no, last_updated,
           unnest(stations) AS entry
    FROM lists
)
SELECT poll_id, entry_no, last_updated, entry ->> 'station_id' AS station_id,
       try_cast(entry ->> 'num_bikes_available' AS INT) AS num_bikes_available,
       try_cast(entry ->> 'num_docks_available' AS INT) AS num_docks_available,
       try_cast(entry ->> 'is_installed' AS INT) AS is_installed,
       try_cast(entry ->> 'is_renting' AS INT) AS is_renting,
       try_cast(entry ->> 'last_reported' AS BIGINT) AS last_reported
FROM entries
