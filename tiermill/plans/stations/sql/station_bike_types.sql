WITH documents AS (
    SELECT poll_id, fetched_at, CASE WHEN json_valid(payload) THEN payload::JSON END AS document
    FROM station_status_feed
), entries AS (
    SELECT poll_id, (generate_subscripts(stations, 1) - 1)::INT AS entry_no,
           unnest(stations) AS entry
    FROM (SELECT poll_id, json_extract(document, '$.data.stations[*]') AS stations FROM documents)
)
SELECT poll_id, entry_no, entry ->> 'station_id' AS station_id,
       try_cast(coalesce(types ->> '$.mechanical', (types ->> '$[*].mechanical')[1]) AS INT)
           AS mechanical,
       try_cast(coalesce(types ->> '$.ebike', (types ->> '$[*].ebike')[1]) AS INT) AS ebike,
       entry ->> '$.notice.text' AS notice_text
FROM (SELECT *, entry -> 'num_bikes_available_types' AS types FROM entries)
