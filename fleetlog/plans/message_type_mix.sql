-- Distinct envelopes per UTC arrival day and lower-cased message type.
WITH r AS (SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM envelope_log)
SELECT CAST(timezone('UTC', "timestamp") AS DATE) AS arrival_day,
       lower(CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT'
                  THEN json_extract_string(value, '$.type') END) AS msg_type,
       count(*) AS messages
FROM r GROUP BY ALL
