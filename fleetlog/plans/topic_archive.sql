-- Distinct records of both logs per topic and UTC arrival day, and the size of their values.
WITH records AS (
    SELECT DISTINCT * FROM (
        SELECT topic, "partition", "offset", "timestamp", value FROM envelope_log
        UNION ALL
        SELECT topic, "partition", "offset", "timestamp", value FROM record_log
    )
)
SELECT topic, CAST("timestamp" AT TIME ZONE 'UTC' AS DATE) AS arrival_day, count(*) AS records,
       count(*) FILTER (WHERE value IS NULL) AS null_values, coalesce(sum(strlen(value)), 0) AS value_bytes
FROM records GROUP BY ALL
