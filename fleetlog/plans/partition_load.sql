-- Records, share of the topic, key spread and arrival span per topic partition.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", "key", "timestamp" FROM (
        SELECT topic, "partition", "offset", "key", "timestamp" FROM envelope_log
        UNION ALL SELECT topic, "partition", "offset", "key", "timestamp" FROM record_log)
),
p AS (
    SELECT topic, "partition", count(*) AS records, count(*) FILTER (WHERE "key" IS NULL) AS null_keys,
           count(DISTINCT "key") AS distinct_keys, min("timestamp") AS first_arrival, max("timestamp") AS last_arrival
    FROM r GROUP BY topic, "partition"
)
SELECT topic, "partition", records, records / sum(records) OVER (PARTITION BY topic) AS share,
       null_keys, distinct_keys, first_arrival, last_arrival
FROM p
