-- Starting offset per ingest group and partition: the stored offset when it is not
-- below the partition's first offset, else -2 (earliest).
WITH bounds AS (
    SELECT topic, "partition", min("offset") AS first_offset, 'env' AS src FROM envelope_log GROUP BY topic, "partition"
    UNION ALL
    SELECT topic, "partition", min("offset") AS first_offset, 'rec' AS src FROM record_log GROUP BY topic, "partition"
),
groups AS (
    SELECT 'ts-history-writer' AS group_id, 'env' AS src
    UNION ALL SELECT 'position-merger', 'rec'
    UNION ALL SELECT 'profile-merger', 'rec'
)
SELECT g.group_id, b.topic, b."partition",
       CASE WHEN l.until_offset IS NOT NULL AND l.until_offset >= b.first_offset THEN l.until_offset ELSE -2 END
           AS starting_offset
FROM bounds b JOIN groups g ON g.src = b.src
LEFT JOIN offset_ledger l ON l.group_id = g.group_id AND l.topic = b.topic AND l."partition" = b."partition"
