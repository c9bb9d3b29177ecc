-- Lag of each group on every partition of the topics it has ledger rows for.
WITH logs AS (
    SELECT topic, "partition", "offset" FROM envelope_log
    UNION ALL SELECT topic, "partition", "offset" FROM record_log
),
bounds AS (
    SELECT topic, "partition", min("offset") AS first_offset, max("offset") + 1 AS end_offset
    FROM logs GROUP BY topic, "partition"
),
groups AS (SELECT DISTINCT group_id, topic FROM offset_ledger)
SELECT g.group_id, b.topic, b."partition", b.first_offset, b.end_offset, l.until_offset AS committed,
       greatest(b.end_offset - CASE WHEN l.until_offset IS NULL THEN b.first_offset
                                    ELSE greatest(l.until_offset, b.first_offset) END, 0) AS lag
FROM bounds b JOIN groups g ON g.topic = b.topic
LEFT JOIN offset_ledger l ON l.group_id = g.group_id AND l.topic = b.topic AND l."partition" = b."partition"
