-- The ledger after the three ingest groups consumed their whole topics.
WITH marks AS (
    SELECT 'ts-history-writer' AS group_id, topic, "partition", max("offset") + 1 AS until_offset
    FROM envelope_log GROUP BY topic, "partition"
    UNION ALL
    SELECT g.group_id, topic, "partition", max("offset") + 1
    FROM record_log, (SELECT 'position-merger' AS group_id UNION ALL SELECT 'profile-merger') g
    GROUP BY g.group_id, topic, "partition"
)
SELECT group_id, topic, "partition", until_offset FROM marks
UNION ALL
SELECT l.group_id, l.topic, l."partition", l.until_offset FROM offset_ledger l
WHERE NOT EXISTS (SELECT 1 FROM marks m WHERE m.group_id = l.group_id AND m.topic = l.topic AND m."partition" = l."partition")
