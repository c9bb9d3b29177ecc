-- The ledger after every group in it read each of its topics to the end.
WITH ends AS (
    SELECT topic, "partition", max("offset") + 1 AS until_offset
    FROM (SELECT topic, "partition", "offset" FROM envelope_log UNION ALL SELECT topic, "partition", "offset" FROM record_log)
    GROUP BY topic, "partition"
)
SELECT group_id, topic, "partition", until_offset
FROM (SELECT DISTINCT group_id, topic FROM offset_ledger) JOIN ends USING (topic)
UNION ALL
SELECT group_id, topic, "partition", until_offset FROM offset_ledger
WHERE (topic, "partition") NOT IN (SELECT (topic, "partition") FROM ends)
