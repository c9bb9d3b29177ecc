-- Exclusive end offset and distinct offsets of every topic partition of both logs.
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records
FROM (SELECT topic, "partition", "offset" FROM envelope_log
      UNION ALL SELECT topic, "partition", "offset" FROM record_log)
GROUP BY topic, "partition"
