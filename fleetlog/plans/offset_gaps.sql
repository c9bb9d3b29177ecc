-- Missing and repeated offsets per topic partition of both logs.
SELECT topic, "partition", min("offset") AS min_offset, max("offset") AS max_offset,
       count(DISTINCT "offset") AS records,
       max("offset") - min("offset") + 1 - count(DISTINCT "offset") AS missing,
       count(*) - count(DISTINCT "offset") AS duplicated
FROM (SELECT topic, "partition", "offset" FROM envelope_log
      UNION ALL SELECT topic, "partition", "offset" FROM record_log)
GROUP BY topic, "partition"
