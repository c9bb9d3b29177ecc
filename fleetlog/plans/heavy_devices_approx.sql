-- Message keys with more than 1% of all keyed records (exact counts).
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", "key" FROM (
        SELECT topic, "partition", "offset", "key" FROM envelope_log
        UNION ALL SELECT topic, "partition", "offset", "key" FROM record_log)
    WHERE "key" IS NOT NULL
),
c AS (SELECT "key", count(*) AS messages FROM r GROUP BY "key"),
n AS (SELECT count(*) AS total FROM r)
SELECT "key", messages, messages / total AS share FROM c, n WHERE messages > 0.01 * total
