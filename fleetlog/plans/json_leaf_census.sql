-- JSON leaves per topic, path and type.  Keys must not hold quotes or brackets.
WITH documents AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value AS document FROM envelope_log
    UNION ALL
    SELECT DISTINCT topic, "partition", "offset", "timestamp", split_part(value, '|', 7) FROM record_log
    WHERE lower(split_part(value, '|', 6)) = 'devicemsg'
),
objects AS (
    SELECT * FROM documents
    WHERE CASE WHEN json_valid(document) THEN json_type(document) = 'OBJECT' ELSE false END
),
leaves AS (
    SELECT o.topic, o."partition", o."offset", o."timestamp",
        replace(regexp_replace(regexp_replace(t.fullkey, '\[\d+\]', '[]', 'g'), '^\$\.?', ''), '"', '') AS path,
        CASE t.type WHEN 'VARCHAR' THEN 'string' WHEN 'BOOLEAN' THEN 'boolean' WHEN 'NULL' THEN 'null'
            WHEN 'OBJECT' THEN 'object' WHEN 'ARRAY' THEN 'array' ELSE 'number' END AS type
    FROM objects o, json_tree(o.document) t
    WHERE t.type NOT IN ('OBJECT', 'ARRAY') OR t.value::VARCHAR IN ('{}', '[]')
)
SELECT topic, path, type, count(DISTINCT ("partition", "offset")) AS records, count(*) AS leaves,
    min("timestamp") AS first_seen, max("timestamp") AS last_seen
FROM leaves GROUP BY topic, path, type
