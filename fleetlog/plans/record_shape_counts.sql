-- Distinct records per field count and data-code class.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM record_log
),
s AS (SELECT string_split(value, '|') AS p FROM r)
SELECT CAST(len(p) AS INTEGER) AS field_count, coalesce(lower(p[6]) = 'devicemsg', false) AS is_device_msg,
       count(*) AS records, count(*) FILTER (WHERE len(p) >= 14 AND p[14] = '') AS empty_device_id
FROM s GROUP BY ALL
