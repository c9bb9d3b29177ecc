-- Resends per topic: distinct records against distinct value texts.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", value FROM (
        SELECT topic, "partition", "offset", value FROM envelope_log
        UNION ALL SELECT topic, "partition", "offset", value FROM record_log)
    WHERE value IS NOT NULL
),
v AS (SELECT topic, value, count(*) AS copies FROM r GROUP BY topic, value)
SELECT topic, sum(copies)::BIGINT AS records, count(*) AS distinct_values, sum(copies)::BIGINT - count(*) AS resent,
       count(*) FILTER (WHERE copies >= 2) AS repeated_values, max(copies) AS max_copies
FROM v GROUP BY topic
