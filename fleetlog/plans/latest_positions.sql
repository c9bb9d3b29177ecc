-- Newest accepted position record per device: device time, then arrival.
WITH r AS (
    SELECT topic, "partition", "offset", "timestamp", string_split(value, '|') AS p FROM record_log
),
f AS (
    SELECT *, len(p) AS n, p[14] AS device_id,
           CASE WHEN regexp_full_match(substr(p[8], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(p[8], 1, 19), '%Y-%m-%d %H:%M:%S') END AS device_time,
           CASE WHEN regexp_full_match(substr(p[9], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(p[9], 1, 19), '%Y-%m-%d %H:%M:%S') END AS service_time,
           TRY_CAST(p[12] AS DOUBLE) AS longitude, TRY_CAST(p[13] AS DOUBLE) AS latitude
    FROM r
),
ok AS (SELECT * FROM f WHERE n >= 14 AND device_id <> '' AND device_time IS NOT NULL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
        ORDER BY device_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM ok
)
SELECT device_id, device_time, service_time, longitude, latitude FROM ranked WHERE rn = 1
