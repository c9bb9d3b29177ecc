-- Folding the topic day by day into stored positions equals one merge.
-- then the greatest arrival, and any log row beats the stored row.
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
log_rows AS (
    SELECT device_id, device_time, service_time, longitude, latitude, 1 AS src,
           "timestamp" AS ts, "partition" AS part, "offset" AS off
    FROM f WHERE n >= 14 AND device_id <> '' AND device_time IS NOT NULL
),
cells AS (
    SELECT row_key AS device_id,
           max(CASE WHEN qualifier = 'dTime' THEN value END) AS d,
           max(CASE WHEN qualifier = 'sTime' THEN value END) AS s,
           max(CASE WHEN qualifier = 'jingdu' THEN value END) AS lon,
           max(CASE WHEN qualifier = 'weidu' THEN value END) AS lat
    FROM state_cells WHERE table_name = 'device_position' AND family = 'info'
    GROUP BY row_key
),
stored AS (
    SELECT device_id,
           CASE WHEN regexp_full_match(substr(d, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(d, 1, 19), '%Y-%m-%d %H:%M:%S') END AS device_time,
           CASE WHEN regexp_full_match(substr(s, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
                THEN try_strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S') END AS service_time,
           TRY_CAST(lon AS DOUBLE) AS longitude, TRY_CAST(lat AS DOUBLE) AS latitude,
           0 AS src, NULL::TIMESTAMPTZ AS ts, NULL::INTEGER AS part, NULL::BIGINT AS off
    FROM cells
),
candidates AS (SELECT * FROM log_rows UNION ALL SELECT * FROM stored),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
        ORDER BY (device_time IS NOT NULL) DESC, device_time DESC, src DESC,
                 ts DESC NULLS LAST, part DESC NULLS LAST, off DESC NULLS LAST) AS rn
    FROM candidates
)
SELECT device_id, device_time, service_time, longitude, latitude FROM ranked WHERE rn = 1
