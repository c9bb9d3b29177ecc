-- Fixes and great-circle kilometres per device and day of the later fix.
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
fixes AS (
    SELECT device_id, device_time, longitude, latitude FROM ok
    WHERE longitude BETWEEN -180 AND 180 AND latitude BETWEEN -90 AND 90
    QUALIFY row_number() OVER (PARTITION BY device_id, device_time
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) = 1
),
steps AS (
    SELECT *, lag(longitude) OVER w AS last_longitude, lag(latitude) OVER w AS last_latitude
    FROM fixes WINDOW w AS (PARTITION BY device_id ORDER BY device_time)
)
SELECT device_id, CAST(device_time AS DATE) AS day, count(*) AS fixes,
       coalesce(sum(2 * 6371 * asin(sqrt(
           sin(radians(latitude - last_latitude) / 2) ** 2
           + cos(radians(latitude)) * cos(radians(last_latitude)) * sin(radians(longitude - last_longitude) / 2) ** 2))), 0) AS km
FROM steps GROUP BY 1, 2
