-- Per device: lag of its clock behind the platform clock, min, max and lower median.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value FROM record_log
),
f AS (
    SELECT *, string_split(value, '|') AS p FROM r
),
typed AS (
    SELECT topic, "partition", "offset", "timestamp", value, p, len(p) AS n, p[14] AS device_id,
           coalesce(lower(p[6]) = 'devicemsg', false) AS is_msg,
           CASE WHEN regexp_full_match(substr(p[8], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(p[8], 1, 19), '%Y-%m-%d %H:%M:%S') END AS device_time,
           CASE WHEN regexp_full_match(substr(p[9], 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(p[9], 1, 19), '%Y-%m-%d %H:%M:%S') END AS service_time,
           TRY_CAST(p[12] AS DOUBLE) AS longitude, TRY_CAST(p[13] AS DOUBLE) AS latitude,
           p[3] AS device_type, p[11] AS router_id, p[10] AS router_type,
           CASE WHEN json_valid(p[7]) AND json_type(p[7]) = 'OBJECT' THEN p[7] END AS payload
    FROM f
),
positions AS (
    SELECT * FROM typed WHERE n >= 14 AND device_id <> '' AND device_time IS NOT NULL
),
profiles AS (
    SELECT *, json_extract_string(payload, '$.softVersion') AS soft_version,
           json_extract_string(payload, '$.hardwareVersion') AS hardware_version,
           json_extract_string(payload, '$.deliveryMethod') AS delivery_method,
           json_extract_string(payload, '$.version') AS protocol_version
    FROM typed WHERE is_msg AND n >= 14 AND payload IS NOT NULL AND device_id <> '' AND device_time IS NOT NULL
),
s AS (SELECT device_id, CAST(epoch(service_time) - epoch(device_time) AS BIGINT) AS skew FROM positions WHERE service_time IS NOT NULL)
SELECT device_id, count(*) AS records, min(skew) AS min_skew, max(skew) AS max_skew,
       CAST(quantile_disc(skew, 0.5) AS BIGINT) AS median_skew
FROM s GROUP BY device_id
