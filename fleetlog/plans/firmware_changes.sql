-- Devices whose software version differs between stored and merged profiles.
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
cells AS (
    SELECT table_name, row_key AS device_id,
           max(CASE WHEN qualifier = 'dTime' THEN value END) AS d,
           max(CASE WHEN qualifier = 'sTime' THEN value END) AS s,
           max(CASE WHEN qualifier = 'jingdu' THEN value END) AS lon,
           max(CASE WHEN qualifier = 'weidu' THEN value END) AS lat,
           max(CASE WHEN qualifier = 'dType' THEN value END) AS device_type,
           max(CASE WHEN qualifier = 'routeDevSysIdStr' THEN value END) AS router_id,
           max(CASE WHEN qualifier = 'roteType' THEN value END) AS router_type,
           max(CASE WHEN qualifier = 'softVersion' THEN value END) AS soft_version,
           max(CASE WHEN qualifier = 'hardwareVersion' THEN value END) AS hardware_version,
           max(CASE WHEN qualifier = 'deliveryMethod' THEN value END) AS delivery_method,
           max(CASE WHEN qualifier = 'version' THEN value END) AS protocol_version
    FROM state_cells WHERE family = 'info'
    GROUP BY table_name, row_key
),
stored AS (
    SELECT table_name, device_id, CASE WHEN regexp_full_match(substr(d, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(d, 1, 19), '%Y-%m-%d %H:%M:%S') END AS device_time,
           CASE WHEN regexp_full_match(substr(s, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(s, 1, 19), '%Y-%m-%d %H:%M:%S') END AS service_time,
           TRY_CAST(lon AS DOUBLE) AS longitude, TRY_CAST(lat AS DOUBLE) AS latitude,
           device_type, router_id, router_type, soft_version, hardware_version, delivery_method, protocol_version
    FROM cells
),
candidates AS (
    SELECT device_id, device_time, service_time, longitude, latitude, device_type, router_id, router_type, soft_version, hardware_version, delivery_method, protocol_version, 1 AS src, "timestamp" AS ts, "partition" AS part, "offset" AS off FROM profiles
    UNION ALL
    SELECT device_id, device_time, service_time, longitude, latitude, device_type, router_id, router_type, soft_version, hardware_version, delivery_method, protocol_version, 0, NULL::TIMESTAMPTZ, NULL::INTEGER, NULL::BIGINT FROM stored WHERE table_name = 'device_profile'
),
merged_ranked AS (
    SELECT *, row_number() OVER (PARTITION BY device_id
        ORDER BY (device_time IS NOT NULL) DESC, device_time DESC, src DESC,
                 ts DESC NULLS LAST, part DESC NULLS LAST, off DESC NULLS LAST) AS rn
    FROM candidates
),
merged AS (SELECT device_id, device_time, service_time, longitude, latitude, device_type, router_id, router_type, soft_version, hardware_version, delivery_method, protocol_version FROM merged_ranked WHERE rn = 1)
SELECT c.device_id, c.soft_version AS old_version, m.soft_version AS new_version
FROM cells c JOIN merged m ON m.device_id = c.device_id
WHERE c.table_name = 'device_profile' AND c.soft_version IS DISTINCT FROM m.soft_version
