-- The newest reading per device and data code, with the device's merged position and profile.
WITH src AS (
    SELECT DISTINCT topic, "partition", "offset", "timestamp", value,
           CASE WHEN json_valid(value) AND json_type(value) = 'OBJECT' THEN value END AS obj
    FROM envelope_log
),
parsed AS (
    SELECT topic, "partition", "offset", "timestamp", value, obj IS NOT NULL AS parsed,
           json_extract_string(obj, '$.type') AS msg_type,
           json_extract_string(obj, '$.data.businessSysId') AS business_sys_id,
           json_extract_string(obj, '$.data.content.msg.instructionType') AS instruction_type,
           json_extract_string(obj, '$.data.content.msg.dataCode') AS data_code,
           json_extract_string(obj, '$.data.content.msg.dataName') AS data_name,
           json_extract_string(obj, '$.data.content.msg.deviceType') AS device_type,
           json_extract_string(obj, '$.data.content.msg.deviceID') AS device_id,
           json_extract_string(obj, '$.data.content.msg.deviceTime') AS device_time,
           json_extract_string(obj, '$.data.content.msg.serviceTime') AS service_time,
           CAST(json_extract(obj, '$.data') AS VARCHAR) AS data_json
    FROM src
),
ts_env AS (
    SELECT *, (device_time IS NULL OR device_time = '' OR device_time = 'null') AS fallback,
           CASE WHEN device_time IS NULL OR device_time = '' OR device_time = 'null'
                THEN service_time ELSE device_time END AS event_text
    FROM parsed WHERE parsed AND lower(msg_type) = 'ts'
),
timed AS (SELECT *, CASE WHEN regexp_full_match(substr(event_text, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(event_text, 1, 19), '%Y-%m-%d %H:%M:%S') END AS event_time FROM ts_env),
accepted AS (
    SELECT *, CAST(event_time AS DATE) AS event_date FROM timed
    WHERE business_sys_id IS NOT NULL AND instruction_type IS NOT NULL AND data_code IS NOT NULL
      AND event_time IS NOT NULL
),
ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY business_sys_id, instruction_type, event_time, data_code
        ORDER BY "timestamp" DESC, "partition" DESC, "offset" DESC) AS rn
    FROM accepted
),
history AS (
    SELECT business_sys_id, instruction_type, event_time, data_code,
       CASE WHEN (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30) BETWEEN 0 AND 9 THEN '00' || (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30)
            WHEN (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30) BETWEEN -9 AND 29 THEN '0' || (((list_sum([ascii(strftime(CAST(event_time AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30)
            ELSE '0error' END || '|'
       || substr(md5(business_sys_id || instruction_type), 1, 8)
       || lpad(CAST(CAST(epoch(event_time) AS BIGINT) AS VARCHAR), 10, '0')
       || substr(md5(data_code), 1, 8) AS row_key,
       data_json, data_name, device_type, device_id, event_date, "timestamp", "partition", "offset"
    FROM ranked WHERE rn = 1
),
newest AS (
    SELECT device_id, data_code, event_time, json_extract_string(data_json, '$.content.msg.value') AS value,
           json_extract_string(data_json, '$.content.msg.unit') AS unit,
           row_number() OVER (PARTITION BY device_id, data_code
               ORDER BY event_time DESC, "timestamp" DESC, "partition" DESC, "offset" DESC) AS nth
    FROM history WHERE device_id <> ''
),
device_places AS (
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
),
device_profiles AS (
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
    SELECT * FROM merged
)
SELECT n.device_id, n.data_code, n.event_time, n.value, n.unit, p.longitude, p.latitude, q.router_id, q.soft_version
FROM newest n LEFT JOIN device_places p USING (device_id) LEFT JOIN device_profiles q USING (device_id)
WHERE n.nth = 1
