-- Every distinct record split into its fourteen named fields.
WITH r AS (
    SELECT DISTINCT topic, "partition", "offset", string_split(value, '|') AS p FROM record_log
)
SELECT topic, "partition", "offset", CAST(len(p) AS INTEGER) AS field_count, p[1] AS message_id, p[2] AS channel,
       p[3] AS device_type, p[4] AS source_id, p[5] AS instruction_type, p[6] AS data_code, p[7] AS payload,
       p[8] AS device_time, p[9] AS service_time, p[10] AS router_type, p[11] AS router_id, p[12] AS longitude,
       p[13] AS latitude, p[14] AS device_id
FROM r
