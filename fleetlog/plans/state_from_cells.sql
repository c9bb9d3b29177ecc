-- One row per stored table and device of family info, one column per qualifier.
SELECT table_name, row_key,
       max(CASE WHEN qualifier = 'dTime' THEN value END) AS d_time,
       max(CASE WHEN qualifier = 'sTime' THEN value END) AS s_time,
       max(CASE WHEN qualifier = 'jingdu' THEN value END) AS longitude,
       max(CASE WHEN qualifier = 'weidu' THEN value END) AS latitude,
       max(CASE WHEN qualifier = 'dType' THEN value END) AS device_type,
       max(CASE WHEN qualifier = 'routeDevSysIdStr' THEN value END) AS router_id,
       max(CASE WHEN qualifier = 'roteType' THEN value END) AS router_type,
       max(CASE WHEN qualifier = 'softVersion' THEN value END) AS soft_version,
       max(CASE WHEN qualifier = 'hardwareVersion' THEN value END) AS hardware_version,
       max(CASE WHEN qualifier = 'deliveryMethod' THEN value END) AS delivery_method,
       max(CASE WHEN qualifier = 'version' THEN value END) AS protocol_version
FROM state_cells WHERE family = 'info'
GROUP BY table_name, row_key
