-- Rows, devices and unparsable device times per day partition, type and name.
SELECT year, month, day, dtype, dataname, count(*) AS "rows", count(DISTINCT devicesysid) AS devices,
       count(*) FILTER (WHERE NOT coalesce(
           regexp_full_match(substr(devicetime, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
           AND try_strptime(substr(devicetime, 1, 19), '%Y-%m-%d %H:%M:%S') IS NOT NULL, false)) AS bad_time
FROM warehouse_readings
GROUP BY year, month, day, dtype, dataname
