-- Rows stored two or more times, all nine columns equal (NULL equal to NULL).
SELECT devicesysid, dtype, dataname, datavalue, devicetime, servicetime, year, month, day, count(*) AS copies
FROM warehouse_readings
GROUP BY ALL
HAVING count(*) >= 2
