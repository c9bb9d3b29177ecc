-- One day, device type and reading name, device time strictly inside the window (text order).
SELECT devicesysid, dtype, dataname, datavalue, devicetime, servicetime, year, month, day
FROM warehouse_readings
WHERE dtype = '1031' AND year = '2026' AND month = '03' AND day = '15' AND dataname = 'cabin_temp'
  AND devicetime > '2026-03-15 13:50:00' AND devicetime < '2026-03-15 15:50:00'
