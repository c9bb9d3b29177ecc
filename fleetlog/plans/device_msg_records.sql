-- Distinct records whose field 5 is deviceMsg ignoring case (no trimming).
SELECT DISTINCT topic, "partition", "offset", string_split(value, '|')[6] AS data_code
FROM record_log WHERE lower(string_split(value, '|')[6]) = 'devicemsg'
