-- Start and stop row keys of every lookup request.
WITH req AS (
    SELECT request_id, business_sys_id, instruction_type,
           CASE WHEN regexp_full_match(substr(start_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(start_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS s, CASE WHEN regexp_full_match(substr(end_time, 1, 19), '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}') THEN try_strptime(substr(end_time, 1, 19), '%Y-%m-%d %H:%M:%S') END AS e
    FROM range_requests
),
p AS (
    SELECT request_id, s, e,
           CASE WHEN s IS NOT NULL AND e IS NOT NULL THEN
               CASE WHEN (((list_sum([ascii(strftime(CAST(s AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30) BETWEEN 0 AND 9 THEN '00' || (((list_sum([ascii(strftime(CAST(s AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30)
            WHEN (((list_sum([ascii(strftime(CAST(s AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30) BETWEEN -9 AND 29 THEN '0' || (((list_sum([ascii(strftime(CAST(s AS DATE), '%Y-%m-%d')[i])::HUGEINT * (31 ** (10 - i))::HUGEINT for i in range(1, 11)]) + 2147483648) % 4294967296 - 2147483648)::BIGINT % 30)
            ELSE '0error' END || '|' || substr(md5(business_sys_id || instruction_type), 1, 8) END AS prefix
    FROM req
)
SELECT request_id, prefix || lpad(CAST(CAST(epoch(s) AS BIGINT) AS VARCHAR), 10, '0') AS start_key,
       prefix || lpad(CAST(CAST(epoch(e) AS BIGINT) AS VARCHAR), 10, '0') AS stop_key
FROM p
