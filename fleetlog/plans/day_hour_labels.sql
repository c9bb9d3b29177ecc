-- UTC arrival day and hour labels of every distinct envelope.
SELECT DISTINCT topic, "partition", "offset",
       strftime(timezone('UTC', "timestamp"), '%Y%m%d') AS day_label,
       strftime(timezone('UTC', "timestamp"), '%Y-%m-%d-%H') AS hour_label
FROM envelope_log
