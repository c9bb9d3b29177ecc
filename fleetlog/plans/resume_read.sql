-- Records of the history topic at or after ts-history-writer's stored offsets.
SELECT DISTINCT e.topic, e."partition", e."offset", e."timestamp", e.value
FROM envelope_log e
LEFT JOIN offset_ledger l
  ON l.group_id = 'ts-history-writer' AND l.topic = e.topic AND l."partition" = e."partition"
WHERE l.until_offset IS NULL OR e."offset" >= l.until_offset
