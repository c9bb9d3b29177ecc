-- Stored next offsets of the position-merger group.
SELECT topic, "partition", until_offset FROM offset_ledger WHERE group_id = 'position-merger'
