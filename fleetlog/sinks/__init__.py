"""Writers: staged partition upserts, the offset ledger and the rejects table."""
