"""Writers: the raw price upsert, snapshot stores, audit log, published layers and backups."""
