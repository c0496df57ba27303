"""Property sales: typed ingestion of the published CSV, and prices per square metre."""
