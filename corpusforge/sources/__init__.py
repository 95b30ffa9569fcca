"""Sources and sinks: Parquet tables, JSONL files and the published dataset."""
