"""Sources and sinks: files, topics, transactional Parquet tables and JDBC tables."""
