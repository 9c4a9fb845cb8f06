"""Sources: Parquet tables and JDBC databases read with declared schemas."""
