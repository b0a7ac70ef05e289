"""Sources and sinks: the Parquet lake, workbooks, CSV files and JDBC databases."""
