"""Sources and sinks: Parquet tables, landing CSV files, game feeds, odds lines."""
