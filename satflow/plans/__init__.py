"""Jobs of (spark, tables_dir) returning DataFrames, with DuckDB statements of their results."""
