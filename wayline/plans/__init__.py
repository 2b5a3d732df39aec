"""Jobs: each takes (spark, tables_dir) and returns the DataFrame of one report."""
