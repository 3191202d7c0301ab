"""Named end-to-end jobs. Each takes (spark, tables_dir) and returns a lazy DataFrame."""
