"""One function per published query, each taking (spark, data_dir)."""
