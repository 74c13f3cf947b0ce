"""Queries and jobs over stored tables, each a function of (spark, data_dir)."""
