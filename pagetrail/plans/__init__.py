"""Whole jobs: each takes ``(spark, base_dir)``, reads the raw tables
stored under ``base_dir`` and returns one result DataFrame."""
