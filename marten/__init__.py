"""marten: Spark-native batch jobs for taxi trip records and daily music charts.

Subpackages:
  sources    - typed readers for the raw inputs (schema-checked parquet scans)
  functions  - column expressions shared by the jobs (text cleaning, dates, money)
  operators  - DataFrame -> DataFrame transformations (clean, recode, dims, dedupe)
  plans      - whole jobs that chain operators and write tables (trips, charts)
  streaming  - Structured Streaming variants of the cleaning and daily rollups
"""
