"""A consumer-complaint warehouse on Spark: ETL, star schema, data quality, reports and streaming."""

__version__ = "0.1.0"
