"""Composite pipelines: extraction, cleaning per crawl, staging loads, star schema, ETL."""
