"""Readers and writers: declared schemas, Parquet, catalog and database tables, CSV and GeoJSON."""
