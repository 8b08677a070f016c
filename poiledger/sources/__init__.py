"""Readers for change files, shapefiles and the Parquet tables of the map archive."""
