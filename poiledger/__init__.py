"""Spark pipelines that build and analyse a log of shop and amenity changes from map change files."""

__version__ = "0.1.0"
