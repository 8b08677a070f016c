"""Models trained on map data with Spark to impute values that mappers left missing."""
