"""DuckDB SQL equivalents of the :mod:`poiledger.plans.area_tables` jobs that do not read shapefiles."""

from poiledger.archive_sql import ARCHIVE_CTES

AREA_FILTER = f"""{ARCHIVE_CTES}
FROM area_boxes WHERE left(plz, 1) IN ('0', '3') AND xmin <= 12 AND xmax >= 9 AND ymin <= 50 AND ymax >= 48
"""
