"""DuckDB SQL equivalent of the current POI snapshot in :mod:`poiledger.plans.snapshots`."""

from poiledger.archive_sql import ARCHIVE_CTES

POI_CURRENT_TABLE = f"""{ARCHIVE_CTES},
latest AS (SELECT DISTINCT ON (node_id) * FROM history ORDER BY node_version DESC)
SELECT node_id, node_version, category, name, plz, country, lon, lat, wheelchair FROM latest WHERE is_live_poi
"""
