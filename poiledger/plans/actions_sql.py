"""DuckDB SQL equivalent of the union of the datasets written by :mod:`poiledger.plans.actions`."""

from poiledger.archive_sql import ARCHIVE_CTES, utc_timestamp_sql

ACTION_SPLIT = f"""{ARCHIVE_CTES}
SELECT CASE datatype WHEN 'create' THEN 'created' WHEN 'modify' THEN 'modified' ELSE 'deleted' END AS dataset,
       node_id, node_version, changeset_id, {utc_timestamp_sql("edited_at")} AS edited_at, lon, lat, category, name
FROM deliveries WHERE is_poi
"""
