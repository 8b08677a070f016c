"""DuckDB reference queries for :mod:`poiledger.reports.edits`."""

from poiledger.archive_sql import ARCHIVE_CTES, utc_timestamp_sql

_TAG_TABLE = """
tag_table AS (
    SELECT node_id, node_version, is_poi, entry.k AS tag_key, arg_max(entry.v, place) AS tag_value,
           count(*)::INT AS entries
    FROM (SELECT *, unnest(tags) AS entry, generate_subscripts(tags, 1) AS place FROM edits)
    GROUP BY ALL
)"""

NODE_TAG_TABLE = f"""{ARCHIVE_CTES}, {_TAG_TABLE}
SELECT * EXCLUDE (is_poi) FROM tag_table
"""

CHANGESET_SUMMARY = f"""{ARCHIVE_CTES}
SELECT changeset_id,
       count(*) FILTER (datatype = 'create') AS created,
       count(*) FILTER (datatype = 'modify') AS modified,
       count(*) FILTER (datatype = 'delete') AS deleted,
       count(DISTINCT node_id) AS nodes, count(*) FILTER (is_poi) AS poi_edits,
       {utc_timestamp_sql("min(edited_at)")} AS first_edit, {utc_timestamp_sql("max(edited_at)")} AS last_edit,
       min(lon) FILTER (lat IS NOT NULL) AS xmin, min(lat) FILTER (lon IS NOT NULL) AS ymin,
       max(lon) FILTER (lat IS NOT NULL) AS xmax, max(lat) FILTER (lon IS NOT NULL) AS ymax
FROM edits GROUP BY ALL
"""

TAG_KEY_STATISTICS = f"""{ARCHIVE_CTES}, {_TAG_TABLE},
counted AS (SELECT *, count(*) OVER (PARTITION BY tag_key, tag_value) AS uses FROM tag_table WHERE is_poi)
SELECT tag_key, count(*) AS changes, count(DISTINCT node_id) AS nodes, count(DISTINCT tag_value) AS distinct_values,
       first(tag_value ORDER BY uses DESC, tag_value) AS top_value, max(uses) AS top_value_changes,
       max(length(tag_value))::INT AS max_length
FROM counted GROUP BY ALL
"""

VERSION_GAP_AUDIT = """
WITH versions AS (
    SELECT node_id, node_version, edited_at, published_at, count(*) AS copies FROM node_changes GROUP BY ALL
),
compared AS (
    SELECT *,
           EXISTS (FROM versions higher WHERE higher.node_id = v.node_id AND higher.node_version > v.node_version
                                          AND higher.published_at < v.published_at) AS is_late,
           edited_at < lag(edited_at) OVER (PARTITION BY node_id ORDER BY node_version) AS is_reversed
    FROM versions v
)
SELECT node_id, count(*) AS versions,
       max(node_version) - min(node_version) + 1 - count(*) AS missing_versions,
       sum(copies - 1)::BIGINT AS repeated_rows,
       count(*) FILTER (is_late) AS late_versions, count(*) FILTER (is_reversed) AS clock_reversals
FROM compared GROUP BY node_id
HAVING greatest(missing_versions, repeated_rows, late_versions, clock_reversals) > 0
"""
