"""DuckDB SQL equivalents of :mod:`poiledger.reports.timelines`."""

from poiledger.archive_sql import ARCHIVE_CTES, distance_m_sql, utc_timestamp_sql

_NUMBERED = "numbered AS (SELECT *, row_number() OVER (PARTITION BY node_id ORDER BY node_version) AS n FROM history)"
_WITH_PREDECESSOR = """
numbered later LEFT JOIN numbered earlier ON earlier.node_id = later.node_id AND earlier.n = later.n - 1"""
_EFFECTIVE_TAG_VALUES = """
in_force AS (
    SELECT node_id, node_version, entry.k AS tag_key, arg_max(entry.v, place) AS tag_value
    FROM (SELECT *, unnest(tags) AS entry, generate_subscripts(tags, 1) AS place FROM history) GROUP BY ALL
)"""

POI_HISTORY_INTERVALS = f"""{ARCHIVE_CTES}, {_NUMBERED},
turns AS (
    SELECT later.* FROM {_WITH_PREDECESSOR}
    WHERE (later.is_live_poi, later.category, later.name, later.plz)
        IS DISTINCT FROM (earlier.is_live_poi, earlier.category, earlier.name, earlier.plz)
)
SELECT node_id, node_version AS from_version, {utc_timestamp_sql("edited_at")} AS valid_from,
       lead({utc_timestamp_sql("edited_at")}) OVER (PARTITION BY node_id ORDER BY node_version) AS valid_to, category, name, plz
FROM turns QUALIFY is_live_poi
"""

POI_STOCK_BY_MONTH = f"""{ARCHIVE_CTES},
states AS (
    SELECT DISTINCT ON (as_of, node_id) *
    FROM history
    JOIN (SELECT unnest(['2024-09-01', '2024-10-01', '2024-11-01', '2024-12-01']::DATE[]) AS as_of)
      ON {utc_timestamp_sql("edited_at")} < as_of
    ORDER BY node_version DESC
)
SELECT as_of, plz, category, count(*) AS pois FROM states WHERE is_live_poi GROUP BY ALL
"""

POI_LIFECYCLE_EVENTS = f"""{ARCHIVE_CTES}, {_NUMBERED}
SELECT later.node_id, later.node_version, {utc_timestamp_sql("later.edited_at")} AS edited_at,
       CASE WHEN later.is_live_poi AND coalesce(NOT earlier.is_live_poi, later.datatype = 'create') THEN 'opened'
            WHEN earlier.is_live_poi AND NOT later.is_live_poi THEN 'closed'
            WHEN earlier.is_live_poi AND later.category <> earlier.category THEN 'retyped' END AS event,
       if(earlier.is_live_poi, earlier.category, NULL) AS old_category,
       if(later.is_live_poi, later.category, NULL) AS new_category,
       if(event = 'closed', earlier.name, later.name) AS name
FROM {_WITH_PREDECESSOR} WHERE event IS NOT NULL
"""

POI_TAG_DIFFS = f"""{ARCHIVE_CTES}, {_NUMBERED}, {_EFFECTIVE_TAG_VALUES},
pairs AS (
    SELECT later.node_id, later.node_version, earlier.node_version AS previous_version FROM {_WITH_PREDECESSOR}
    WHERE later.datatype <> 'delete' AND earlier.datatype <> 'delete' AND (later.is_poi OR earlier.is_poi)
),
old_values AS (
    SELECT pairs.*, tag_key, tag_value AS old_value
    FROM pairs JOIN in_force ON in_force.node_id = pairs.node_id AND in_force.node_version = previous_version
),
new_values AS (SELECT pairs.*, tag_key, tag_value AS new_value FROM pairs JOIN in_force USING (node_id, node_version))
SELECT node_id, node_version, tag_key, previous_version, old_value, new_value
FROM old_values FULL JOIN new_values USING (node_id, node_version, previous_version, tag_key)
WHERE old_value IS DISTINCT FROM new_value
"""

POI_MOVES = f"""{ARCHIVE_CTES}, {_NUMBERED}
SELECT later.node_id, later.node_version, {distance_m_sql("earlier", "later")} AS distance_m,
       earlier.box_plz AS old_plz, later.box_plz AS new_plz
FROM {_WITH_PREDECESSOR}
WHERE earlier.is_live_poi AND later.is_live_poi AND earlier.lon + earlier.lat + later.lon + later.lat IS NOT NULL
  AND distance_m > 25
"""

POI_REVERTS = f"""{ARCHIVE_CTES}, {_NUMBERED}, {_EFFECTIVE_TAG_VALUES},
states AS (
    SELECT node_id, node_version, changeset_id, n, lon, lat, list([tag_key, tag_value] ORDER BY tag_key) AS content
    FROM numbered JOIN in_force USING (node_id, node_version) WHERE is_live_poi GROUP BY ALL
)
SELECT later.node_id, later.node_version, later.changeset_id, max(earlier.node_version) AS restored_version,
       later.n - max(earlier.n) - 1 AS undone_versions
FROM states later JOIN states earlier
  ON earlier.node_id = later.node_id AND earlier.n < later.n AND earlier.content = later.content
 AND earlier.lon IS NOT DISTINCT FROM later.lon AND earlier.lat IS NOT DISTINCT FROM later.lat
GROUP BY later.node_id, later.node_version, later.changeset_id, later.n
HAVING undone_versions > 0
"""

STALE_LOG_ENTRIES = f"""{ARCHIVE_CTES},
logged AS (SELECT DISTINCT ON (node_id) * FROM edits WHERE is_poi ORDER BY node_version DESC)
SELECT logged.node_id, logged.node_version AS logged_version, max(later.node_version) AS latest_version,
       if(arg_max(later.datatype, later.node_version) = 'delete', 'deleted', 'no_longer_poi') AS reason,
       logged.category, {utc_timestamp_sql("arg_min(later.edited_at, later.node_version)")} AS gone_at
FROM logged JOIN edits later ON later.node_id = logged.node_id AND later.node_version > logged.node_version
WHERE logged.datatype <> 'delete'
GROUP BY ALL
"""

CASH_POINT_LOSSES = f"""{ARCHIVE_CTES},
latest AS (SELECT DISTINCT ON (node_id) * FROM history ORDER BY node_version DESC),
had AS (SELECT node_id, box_plz, true AS was FROM base WHERE amenity IN ('bank', 'atm')),
has AS (SELECT node_id, box_plz, true AS stays FROM latest WHERE amenity IN ('bank', 'atm') AND datatype <> 'delete')
SELECT box_plz AS plz, count(was) AS count_before, count(stays) AS count_after,
       count(*) FILTER (stays IS NULL) AS lost, count(*) FILTER (was IS NULL) AS gained, count(stays) = 0 AS lost_last
FROM had FULL JOIN has USING (node_id, box_plz)
WHERE box_plz IS NOT NULL GROUP BY ALL
"""

POI_NET_CHANGES = f"""{ARCHIVE_CTES}, {_EFFECTIVE_TAG_VALUES},
states AS (
    SELECT node_id, node_version, datatype, category, name, lon, lat,
           list([tag_key, tag_value] ORDER BY tag_key) AS content
    FROM history JOIN in_force USING (node_id, node_version) WHERE is_live_poi GROUP BY ALL
),
latest AS (SELECT node_id, max(node_version) AS node_version FROM history GROUP BY ALL)
SELECT latest.*,
       CASE WHEN was.content IS NULL THEN 'added' WHEN now.content IS NULL THEN 'removed' ELSE 'changed' END AS change,
       if(change = 'removed', was.category, now.category) AS category,
       if(change = 'removed', was.name, now.name) AS name,
       if(change = 'removed', was.lon, now.lon) AS lon, if(change = 'removed', was.lat, now.lat) AS lat
FROM latest
LEFT JOIN states now ON now.node_id = latest.node_id AND now.node_version = latest.node_version
LEFT JOIN states was ON was.node_id = latest.node_id AND was.datatype = 'base'
WHERE (was.content, was.lon, was.lat) IS DISTINCT FROM (now.content, now.lon, now.lat)
"""
