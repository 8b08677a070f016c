"""DuckDB reference queries for :mod:`poiledger.reports.activity`."""

from poiledger.archive_sql import ARCHIVE_CTES, utc_timestamp_sql

POSTCODE_DAILY_CHANGES = f"""{ARCHIVE_CTES}
SELECT plz, timezone('Europe/Berlin', edited_at)::DATE AS local_day,
       count(*) FILTER (datatype = 'create') AS created,
       count(*) FILTER (datatype = 'modify') AS modified,
       count(*) FILTER (datatype = 'delete') AS deleted,
       count(DISTINCT node_id) AS nodes, count(DISTINCT changeset_id) AS changesets
FROM edits WHERE is_poi GROUP BY ALL
"""

POSTCODE_HIERARCHY_ROLLUP = f"""{ARCHIVE_CTES},
prefixed AS (
    SELECT DISTINCT node_id, node_version, datatype, category, left(box_plz, digits) AS plz_prefix
    FROM edits, (VALUES (5), (2), (1), (0)) lengths(digits)
    WHERE is_poi AND box_plz IS NOT NULL
)
SELECT plz_prefix, category, count(*) AS changes, count(DISTINCT node_id) AS nodes,
       count(*) FILTER (datatype = 'create') - count(*) FILTER (datatype = 'delete') AS net_created
FROM prefixed GROUP BY GROUPING SETS ((plz_prefix, category), (plz_prefix))
"""

POI_TILE_COUNTS = f"""{ARCHIVE_CTES}
SELECT zoom,
       greatest(0, least(n - 1, floor(n * (lon + 180) / 360)))::INT AS tile_x,
       greatest(0, least(n - 1, floor(n * (1 - asinh(tan(radians(lat))) / pi()) / 2)))::INT AS tile_y,
       count(*) AS changes, count(DISTINCT node_id) AS nodes
FROM edits, (SELECT zoom, pow(2, zoom) AS n FROM (VALUES (4), (8), (12), (16)) zooms(zoom))
WHERE is_poi AND lon IS NOT NULL AND lat IS NOT NULL
GROUP BY ALL
"""

EDIT_SPIKES = f"""{ARCHIVE_CTES},
daily AS (
    SELECT left(box_plz, 2) AS postal_region, {utc_timestamp_sql("edited_at")}::DATE AS edit_day, count(*) AS changes
    FROM edits WHERE is_poi AND box_plz IS NOT NULL GROUP BY ALL
),
compared AS (
    SELECT *, CASE WHEN edit_day >= (SELECT min(edit_day) FROM daily) + 14 THEN (
        SELECT coalesce(sum(changes), 0) FROM daily earlier
        WHERE earlier.postal_region = d.postal_region AND d.edit_day - earlier.edit_day BETWEEN 1 AND 14
    ) END AS fortnight
    FROM daily d
)
SELECT postal_region, edit_day, changes, fortnight / 14 AS baseline,
       coalesce(changes >= 10 AND 14 * changes > 3 * fortnight, false) AS spike
FROM compared
"""
