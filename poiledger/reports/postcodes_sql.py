"""DuckDB SQL equivalents of :mod:`poiledger.reports.postcodes`."""

from poiledger.archive_sql import ARCHIVE_CTES, tag

_COVERED = """
rings AS (SELECT ordinal, unnest(rings) AS ring FROM postcode_areas),
edges AS (SELECT ordinal, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings),
tested AS (
    SELECT node_id, ordinal, box.plz,
           (b.lon - a.lon) * (lat - a.lat) - (b.lat - a.lat) * (lon - a.lon) AS side,
           side = 0 AND lon BETWEEN least(a.lon, b.lon) AND greatest(a.lon, b.lon)
                    AND lat BETWEEN least(a.lat, b.lat) AND greatest(a.lat, b.lat) AS touches,
           (a.lat > lat) <> (b.lat > lat) AND (side > 0) = (b.lat > a.lat) AS crosses
    FROM base JOIN area_boxes box ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax JOIN edges USING (ordinal)
    WHERE is_poi
),
covered AS (
    SELECT node_id, min(ordinal) AS area_ordinal, arg_min(plz, ordinal) AS true_plz
    FROM (SELECT node_id, ordinal, plz FROM tested GROUP BY node_id, ordinal, plz
          HAVING bool_or(touches) OR count(*) FILTER (crosses) % 2 = 1)
    GROUP BY ALL
)"""

FIRST_BOX_JOIN = """
WITH winners AS (
    SELECT lon, lat, min(ordinal) AS box_ordinal, arg_min(plz, ordinal) AS plz
    FROM node_changes JOIN postcode_boxes ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
    GROUP BY ALL
)
SELECT node_id, node_version, box_ordinal, plz FROM node_changes LEFT JOIN winners USING (lon, lat)
"""

POLYGON_POSTCODE_JOIN = f"""{ARCHIVE_CTES}, {_COVERED}
SELECT node_id, area_ordinal, true_plz AS plz FROM base LEFT JOIN covered USING (node_id) WHERE is_poi
"""

BOX_ERROR_BY_POSTCODE = f"""{ARCHIVE_CTES}, {_COVERED}
SELECT base.box_plz AS plz, count(*) AS pois, count(*) FILTER (boxes > 1) AS in_several_boxes,
       count(*) FILTER (true_plz = base.box_plz) AS correct,
       count(*) FILTER (true_plz <> base.box_plz) AS other_postcode,
       count(*) FILTER (true_plz IS NULL) AS uncovered
FROM base JOIN placed USING (lon, lat) LEFT JOIN covered USING (node_id)
WHERE is_poi GROUP BY base.box_plz
"""

NEAREST_BOX_FALLBACK = f"""{ARCHIVE_CTES},
boxes AS (FROM postcode_boxes WHERE xmin <= xmax AND ymin <= ymax),
outside AS (
    SELECT node_id, lon, lat FROM base ANTI JOIN boxes ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
    WHERE is_poi
),
nearest AS (
    SELECT DISTINCT ON (node_id) node_id, ordinal AS box_ordinal, plz,
           round(sqrt(pow(greatest(xmin - lon, lon - xmax, 0), 2) + pow(greatest(ymin - lat, lat - ymax, 0), 2)), 9)
               AS gap_degrees
    FROM outside, boxes WHERE gap_degrees <= 0.05
    ORDER BY gap_degrees, ordinal
)
SELECT node_id, box_ordinal, plz, gap_degrees FROM outside LEFT JOIN nearest USING (node_id)
"""

POSTCODE_OVERWRITE_AUDIT = f"""{ARCHIVE_CTES},
pois AS (
    SELECT plz, {tag("addr:postcode")} AS tagged, {tag("addr:country")} AS tagged_country,
           count(*) OVER (PARTITION BY plz, tagged) AS uses
    FROM base WHERE is_poi AND box_plz IS NOT NULL
)
SELECT plz, count(*) AS pois, count(*) FILTER (tagged IS NULL) AS filled, count(*) FILTER (tagged = plz) AS confirmed,
       count(*) FILTER (tagged <> plz) AS overwritten, count(*) FILTER (tagged_country <> 'DE') AS country_overwritten,
       first(tagged ORDER BY uses DESC, tagged) FILTER (tagged <> plz) AS top_overwritten
FROM pois GROUP BY plz
"""
