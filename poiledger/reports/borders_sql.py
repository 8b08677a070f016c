"""DuckDB reference queries for the :mod:`poiledger.reports.borders` reports that do not read a shapefile."""

from poiledger.archive_sql import distance_m_sql

_EDGES = """
rings AS (SELECT ordinal, plz, unnest(rings) AS ring FROM postcode_areas),
edges AS (SELECT ordinal, plz, unnest(ring[:-2]) AS a, unnest(ring[2:]) AS b FROM rings)"""

BOX_OVERLAP_AUDIT = """
WITH boxes AS (FROM postcode_boxes WHERE xmin <= xmax AND ymin <= ymax)
SELECT b.ordinal, b.plz, count(e.ordinal) AS earlier_overlaps,
       min(e.ordinal) FILTER (e.xmin <= b.xmin AND e.xmax >= b.xmax AND e.ymin <= b.ymin AND e.ymax >= b.ymax)
           AS hidden_by
FROM boxes b LEFT JOIN boxes e
  ON e.ordinal < b.ordinal AND e.xmin <= b.xmax AND e.xmax >= b.xmin AND e.ymin <= b.ymax AND e.ymax >= b.ymin
GROUP BY b.ordinal, b.plz
"""

AREA_BOX_FIT = f"""WITH {_EDGES}
SELECT ordinal, postcode_areas.plz,
       abs(sum(radians(b.lon - a.lon) * (sin(radians(a.lat)) + sin(radians(b.lat))) / 2)) * 6371 * 6371 AS area_km2,
       radians(max(a.lon) - min(a.lon)) * (sin(radians(max(a.lat))) - sin(radians(min(a.lat)))) * 6371 * 6371
           AS box_km2,
       area_km2 / nullif(box_km2, 0) AS fill
FROM postcode_areas LEFT JOIN edges USING (ordinal)
GROUP BY ordinal, postcode_areas.plz
"""

POSTCODE_NEIGHBOURS = f"""WITH {_EDGES},
runs AS (
    SELECT DISTINCT *, b.lon - a.lon AS dx, b.lat - a.lat AS dy,
           least(a.lon, b.lon) - 1e-7 AS west, greatest(a.lon, b.lon) + 1e-7 AS east,
           unnest(range(floor(least(a.lat, b.lat) * 16)::int - 1, floor(greatest(a.lat, b.lat) * 16)::int + 2)) AS band
    FROM edges WHERE a <> b
),
vertices AS (SELECT DISTINCT a AS stop, floor(a.lat * 16)::int AS band FROM edges),
stops AS (
    SELECT *, (stop.lon - a.lon) * dx + (stop.lat - a.lat) * dy AS along
    FROM runs JOIN vertices USING (band)
    WHERE stop.lon BETWEEN west AND east AND along BETWEEN 0 AND dx * dx + dy * dy
      AND abs((stop.lon - a.lon) * dy - (stop.lat - a.lat) * dx) <= 1e-7 * sqrt(dx * dx + dy * dy)
),
pieces AS (SELECT ordinal, plz, stop, lead(stop) OVER (PARTITION BY ordinal, a, b ORDER BY along) AS next FROM stops),
owners AS (SELECT stop AS a, next AS b, arg_min(plz, ordinal) AS plz FROM pieces WHERE next IS NOT NULL GROUP BY ALL)
SELECT own.plz, other.plz AS neighbour_plz, sum({distance_m_sql("own.a", "own.b")}) AS border_m
FROM owners own JOIN owners other ON own.a = other.b AND own.b = other.a AND own.plz <> other.plz
GROUP BY ALL
"""
