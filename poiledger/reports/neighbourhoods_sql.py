"""DuckDB SQL equivalents of :mod:`poiledger.reports.neighbourhoods`, using brute-force pairwise distances."""

from poiledger.archive_sql import ARCHIVE_CTES, distance_m_sql, tag

# Connected components from the transitive closure of ``links``; every node has a self-loop.
_COMPONENTS = """
reached AS (SELECT a, b FROM links UNION SELECT reached.a, links.b FROM reached JOIN links ON reached.b = links.a),
components AS (SELECT a AS node_id, min(b) AS component FROM reached GROUP BY a)"""

NEAREST_CASH_POINTS = f"""{ARCHIVE_CTES},
pairs AS (
    SELECT s.node_id AS shop_id, c.node_id AS cash_point_id, {distance_m_sql("s", "c")} AS distance_m
    FROM base s, base c WHERE s.shop IS NOT NULL AND c.amenity IN ('bank', 'atm') AND s.node_id <> c.node_id
)
SELECT shop_id,
       row_number() OVER (PARTITION BY shop_id ORDER BY round(distance_m, 3), cash_point_id)::INT AS neighbour_no,
       cash_point_id, distance_m
FROM pairs QUALIFY neighbour_no <= 3
"""

BANK_SURROUNDINGS = f"""{ARCHIVE_CTES}
SELECT b.node_id, count(p.node_id) AS pois, count(p.shop) AS shops,
       count(*) FILTER (p.amenity = 'bank') AS banks, count(*) FILTER (p.amenity = 'atm') AS atms,
       count(DISTINCT p.category) AS categories
FROM (FROM base WHERE amenity = 'bank') b
LEFT JOIN (FROM base WHERE is_poi) p ON p.node_id <> b.node_id AND {distance_m_sql("b", "p")} <= 500
GROUP BY ALL
"""

DUPLICATE_POI_GROUPS = f"""{ARCHIVE_CTES},
named AS (SELECT *, lower(trim({tag("name")}, ' ')) AS match_name FROM base WHERE is_poi AND match_name <> ''),
links AS (
    SELECT p.node_id AS a, q.node_id AS b
    FROM named p JOIN named q USING (category, match_name) WHERE {distance_m_sql("p", "q")} <= 50
), {_COMPONENTS}
SELECT node_id, component AS group_id, count(*) OVER (PARTITION BY component) AS group_size,
       first(node_id) OVER (PARTITION BY component ORDER BY edited_at DESC, node_id) AS survivor_id
FROM components JOIN named USING (node_id)
QUALIFY group_size > 1
"""

SHOPPING_DISTRICTS = f"""{ARCHIVE_CTES},
shops AS (SELECT node_id, lon, lat FROM base WHERE shop IS NOT NULL),
near AS (SELECT p.node_id AS a, q.node_id AS b FROM shops p, shops q WHERE {distance_m_sql("p", "q")} <= 100),
cores AS (SELECT a AS node_id FROM near WHERE a <> b GROUP BY a HAVING count(*) >= 4),
links AS (FROM near WHERE a IN (FROM cores) AND b IN (FROM cores)), {_COMPONENTS}
SELECT a AS node_id, a IN (FROM cores) AS is_core, min(component) AS district_id
FROM near LEFT JOIN components ON components.node_id = near.b
GROUP BY a
"""
