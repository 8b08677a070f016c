"""SQL fragments shared by the reports' DuckDB queries."""


def tag(key: str, tags: str = "tags") -> str:
    return f"[t.v FOR t IN {tags} IF t.k = '{key}'][-1]"


def utc_timestamp_sql(timestamp: str) -> str:
    return f"timezone('UTC', {timestamp})"


def distance_m_sql(a: str, b: str) -> str:
    """Return SQL for the great-circle distance in metres between the rows aliased ``a`` and ``b``."""
    return f"""(2 * 6371000 * asin(sqrt(least(1,
        pow(sin(radians({b}.lat - {a}.lat) / 2), 2)
        + cos(radians({a}.lat)) * cos(radians({b}.lat)) * pow(sin(radians({b}.lon - {a}.lon) / 2), 2)))))"""


def _enriched_nodes_sql(table: str) -> str:
    return f"""
    SELECT n.*, placed.box_plz,
           {tag("amenity")} AS amenity,
           {tag("shop")} AS shop,
           coalesce({tag("amenity")}, {tag("shop")}) AS category,
           coalesce({tag("name:en")}, {tag("name")}) AS name,
           coalesce(placed.box_plz, {tag("addr:postcode")}) AS plz,
           if(placed.box_plz IS NULL, {tag("addr:country")}, 'DE') AS country,
           coalesce({tag("wheelchair")} = 'yes', false) AS wheelchair,
           coalesce({tag("shop")} IS NOT NULL OR {tag("amenity")} IN (FROM poi_amenities), false) AS is_poi
    FROM {table} n LEFT JOIN placed USING (lon, lat)"""


# ``base`` and ``deliveries`` are the two node tables, enriched with tag values and postcodes.
# ``edits`` deduplicates ``deliveries`` by node and version; ``history`` combines the versions from both tables.
ARCHIVE_CTES = f"""
WITH RECURSIVE
vertices AS (SELECT ordinal, plz, unnest(flatten(rings), recursive := true) FROM postcode_areas),
area_boxes AS (
    SELECT ordinal, plz, min(lon) AS xmin, min(lat) AS ymin, max(lon) AS xmax, max(lat) AS ymax
    FROM vertices GROUP BY ALL
),
placed AS (
    SELECT lon, lat, arg_min(plz, ordinal) AS box_plz, count(*) AS boxes
    FROM (SELECT lon, lat FROM base_nodes UNION SELECT lon, lat FROM node_changes)
    JOIN area_boxes ON lon BETWEEN xmin AND xmax AND lat BETWEEN ymin AND ymax
    GROUP BY ALL
),
base AS ({_enriched_nodes_sql("base_nodes")}),
deliveries AS ({_enriched_nodes_sql("node_changes")}),
edits AS (SELECT DISTINCT ON (node_id, node_version) * FROM deliveries),
history AS (
    SELECT *, is_poi AND datatype <> 'delete' AS is_live_poi
    FROM (SELECT *, 'base' AS datatype FROM base
          UNION ALL BY NAME
          SELECT * FROM edits ANTI JOIN base_nodes USING (node_id, node_version))
)"""
