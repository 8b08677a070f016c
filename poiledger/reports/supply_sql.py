"""DuckDB SQL equivalents of :mod:`poiledger.reports.supply`."""

from poiledger.archive_sql import ARCHIVE_CTES, tag


def _is_not_blank(value: str) -> str:
    return f"coalesce(trim({value}, ' ') <> '', false)"


def _to_single_byte_chars(text: str, alphabet: str) -> str:
    """Build SQL that maps each code point to a distinct byte, because DuckDB's edit distance counts bytes."""
    distinct_chars = f"list_sort(list_distinct(string_split({alphabet}, '')))"
    encoded_chars = f"[chr(list_position({distinct_chars}, c)) FOR c IN string_split({text}, '') IF c <> '']"
    return f"coalesce(array_to_string({encoded_chars}, ''), '')"


POSTCODE_SUPPLY = f"""{ARCHIVE_CTES},
postcodes AS (SELECT plz, sum(residents)::BIGINT AS residents FROM postcode_areas GROUP BY plz)
SELECT p.plz, residents, count(shop) AS shops, count(*) FILTER (amenity IN ('bank', 'atm')) AS cash_points,
       count(*) FILTER (amenity = 'pharmacy') AS pharmacies,
       10000 * cash_points / nullif(residents, 0) AS cash_points_per_10k
FROM postcodes p LEFT JOIN base ON base.box_plz = p.plz
GROUP BY p.plz, residents
"""

TOP_CATEGORIES_PER_POSTCODE = f"""{ARCHIVE_CTES},
counts AS (SELECT plz, category, count(*) AS pois FROM base WHERE is_poi AND box_plz IS NOT NULL GROUP BY ALL)
SELECT plz, row_number() OVER (PARTITION BY plz ORDER BY pois DESC, category)::INT AS place, category, pois,
       pois / sum(pois) OVER (PARTITION BY plz) AS share,
       share / (sum(pois) OVER (PARTITION BY category) / sum(pois) OVER ()) AS lift
FROM counts QUALIFY place <= 3
"""

BANK_OPERATOR_SHARES = f"""{ARCHIVE_CTES},
sites AS (
    SELECT left(box_plz, 2) AS postal_region, lower(trim({tag("operator")}, ' ')) AS operator
    FROM base WHERE amenity IN ('bank', 'atm') AND box_plz IS NOT NULL
),
shares AS (
    SELECT postal_region, operator, count(*) AS sites,
           count(*) / sum(count(*)) OVER (PARTITION BY postal_region) AS share
    FROM sites WHERE operator <> '' GROUP BY postal_region, operator
)
SELECT *, sum(share * share) OVER (PARTITION BY postal_region) AS concentration FROM shares
"""

ATTRIBUTE_COMPLETENESS = f"""{ARCHIVE_CTES}
SELECT category, count(*) AS pois,
       avg({_is_not_blank("name")}::INT) AS name_share,
       avg(({_is_not_blank(tag("addr:street"))} AND {_is_not_blank(tag("addr:city"))} AND {_is_not_blank(tag("addr:postcode"))})::INT)
           AS address_share,
       avg({_is_not_blank(tag("opening_hours"))}::INT) AS hours_share,
       avg({_is_not_blank(tag("operator"))}::INT) AS operator_share,
       avg({_is_not_blank(tag("wheelchair"))}::INT) AS wheelchair_known_share,
       avg(wheelchair::INT) AS wheelchair_share
FROM base WHERE is_poi GROUP BY category
"""

AMENITY_LIST_COVERAGE = f"""{ARCHIVE_CTES},
known AS (FROM poi_amenities UNION SELECT amenity FROM base WHERE amenity IS NOT NULL),
near AS (
    SELECT k.amenity, l.amenity AS near_listed,
           levenshtein({_to_single_byte_chars("k.amenity", "k.amenity || l.amenity")},
                       {_to_single_byte_chars("l.amenity", "k.amenity || l.amenity")}) AS distance
    FROM (FROM known EXCEPT FROM poi_amenities) k, poi_amenities l
)
SELECT amenity, amenity IN (FROM poi_amenities) AS listed, count(node_id) AS nodes,
       count(*) FILTER (is_poi) AS kept_nodes,
       (SELECT first(near_listed ORDER BY distance, near_listed) FROM near
        WHERE near.amenity = known.amenity AND distance <= 2) AS near_listed
FROM known LEFT JOIN base USING (amenity) GROUP BY amenity
"""
