"""DuckDB reference query that finds similar names by counting the shared trigrams of all pairs."""

from poiledger.archive_sql import ARCHIVE_CTES, tag

SIMILAR_NAMES = f"""{ARCHIVE_CTES},
spellings AS (SELECT DISTINCT category, lower(trim({tag("name")}, ' ')) AS spelling FROM base WHERE is_poi),
trigrams AS (
    SELECT category, spelling, len(grams) AS size, unnest(grams) AS gram
    FROM (SELECT *, list_distinct([substr(spelling, i, 3) FOR i IN range(1, length(spelling) - 1)]) AS grams
          FROM spellings)
)
SELECT category, a.spelling AS name_a, b.spelling AS name_b, count(*) / (a.size + b.size - count(*)) AS similarity
FROM trigrams a JOIN trigrams b USING (category, gram)
WHERE a.spelling < b.spelling
GROUP BY category, a.spelling, b.spelling, a.size, b.size
HAVING 5 * count(*) >= 4 * (a.size + b.size - count(*))
"""
