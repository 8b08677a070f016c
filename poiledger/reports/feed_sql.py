"""DuckDB reference queries for the :mod:`poiledger.reports.feed` reports that do not need an XML parser."""

from poiledger.archive_sql import utc_timestamp_sql

FEED_SEQUENCE_GAPS = rf"""
WITH numbered AS (
    SELECT file_path[:-15] AS series, file_path[-13:-5]::BIGINT AS number, arrived_at
    FROM change_files WHERE regexp_matches(file_path, '/[0-9]{{9}}\.osc$')
),
neighbours AS (SELECT *, lag(number) OVER (PARTITION BY series ORDER BY number) AS below FROM numbered)
SELECT series, below + 1 AS first_missing, number - 1 AS last_missing, number - below - 1 AS missing_files,
       {utc_timestamp_sql("arrived_at")} AS next_arrived_at
FROM neighbours WHERE number > below + 1
"""
