"""DuckDB reference query that computes weekly opening minutes by enumerating every open minute."""

from poiledger.archive_sql import ARCHIVE_CTES, tag

_DAYS = "(Mo|Tu|We|Th|Fr|Sa|Su)(-(Mo|Tu|We|Th|Fr|Sa|Su))?"
_SPAN = "([01][0-9]|2[0-3]):[0-5][0-9]-(([01][0-9]|2[0-3]):[0-5][0-9]|24:00)"
_RULE = f"{_DAYS}(,{_DAYS})* (off|{_SPAN}(,{_SPAN})*)"

WEEKLY_OPENING_MINUTES = f"""{ARCHIVE_CTES},
pois AS (SELECT node_id, {tag("opening_hours")} AS hours FROM base WHERE is_poi AND hours IS NOT NULL),
supported AS (
    SELECT DISTINCT hours, regexp_split_to_array(hours, '; ?') AS rules
    FROM pois WHERE regexp_full_match(hours, '{_RULE}(; ?{_RULE})*')
),
rules AS (SELECT hours, unnest(rules) AS rule, generate_subscripts(rules, 1) AS rule_no FROM supported),
ranges AS (
    SELECT hours, rule, rule_no, instr('MoTuWeThFrSaSu', left(part, 2)) // 2 AS from_day,
           instr('MoTuWeThFrSaSu', right(part, 2)) // 2 AS to_day
    FROM (SELECT *, unnest(string_split(split_part(rule, ' ', 1), ',')) AS part FROM rules)
),
in_force AS (
    SELECT hours, (from_day + step) % 7 AS day_no, split_part(arg_max(rule, rule_no), ' ', 2) AS spans
    FROM (SELECT *, unnest(range((to_day - from_day + 7) % 7 + 1)) AS step FROM ranges) GROUP BY ALL
),
spans AS (
    SELECT hours, day_no, span[1:2]::INT * 60 + span[4:5]::INT AS opens, span[7:8]::INT * 60 + span[10:11]::INT AS shuts
    FROM (SELECT *, unnest(string_split(spans, ',')) AS span FROM in_force WHERE spans <> 'off')
),
covered AS (
    SELECT hours, count(DISTINCT (day_no * 1440 + minute_no) % 10080) AS total
    FROM (SELECT *, unnest(range(opens, if(shuts > opens, shuts, shuts + 1440))) AS minute_no FROM spans) GROUP BY ALL
)
SELECT node_id,
       CASE WHEN hours = '24/7' THEN 10080 WHEN rules IS NOT NULL THEN coalesce(total, 0) END::INT AS weekly_minutes
FROM pois LEFT JOIN supported USING (hours) LEFT JOIN covered USING (hours)
"""
