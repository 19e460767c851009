"""DuckDB SQL that states what the delivery jobs return, for tests.

Each constant reads the ``access_lines`` and ``late_lines`` views and repeats
the loader's rules in SQL: byte-order mark removal at offset 0, the accepted
line pattern, the lenient date arithmetic and the content key.
"""

from loglens.functions.parse import (
    DATE_TEXT_PATTERN,
    LOG_LINE_PARTS,
    LOG_LINE_PATTERN,
    MONTH_NAMES,
    STATUS_PATTERN,
)
from loglens.plans.store_sql import (
    STORE_REPARSE_DIFF_SQL_TEMPLATE,
    STORE_ROWS_CTE,
    report_sql,
    wide_stats_sql,
)


def _month_case(word: str) -> str:
    whens = []
    for i, name in enumerate(MONTH_NAMES, start=1):
        names = sorted({name, name[:3]})
        quoted = ", ".join(f"'{n}'" for n in names)
        whens.append(f"WHEN lower({word}) IN ({quoted}) THEN {i}")
    return "CASE " + " ".join(whens) + " END"


_INPUT = """
input AS (
  SELECT source, "offset",
         CASE WHEN "offset" = 0 AND starts_with(line, chr(65279)) THEN substr(line, 2)
              ELSE line END AS line
  FROM (SELECT * FROM access_lines UNION ALL SELECT * FROM late_lines)
)"""


def _parsed(relation: str, name: str) -> str:
    """CTEs that parse the ``line`` column of ``relation`` into ``name``."""
    p, d = LOG_LINE_PATTERN, DATE_TEXT_PATTERN
    return f"""
{name}_m AS (
  SELECT *, regexp_matches(line, '{p}') AS _ok FROM {relation}
),
{name}_f AS (
  SELECT * EXCLUDE (_ok),
         CASE WHEN _ok THEN regexp_extract(line, '{p}', 1) END AS host,
         CASE WHEN _ok THEN regexp_extract(line, '{p}', 2) END AS date_text,
         CASE WHEN _ok THEN regexp_extract(line, '{p}', 3) END AS path,
         CASE WHEN _ok THEN regexp_extract(line, '{p}', 4) END AS size_text
  FROM {name}_m
),
{name}_d AS (
  SELECT *,
         CASE WHEN regexp_matches(date_text, '{d}') THEN
           {_month_case(f"regexp_extract(date_text, '{d}', 2)")} END AS _mon
  FROM {name}_f
),
{name} AS (
  SELECT * EXCLUDE (_mon),
         CASE WHEN _mon IS NOT NULL THEN
           (datediff('day', DATE '1970-01-01',
                     make_date(CAST(regexp_extract(date_text, '{d}', 3) AS INTEGER), _mon, 1))
            + CAST(regexp_extract(date_text, '{d}', 1) AS BIGINT) - 1) * 86400000
           + (CAST(regexp_extract(date_text, '{d}', 4) AS BIGINT) * 3600
              + CAST(regexp_extract(date_text, '{d}', 5) AS BIGINT) * 60
              + CAST(regexp_extract(date_text, '{d}', 6) AS BIGINT)) * 1000
         END AS date_ms,
         TRY_CAST(size_text AS BIGINT) AS bytes
  FROM {name}_d
)"""


LOG_ROWS_CTE = f"""{_INPUT},
distinct_lines AS (SELECT DISTINCT line FROM input),
{_parsed("distinct_lines", "built")},
log_rows AS (
  SELECT md5(line) AS row_key, line, host, date_ms, path, bytes FROM built
),
ingested AS (
  SELECT * FROM log_rows WHERE host IS NULL OR date_ms IS NOT NULL
)"""

READ_LOG_LINES_SQL = f"WITH {_INPUT} SELECT source, \"offset\", line FROM input"

UNION_INPUTS_SQL = "SELECT * FROM access_lines UNION ALL SELECT * FROM late_lines"

WITH_ROW_KEY_SQL = f"WITH {_INPUT} SELECT DISTINCT md5(line) AS row_key, line FROM input"

DEDUP_LINES_SQL = f"""WITH {_INPUT}
SELECT md5(line) AS row_key, line, count(*) AS copies FROM input GROUP BY line"""

PARSE_LOG_FIELDS_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT md5(line) AS row_key, line, host, date_text, path, size_text FROM built"""

LENIENT_EVENT_TIME_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT md5(line) AS row_key, date_text, date_ms FROM built WHERE host IS NOT NULL"""

BUILD_LOG_ROWS_SQL = f"WITH {LOG_ROWS_CTE} SELECT * FROM log_rows"

INGEST_LOGS_SQL = f"WITH {LOG_ROWS_CTE} SELECT * FROM ingested"

RAW_ONLY_LINES_SQL = f"""WITH {_INPUT},
per_source AS (SELECT DISTINCT line, source FROM input)
SELECT md5(line) AS row_key, line, count(*) AS sources FROM per_source
WHERE NOT regexp_matches(line, '{LOG_LINE_PATTERN}') GROUP BY line"""

QUARANTINE_BAD_DATES_SQL = f"""WITH {_INPUT},
{_parsed("input", "rows")}
SELECT DISTINCT ON (source, "offset") source, "offset", line, date_text
FROM rows WHERE host IS NOT NULL AND date_ms IS NULL"""

LOAD_OUTCOME_COUNTS_SQL = f"""WITH {_INPUT},
{_parsed("input", "rows")}
SELECT source, count(*) AS rows, count(DISTINCT line) AS distinct_lines,
       count(*) FILTER (WHERE host IS NOT NULL AND date_ms IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE host IS NULL) AS raw_only,
       count(*) FILTER (WHERE host IS NOT NULL AND date_ms IS NULL) AS bad_date
FROM rows GROUP BY source"""

LATE_WRITTEN_LINES_SQL = f"""WITH {_INPUT},
{_parsed("input", "rows")},
dated AS (
  SELECT CAST(regexp_extract(source, '(\\d{{4}}-\\d{{2}}-\\d{{2}})$', 1) AS DATE) AS file_day,
         CAST(make_timestamp(date_ms * 1000) AS DATE) AS event_day
  FROM rows WHERE date_ms IS NOT NULL
)
SELECT file_day, count(*) AS lines, count(*) FILTER (WHERE event_day < file_day) AS late,
       CAST(greatest(max(datediff('day', event_day, file_day)), 0) AS INTEGER) AS max_days_late
FROM dated GROUP BY file_day"""

HOST_TOTALS_DELIVERIES_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ingested WHERE host IS NOT NULL GROUP BY host"""

DAILY_HOST_TOTALS_SQL = f"""WITH {LOG_ROWS_CTE}
SELECT CAST(make_timestamp(date_ms * 1000) AS DATE) AS day, host,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM ingested WHERE host IS NOT NULL GROUP BY ALL"""

CORRELATE_DELIVERIES_SQL = f"""WITH {LOG_ROWS_CTE},
points AS (SELECT count(*) AS x, sum(bytes) AS y FROM ingested
           WHERE host IS NOT NULL GROUP BY host),
{report_sql("points")}"""

LOAD_COUNTS_BY_POSITION_SQL = f"""WITH {_INPUT},
positions AS (SELECT DISTINCT ON (source, "offset") * FROM input),
{_parsed("positions", "rows")}
SELECT source, count(*) AS rows, count(DISTINCT line) AS distinct_lines,
       count(*) FILTER (WHERE host IS NOT NULL AND date_ms IS NOT NULL) AS parsed,
       count(*) FILTER (WHERE host IS NULL) AS raw_only,
       count(*) FILTER (WHERE host IS NOT NULL AND date_ms IS NULL) AS bad_date
FROM rows GROUP BY source"""

_MERGED = """
merged AS (
  SELECT * FROM store_rows
  UNION ALL
  SELECT * FROM ingested WHERE row_key NOT IN (SELECT row_key FROM store_rows)
)"""

MERGE_INTO_STORE_SQL = f"WITH {STORE_ROWS_CTE}, {LOG_ROWS_CTE}, {_MERGED} SELECT * FROM merged"

MERGE_AND_CORRELATE_SQL = f"""WITH {STORE_ROWS_CTE}, {LOG_ROWS_CTE}, {_MERGED},
points AS (SELECT count(*) AS x, sum(bytes) AS y FROM merged WHERE host IS NOT NULL GROUP BY host),
{report_sql("points")}"""


def _keys(table: str) -> str:
    return f"""SELECT DISTINCT md5(CASE WHEN "offset" = 0 AND starts_with(line, chr(65279))
                            THEN substr(line, 2) ELSE line END) AS k FROM {table}"""


DELIVERY_OVERLAP_SQL = f"""WITH
late AS ({_keys("late_lines")}),
first AS ({_keys("access_lines")}),
stored AS (SELECT DISTINCT lower(hex(row_key)) AS k FROM log_cells),
classes AS (
  SELECT CASE WHEN f.k IS NOT NULL AND s.k IS NOT NULL THEN 'in_both'
              WHEN f.k IS NOT NULL THEN 'first_only'
              WHEN s.k IS NOT NULL THEN 'store_only' ELSE 'new' END AS class
  FROM late l LEFT JOIN first f USING (k) LEFT JOIN stored s USING (k)
)
SELECT c.class, count(classes.class) AS lines
FROM (VALUES ('in_both'), ('first_only'), ('store_only'), ('new')) c(class)
LEFT JOIN classes USING (class) GROUP BY c.class"""

DUPLICATE_INPUT_ROWS_SQL = """
WITH rows AS (SELECT * FROM access_lines UNION ALL SELECT * FROM late_lines),
per_source AS (
  SELECT source, count(*) AS rows, count(*) - count(DISTINCT "offset") AS repeated
  FROM rows GROUP BY source
),
resent AS (
  SELECT DISTINCT source, replace(source, '/resend/', '/') AS orig, "offset", line
  FROM rows WHERE contains(source, '/resend/')
),
copies AS (
  SELECT r.source, any_value(r.orig) AS orig
  FROM resent r
  WHERE r.orig IN (SELECT source FROM access_lines)
  GROUP BY r.source
  HAVING count(*) FILTER (WHERE NOT EXISTS (
    SELECT 1 FROM access_lines a
    WHERE a.source = r.orig AND a."offset" = r."offset" AND a.line = r.line)) = 0
)
SELECT p.source, p.rows, p.repeated, c.orig AS resend_of
FROM per_source p LEFT JOIN copies c USING (source)
WHERE p.repeated > 0 OR c.orig IS NOT NULL"""

STORE_REPARSE_DIFF_SQL = STORE_REPARSE_DIFF_SQL_TEMPLATE.format(
    store_rows=STORE_ROWS_CTE,
    reparsed=f"""stored AS (
  SELECT row_key, line, host AS stored_host, date_ms AS stored_date_ms,
         path AS stored_path, bytes AS stored_bytes FROM store_rows
),
{_parsed("stored", "reparsed")}""",
)


def ingested_cte(relation: str, name: str, tz: str = "UTC") -> str:
    """CTEs ending in ``name``: the ingest rows of the lines of one relation.

    ``relation`` has a ``line`` column and, when the byte-order mark is to be
    removed at offset 0, an ``"offset"`` column. ``tz`` is the zone clock
    times are read in.
    """
    date_ms = "date_ms"
    if tz != "UTC":
        date_ms = f"epoch_ms(make_timestamp(date_ms * 1000) AT TIME ZONE '{tz}')"
    return f"""
{name}_lines AS (SELECT DISTINCT line FROM {relation}),
{_parsed(f"{name}_lines", f"{name}_built")},
{name} AS (
  SELECT md5(line) AS row_key, line, host, {date_ms} AS date_ms, path, bytes
  FROM {name}_built WHERE host IS NULL OR date_ms IS NOT NULL
)"""


def _clean(table: str) -> str:
    return f"""(SELECT CASE WHEN "offset" = 0 AND starts_with(line, chr(65279))
                     THEN substr(line, 2) ELSE line END AS line, source FROM {table})"""


DAILY_CORRELATION_SQL = f"""WITH {LOG_ROWS_CTE},
points AS (
  SELECT CAST(make_timestamp(date_ms * 1000) AS DATE) AS day, count(*) AS x, sum(bytes) AS y
  FROM ingested WHERE host IS NOT NULL GROUP BY 1, host
)
{wide_stats_sql("points", "day")}"""


def upsert_loads_sql(first: str, second: str) -> str:
    """Rows added and held after loading ``first``, ``second``, then ``second`` again."""
    return f"""WITH {ingested_cte(first, "one")}, {ingested_cte(second, "two")},
counts AS (
  SELECT (SELECT count(*) FROM one) AS a,
         (SELECT count(*) FROM two WHERE row_key NOT IN (SELECT row_key FROM one)) AS b
)
SELECT 1 AS load_no, a AS added, a AS total FROM counts UNION ALL
SELECT 2, b, a + b FROM counts UNION ALL
SELECT 3, 0, a + b FROM counts"""


def rezone_sql(first: str, second: str, tz: str = "America/New_York") -> str:
    """``first`` read in UTC as version 1, ``second`` read in ``tz`` as version 2, newest wins."""
    return f"""WITH {ingested_cte(first, "one")}, {ingested_cte(second, "two", tz)},
versions AS (SELECT 1 AS v, * FROM one UNION ALL SELECT 2 AS v, * FROM two)
SELECT row_key, line, host, date_ms, path, bytes FROM versions
QUALIFY row_number() OVER (PARTITION BY row_key ORDER BY v DESC) = 1"""


UPSERT_DELIVERIES_SQL = upsert_loads_sql(_clean("access_lines"), _clean("late_lines"))

REZONE_RELOAD_SQL = rezone_sql(_clean("access_lines"), _clean("late_lines"))

# Each line is added on the first file day it appears on; every file day is reported.
BACKFILL_BY_DAY_SQL = f"""WITH {_INPUT},
dated AS (
  SELECT line, CAST(regexp_extract(source, '(\\d{{4}}-\\d{{2}}-\\d{{2}})$', 1) AS DATE) AS day
  FROM input
),
days AS (SELECT DISTINCT day FROM dated),
first_day AS (SELECT line, min(day) AS day FROM dated GROUP BY line),
{_parsed("first_day", "built")},
added AS (
  SELECT day, count(*) AS added FROM built WHERE host IS NULL OR date_ms IS NOT NULL GROUP BY day
)
SELECT day, coalesce(added, 0) AS added,
       sum(coalesce(added, 0)) OVER (ORDER BY day) AS held
FROM days LEFT JOIN added USING (day)"""

# The store after reading every stored line again in UTC: new fields where the
# line matches and its date reads, else the stored ones.
REPARSE_STORE_DATES_SQL = f"""WITH {STORE_ROWS_CTE},
stored AS (
  SELECT row_key, line, host AS stored_host, date_ms AS stored_date_ms,
         path AS stored_path, bytes AS stored_bytes FROM store_rows
),
{_parsed("stored", "reparsed")}
SELECT row_key, line,
       CASE WHEN ok THEN host ELSE stored_host END AS host,
       CASE WHEN ok THEN date_ms ELSE stored_date_ms END AS date_ms,
       CASE WHEN ok THEN path ELSE stored_path END AS path,
       CASE WHEN ok THEN bytes ELSE stored_bytes END AS bytes
FROM (SELECT *, coalesce(host IS NOT NULL AND date_ms IS NOT NULL, false) AS ok FROM reparsed)"""

STATUS_BREAKDOWN_SQL = f"""WITH {LOG_ROWS_CTE},
coded AS (
  SELECT host, regexp_extract(line, '{STATUS_PATTERN}', 1) AS code, bytes
  FROM ingested WHERE host IS NOT NULL
)
SELECT host, CASE WHEN length(code) = 3 THEN substr(code, 1, 1) || 'xx' ELSE 'other' END
         AS status_class,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM coded GROUP BY ALL"""

STATUS_CORRELATION_SQL = f"""WITH {LOG_ROWS_CTE},
points AS (
  SELECT count(*) AS x, sum(bytes) AS y FROM ingested
  WHERE host IS NOT NULL AND regexp_extract(line, '{STATUS_PATTERN}', 1) LIKE '2__'
  GROUP BY host
),
{report_sql("points")}"""


def _part_that_breaks() -> str:
    beginning, whens = "^", []
    for name, part in LOG_LINE_PARTS:
        beginning += part
        whens.append(f"WHEN NOT regexp_matches(line, '{beginning}') THEN '{name}'")
    return f"CASE {' '.join(whens)} ELSE 'end' END"


UNMATCHED_LINE_CAUSES_SQL = f"""WITH {_INPUT}
SELECT source, {_part_that_breaks()} AS part, count(*) AS rows
FROM input WHERE NOT regexp_matches(line, '{LOG_LINE_PATTERN}') GROUP BY ALL"""

RAW_LINE_TEMPLATES_SQL = f"""WITH {_INPUT},
lines AS (
  SELECT DISTINCT line, regexp_extract_all(line, '[^ \\t\\n\\v\\f\\r]+') AS words
  FROM input WHERE NOT regexp_matches(line, '{LOG_LINE_PATTERN}')
),
placed AS (
  SELECT line, len(words) AS size, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM lines
),
shares AS (
  SELECT *, count(*) OVER (PARTITION BY size, place, word) * 2
            >= count(*) OVER (PARTITION BY size, place) AS is_fixed
  FROM placed
),
shapes AS (
  SELECT line, string_agg(CASE WHEN is_fixed THEN word ELSE '*' END, ' ' ORDER BY place) AS template
  FROM shares GROUP BY line
)
SELECT coalesce(template, '') AS template, count(*) AS lines, min(line) AS example
FROM lines LEFT JOIN shapes USING (line) GROUP BY 1"""
