"""DuckDB SQL that states what the jobs about visitors return, for tests.

Requests are put in order host by host and compared one with the next, which is the
plain way to say it; the jobs themselves avoid that order.
"""

from loglens.plans.delivery_sql import LOG_ROWS_CTE
from loglens.plans.store_sql import STORE_ROWS_CTE


def _numbered_visits(rows: str) -> str:
    """CTEs that give each request of ``rows`` the number of its host's visit, for a gap of 30 minutes."""
    return f"""
requests AS (SELECT * FROM {rows} WHERE host IS NOT NULL AND date_ms IS NOT NULL),
paused AS (
  SELECT *, date_ms - lag(date_ms) OVER (PARTITION BY host ORDER BY date_ms, row_key) > 1800000 AS later
  FROM requests
),
numbered AS (
  SELECT *, count(*) FILTER (WHERE later) OVER (PARTITION BY host ORDER BY date_ms, row_key) AS visit
  FROM paused
)"""


_VISITS = """
SELECT host, min(date_ms) AS first_ms, max(date_ms) AS last_ms, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes
FROM numbered GROUP BY host, visit"""

HOST_SESSIONS_SQL = f"WITH {STORE_ROWS_CTE}, {_numbered_visits('store_rows')} {_VISITS}"

HOST_SESSIONS_OF_DELIVERIES_SQL = f"WITH {LOG_ROWS_CTE}, {_numbered_visits('ingested')} {_VISITS}"

PAGE_TRANSITIONS_SQL = f"""WITH {STORE_ROWS_CTE}, {_numbered_visits("store_rows")},
pages AS (SELECT host, visit, date_ms, row_key, split_part(path, '?', 1) AS page FROM numbered),
steps AS (
  SELECT page AS from_page, lead(page) OVER one_visit AS to_page,
         lead(row_key) OVER one_visit IS NOT NULL AS goes_on
  FROM pages WINDOW one_visit AS (PARTITION BY host, visit ORDER BY date_ms, row_key)
)
SELECT from_page, to_page, count(*) AS transitions,
       count(*) / sum(count(*)) OVER (PARTITION BY from_page) AS next_share
FROM steps WHERE goes_on GROUP BY from_page, to_page"""

RETURNING_HOSTS_SQL = f"""WITH {STORE_ROWS_CTE},
days AS (
  SELECT DISTINCT CAST(epoch_ms(date_ms) AS DATE) AS day, host
  FROM store_rows WHERE host IS NOT NULL AND date_ms IS NOT NULL
)
SELECT today.day, count(*) AS hosts, count(yesterday.host) AS returning
FROM days today LEFT JOIN days yesterday
  ON today.host = yesterday.host AND today.day = yesterday.day + 1
GROUP BY today.day"""

RETRIES_AFTER_ERRORS_SQL = f"""WITH {LOG_ROWS_CTE},
requests AS (
  SELECT row_key, host, path, date_ms,
         regexp_matches(line, '" 5[0-9][0-9] [0-9]+$') AS is_error
  FROM ingested WHERE host IS NOT NULL
)
SELECT e.row_key, e.host, e.path, e.date_ms AS error_ms, min(r.date_ms) AS retry_ms,
       bool_or(NOT r.is_error) FILTER (WHERE r.date_ms = first_ms) AS recovered
FROM (
  SELECT *, (SELECT min(n.date_ms) FROM requests n
             WHERE n.host = x.host AND n.path = x.path AND n.date_ms > x.date_ms) AS first_ms
  FROM requests x WHERE is_error
) e LEFT JOIN requests r ON r.host = e.host AND r.path = e.path AND r.date_ms = first_ms
GROUP BY ALL"""
