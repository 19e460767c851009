"""DuckDB SQL that states what the store jobs return, for tests.

Each constant reads ``log_cells`` as a view and computes one job's result
independently of Spark. Sums are widened to HUGEINT before they are rounded
to double; r comes from centered aggregates and is NaN where undefined.
"""

from loglens.functions.parse import PATH_SEGMENT_PATTERN

# Newest version of each cell, then one flat row per key.
STORE_ROWS_CTE = """
newest AS (
  SELECT row_key, family, qualifier, max(ts) AS ts, arg_max(value, ts) AS value
  FROM log_cells GROUP BY ALL
),
store_rows AS (
  SELECT lower(hex(row_key)) AS row_key,
         max(CASE WHEN family = 'raw' AND qualifier = 'line' THEN decode(value) END) AS line,
         max(CASE WHEN family = 'struct' AND qualifier = 'host' THEN decode(value) END) AS host,
         max(CASE WHEN family = 'struct' AND qualifier = 'date'
                  THEN TRY_CAST(decode(value) AS BIGINT) END) AS date_ms,
         max(CASE WHEN family = 'struct' AND qualifier = 'path' THEN decode(value) END) AS path,
         max(CASE WHEN family = 'struct' AND qualifier = 'bytes'
                  THEN TRY_CAST(decode(value) AS BIGINT) END) AS bytes
  FROM newest GROUP BY 1
)"""

_HOST_TOTALS = """
host_totals AS (
  SELECT host, count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes
  FROM store_rows WHERE host IS NOT NULL GROUP BY host
)"""


def report_sql(points: str) -> str:
    """The eight-row report over a ``(x, y)`` relation named ``points``."""
    return f"""
stats AS (
  SELECT count(*) AS n,
         coalesce(sum(x::HUGEINT), 0)::DOUBLE AS sx,
         coalesce(sum(x::HUGEINT * x::HUGEINT), 0)::DOUBLE AS sx2,
         coalesce(sum(y::HUGEINT), 0)::DOUBLE AS sy,
         coalesce(sum(y::HUGEINT * y::HUGEINT), 0)::DOUBLE AS sy2,
         coalesce(sum(x::HUGEINT * y::HUGEINT), 0)::DOUBLE AS sxy,
         CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
              THEN greatest(-1.0, least(1.0, covar_pop(x::DOUBLE, y::DOUBLE)
                   / (stddev_pop(x::DOUBLE) * stddev_pop(y::DOUBLE))))
              ELSE 'NaN'::DOUBLE END AS r
  FROM {points}
)
SELECT 1 AS pos, 'n' AS stat, n::DOUBLE AS value FROM stats UNION ALL
SELECT 2, 'Sx', sx FROM stats UNION ALL
SELECT 3, 'Sx2', sx2 FROM stats UNION ALL
SELECT 4, 'Sy', sy FROM stats UNION ALL
SELECT 5, 'Sy2', sy2 FROM stats UNION ALL
SELECT 6, 'Sxy', sxy FROM stats UNION ALL
SELECT 7, 'r', r FROM stats UNION ALL
SELECT 8, 'r2', r * r FROM stats"""


def wide_stats_sql(points: str, by: str) -> str:
    """The eight statistics as columns, one row per ``by`` group of ``(x, y)`` points."""
    return f"""
SELECT {by}, count(*)::DOUBLE AS n,
       sum(x::HUGEINT)::DOUBLE AS Sx,
       sum(x::HUGEINT * x::HUGEINT)::DOUBLE AS Sx2,
       sum(y::HUGEINT)::DOUBLE AS Sy,
       sum(y::HUGEINT * y::HUGEINT)::DOUBLE AS Sy2,
       sum(x::HUGEINT * y::HUGEINT)::DOUBLE AS Sxy,
       CASE WHEN count(*) >= 2 AND min(x) < max(x) AND min(y) < max(y)
            THEN greatest(-1.0, least(1.0, covar_pop(x::DOUBLE, y::DOUBLE)
                 / (stddev_pop(x::DOUBLE) * stddev_pop(y::DOUBLE))))
            ELSE 'NaN'::DOUBLE END AS r,
       r * r AS r2
FROM {points} GROUP BY {by}"""


FLATTEN_LOG_CELLS_SQL = f"WITH {STORE_ROWS_CTE} SELECT * FROM store_rows"

LATEST_CELL_VERSIONS_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT lower(hex(row_key)) AS row_key, family, qualifier, ts, value FROM newest"""

SCAN_PARSED_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT row_key, host, date_ms, path, bytes FROM store_rows WHERE host IS NOT NULL"""

STORE_RAW_ONLY_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT row_key, line FROM store_rows WHERE host IS NULL"""

STORE_HOST_TOTALS_SQL = f"WITH {STORE_ROWS_CTE}, {_HOST_TOTALS} SELECT * FROM host_totals"

PROJECT_HOST_BYTES_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT row_key, host, bytes FROM store_rows WHERE host IS NOT NULL"""

STORE_CORRELATION_REPORT_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS},
points AS (SELECT requests AS x, total_bytes AS y FROM host_totals),
{report_sql("points")}"""

STORE_CORRELATION_STATS_SQL = f"""WITH report AS ({STORE_CORRELATION_REPORT_SQL})
SELECT max(value) FILTER (WHERE stat = 'n') AS n,
       max(value) FILTER (WHERE stat = 'Sx') AS sx,
       max(value) FILTER (WHERE stat = 'Sx2') AS sx2,
       max(value) FILTER (WHERE stat = 'Sy') AS sy,
       max(value) FILTER (WHERE stat = 'Sy2') AS sy2,
       max(value) FILTER (WHERE stat = 'Sxy') AS sxy,
       nullif(max(value) FILTER (WHERE stat = 'r'), 'NaN'::DOUBLE) AS r,
       nullif(max(value) FILTER (WHERE stat = 'r2'), 'NaN'::DOUBLE) AS r2
FROM report"""

STORE_MOMENT_SUMS_SQL = f"""WITH report AS ({STORE_CORRELATION_REPORT_SQL})
SELECT max(value) FILTER (WHERE stat = 'n') AS n,
       max(value) FILTER (WHERE stat = 'Sx') AS Sx,
       max(value) FILTER (WHERE stat = 'Sx2') AS Sx2,
       max(value) FILTER (WHERE stat = 'Sy') AS Sy,
       max(value) FILTER (WHERE stat = 'Sy2') AS Sy2,
       max(value) FILTER (WHERE stat = 'Sxy') AS Sxy
FROM report"""

CORRELATE_WITHOUT_PROXY_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS},
points AS (SELECT requests AS x, total_bytes AS y FROM host_totals
           WHERE host <> 'gw-proxy.cachefarm.example'),
{report_sql("points")}"""

CORRELATE_CASE_FOLDED_SQL = f"""WITH {STORE_ROWS_CTE},
points AS (SELECT count(*) AS x, sum(bytes) AS y FROM store_rows
           WHERE host IS NOT NULL GROUP BY lower(host)),
{report_sql("points")}"""

CORRELATE_FIRST_JULY_WEEK_SQL = f"""WITH {STORE_ROWS_CTE},
points AS (SELECT count(*) AS x, sum(bytes) AS y FROM store_rows
           WHERE host IS NOT NULL
             AND date_ms >= epoch_ms(TIMESTAMP '2031-07-08 00:00:00')
             AND date_ms < epoch_ms(TIMESTAMP '2031-07-15 00:00:00')
           GROUP BY host),
{report_sql("points")}"""

TOP_HOSTS_BY_REQUESTS_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS}
SELECT CAST(row_number() OVER (ORDER BY requests DESC, total_bytes DESC, host) AS INTEGER) AS rank,
       host, requests, total_bytes
FROM host_totals ORDER BY rank LIMIT 20"""

HOST_SHARE_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS}
SELECT host, requests, total_bytes,
       requests / sum(requests) OVER () AS request_share,
       CASE WHEN sum(total_bytes) OVER () <> 0
            THEN total_bytes / sum(total_bytes) OVER () END AS byte_share
FROM host_totals"""

HOURLY_TRAFFIC_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT make_timestamp((date_ms // 3600000) * 3600000 * 1000)::TIMESTAMP AS hour,
       count(*) AS requests, CAST(sum(bytes) AS BIGINT) AS total_bytes,
       count(DISTINCT host) AS hosts
FROM store_rows WHERE host IS NOT NULL GROUP BY 1"""

# Host points per UTC hour of event time, then the statistics of each hour.
HOURLY_CORRELATION_SQL = f"""WITH {STORE_ROWS_CTE},
points AS (
  SELECT make_timestamp((date_ms // 3600000) * 3600000 * 1000)::TIMESTAMP AS hour,
         count(*) AS x, sum(bytes) AS y
  FROM store_rows WHERE host IS NOT NULL GROUP BY 1, host
)
{wide_stats_sql("points", "hour")}"""

STORE_AS_OF_JULY_22_SQL = FLATTEN_LOG_CELLS_SQL.replace(
    "FROM log_cells GROUP BY ALL",
    "FROM log_cells WHERE ts <= TIMESTAMP '2031-07-22 00:00:00' GROUP BY ALL",
)

CORRELATE_AS_OF_JULY_22_SQL = STORE_CORRELATION_REPORT_SQL.replace(
    "FROM log_cells GROUP BY ALL",
    "FROM log_cells WHERE ts <= TIMESTAMP '2031-07-22 00:00:00' GROUP BY ALL",
)

STORE_VERSION_HISTORY_SQL = """
SELECT lower(hex(row_key)) AS row_key, count(DISTINCT ts) AS versions,
       min(ts) AS first_ts, max(ts) AS last_ts,
       CAST(decode(arg_min(value, ts)) AS BIGINT) AS first_date_ms,
       CAST(decode(arg_max(value, ts)) AS BIGINT) AS last_date_ms,
       CAST(decode(arg_max(value, ts)) AS BIGINT) - CAST(decode(arg_min(value, ts)) AS BIGINT)
         AS shift_ms
FROM log_cells WHERE family = 'struct' AND qualifier = 'date'
GROUP BY row_key HAVING count(DISTINCT ts) >= 2"""

STORE_REPARSE_DIFF_SQL_TEMPLATE = """WITH {store_rows}, {reparsed}
SELECT row_key, stored_date_ms, date_ms AS reparsed_date_ms,
       concat_ws(',',
         CASE WHEN stored_host IS DISTINCT FROM host THEN 'host' END,
         CASE WHEN stored_date_ms IS DISTINCT FROM date_ms THEN 'date_ms' END,
         CASE WHEN stored_path IS DISTINCT FROM path THEN 'path' END,
         CASE WHEN stored_bytes IS DISTINCT FROM bytes THEN 'bytes' END) AS fields
FROM reparsed
WHERE stored_host IS DISTINCT FROM host OR stored_date_ms IS DISTINCT FROM date_ms
   OR stored_path IS DISTINCT FROM path OR stored_bytes IS DISTINCT FROM bytes"""

# The fitted line from exact sums: slope = (n*Sxy - Sx*Sy) / (n*Sx2 - Sx^2).
HOST_BYTES_REGRESSION_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS},
sums AS (
  SELECT count(*) AS n, min(requests) < max(requests) AS varies,
         sum(requests::HUGEINT) AS sx, sum(requests::HUGEINT * requests::HUGEINT) AS sx2,
         sum(total_bytes::HUGEINT) AS sy,
         sum(requests::HUGEINT * total_bytes::HUGEINT) AS sxy
  FROM host_totals
),
fit AS (
  SELECT n, CASE WHEN n >= 2 AND varies
                 THEN (n * sxy - sx * sy)::DOUBLE / (n * sx2 - sx * sx)::DOUBLE END AS slope,
         sx, sy
  FROM sums
),
report AS ({STORE_CORRELATION_REPORT_SQL})
SELECT n, slope, (sy::DOUBLE - slope * sx::DOUBLE) / n AS intercept,
       (SELECT value FROM report WHERE stat = 'r2') AS r2
FROM fit"""

HEAVY_HITTER_HOSTS_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS}
SELECT host, requests AS est_requests FROM host_totals
WHERE requests >= 0.01 * (SELECT sum(requests) FROM host_totals)"""

# Rules per key on the newest cell versions; the store knows five cells.
STORE_INTEGRITY_SQL = f"""WITH {STORE_ROWS_CTE},
per_key AS (
  SELECT row_key,
         max(CASE WHEN family = 'raw' AND qualifier = 'line' THEN value END) AS line,
         count(*) FILTER (WHERE family = 'struct'
                          AND qualifier IN ('host', 'date', 'path', 'bytes')) AS n_struct,
         max(CASE WHEN family = 'struct' AND qualifier = 'date' THEN decode(value) END) AS date_text,
         max(CASE WHEN family = 'struct' AND qualifier = 'bytes' THEN decode(value) END) AS bytes_text,
         count(*) FILTER (WHERE NOT ((family = 'raw' AND qualifier = 'line')
                          OR (family = 'struct' AND qualifier IN ('host', 'date', 'path', 'bytes'))))
           AS unknown
  FROM newest GROUP BY row_key
),
rules AS (
  SELECT lower(hex(row_key)) AS row_key, 'no_line' AS rule FROM per_key WHERE line IS NULL
  UNION ALL
  SELECT lower(hex(row_key)), 'partial_struct' FROM per_key WHERE n_struct BETWEEN 1 AND 3
  UNION ALL
  SELECT lower(hex(row_key)), 'bad_key' FROM per_key
  WHERE line IS NOT NULL AND md5(line) <> lower(hex(row_key))
  UNION ALL
  SELECT lower(hex(row_key)), 'bad_date' FROM per_key
  WHERE date_text IS NOT NULL AND NOT regexp_full_match(date_text, '-?[0-9]+')
  UNION ALL
  SELECT lower(hex(row_key)), 'bad_bytes' FROM per_key
  WHERE bytes_text IS NOT NULL AND NOT regexp_full_match(bytes_text, '[0-9]+')
  UNION ALL
  SELECT lower(hex(row_key)), 'unknown_cell' FROM per_key WHERE unknown > 0
)
SELECT * FROM rules"""

PATH_TOTALS_SQL = f"""WITH {STORE_ROWS_CTE}
SELECT regexp_extract(path, '{PATH_SEGMENT_PATTERN}', 1) AS segment, count(*) AS requests,
       CAST(sum(bytes) AS BIGINT) AS total_bytes, count(DISTINCT host) AS hosts
FROM store_rows WHERE host IS NOT NULL GROUP BY 1"""

PATH_CORRELATION_SQL = f"""WITH {STORE_ROWS_CTE},
points AS (
  SELECT regexp_extract(path, '{PATH_SEGMENT_PATTERN}', 1) AS segment,
         count(*) AS x, sum(bytes) AS y
  FROM store_rows WHERE host IS NOT NULL GROUP BY 1, host
)
{wide_stats_sql("points", "segment")}"""

RANK_CORRELATION_SQL = f"""WITH {STORE_ROWS_CTE}, {_HOST_TOTALS},
ranks AS (
  SELECT rank() OVER (ORDER BY requests) + (count(*) OVER (PARTITION BY requests) - 1) / 2 AS x,
         rank() OVER (ORDER BY total_bytes) + (count(*) OVER (PARTITION BY total_bytes) - 1) / 2 AS y
  FROM host_totals
)
SELECT count(*) AS n,
       CASE WHEN min(x) < max(x) AND min(y) < max(y) THEN corr(x, y) ELSE 'NaN'::DOUBLE END AS rho
FROM ranks"""

ERASE_PROXY_SQL = """
WITH named AS (
  SELECT row_key FROM log_cells
  WHERE family = 'struct' AND qualifier = 'host' AND lower(decode(value)) = 'gw-proxy.cachefarm.example'
  UNION
  SELECT row_key FROM log_cells
  WHERE family = 'raw' AND qualifier = 'line'
    AND regexp_matches(decode(value), '^(?i:gw-proxy\\.cachefarm\\.example)([ \\t]|$)')
)
SELECT DISTINCT row_key, family, qualifier, ts, value FROM log_cells
WHERE row_key NOT IN (SELECT row_key FROM named)"""
