"""Properties over generated log lines: the report counts distinct parsed lines, and reloads add nothing."""

from __future__ import annotations

import math
import re
from collections import defaultdict

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as hs

from line_frames import lines_frame
from loglens.functions import LOG_LINE_PATTERN
from loglens.operators.stats import correlation_report
from loglens.operators.totals import host_totals
from loglens.plans import ingest as ing

# Generated lines; hosts, paths and sizes are made up for the test. Month "Foo"
# gives an unreadable date, size "-" a raw-only line, user "u1" an unmatched one.
LINE = hs.builds(
    lambda host, user, day, month, path, status, size: (
        f'{host} - {user} [{day:02d}/{month}/2031:10:00:00 +0000] "GET {path} HTTP/1.0" {status} {size}'
    ),
    host=hs.sampled_from(["a.example", "b.example", "c.example", "A.example"]),
    user=hs.sampled_from(["-", "-", "-", "u1"]),
    day=hs.integers(min_value=1, max_value=32),
    month=hs.sampled_from(["Jul", "Jul", "jul", "Foo"]),
    path=hs.sampled_from(["/", "/x", "/y?q=1"]),
    status=hs.sampled_from([200, 304, 404]),
    size=hs.one_of(hs.integers(min_value=0, max_value=10**9).map(str), hs.just("-")),
)


def brute_force_report(lines):
    """The eight statistics computed in plain Python from the distinct lines."""
    totals = defaultdict(lambda: [0, 0])
    for line in set(lines):
        m = re.fullmatch(LOG_LINE_PATTERN[:-1], line)
        if m is None or "/Foo/" in m.group(2):
            continue
        totals[m.group(1)][0] += 1
        totals[m.group(1)][1] += int(m.group(4))
    pts = list(totals.values())
    n = len(pts)
    sx, sy = sum(x for x, _ in pts), sum(y for _, y in pts)
    sx2, sy2 = sum(x * x for x, _ in pts), sum(y * y for _, y in pts)
    sxy = sum(x * y for x, y in pts)
    r = float("nan")
    if n >= 2 and len({x for x, _ in pts}) > 1 and len({y for _, y in pts}) > 1:
        r = (n * sxy - sx * sy) / math.sqrt((n * sx2 - sx * sx) * (n * sy2 - sy * sy))
    return {"n": n, "Sx": sx, "Sx2": sx2, "Sy": sy, "Sy2": sy2, "Sxy": sxy, "r": r}


@settings(max_examples=10, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=hs.lists(LINE, min_size=0, max_size=25).flatmap(
    lambda xs: hs.lists(hs.sampled_from(xs), max_size=10).map(lambda ys: xs + ys) if xs else hs.just(xs)
))
def test_report_counts_distinct_parsed_lines(spark, lines):
    rows, _ = ing.load_rows(lines_frame(spark, lines))
    got = {r.stat: r.value for r in correlation_report(host_totals(rows)).collect()}
    want = brute_force_report(lines)
    for stat in ("n", "Sx", "Sx2", "Sy", "Sy2", "Sxy"):
        assert got[stat] == float(want[stat]), stat
    if math.isnan(want["r"]):
        assert math.isnan(got["r"])
    else:
        assert math.isclose(got["r"], want["r"], rel_tol=1e-9, abs_tol=1e-12)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck))
@given(lines=hs.lists(LINE, min_size=1, max_size=20))
def test_reloading_adds_nothing(spark, tmp_path_factory, lines):
    table = str(tmp_path_factory.mktemp("table") / "t")
    frame = lines_frame(spark, lines)
    first = ing.ingest_lines(spark, frame, table)
    again = ing.ingest_lines(spark, frame, table)
    assert again.added == 0
    assert spark.read.parquet(table).count() == first.added
