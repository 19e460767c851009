"""Readers of raw log files and line tables."""

from __future__ import annotations

import hashlib
import os

from loglens.operators.lines import build_log_rows
from loglens.sources.lines import read_log_lines, read_log_text, union_inputs


def write_bytes(path: str, data: bytes) -> None:
    with open(path, "wb") as fh:
        fh.write(data)


def test_line_endings(spark, workdir):
    path = os.path.join(workdir, "a.log")
    write_bytes(path, b"a\r\nb\rc\n\nlast")
    got = [r.line for r in read_log_text(spark, path).collect()]
    assert got == ["a", "b", "c", "", "last"]


def test_byte_order_mark_and_invalid_utf8(spark, workdir):
    path = os.path.join(workdir, "b.log")
    write_bytes(path, b"\xef\xbb\xbfd\xffe\n")
    rows = build_log_rows(read_log_text(spark, path)).collect()
    assert [r.line for r in rows] == ["d�e"]
    assert rows[0].row_key == "e7f75d230e5328b0de194715587f6de6"
    assert rows[0].row_key == hashlib.md5("d�e".encode()).hexdigest()


def test_same_path_twice_reads_twice_and_loads_once(spark, workdir):
    path = os.path.join(workdir, "c.log")
    write_bytes(path, b"x\ny\n")
    both = union_inputs(read_log_text(spark, path), read_log_text(spark, path))
    assert both.count() == 4
    assert build_log_rows(both).count() == 2


def test_line_tables_by_folder_and_glob(spark, workdir):
    rows = [("/logs/f", 0, "\ufeffone"), ("/logs/f", 4, "two")]
    df = spark.createDataFrame(rows, "source string, offset bigint, line string")
    df.write.parquet(os.path.join(workdir, "d1", "part"))
    df.write.parquet(os.path.join(workdir, "d2", "part"))
    got = read_log_lines(spark, os.path.join(workdir, "d*", "part"))
    assert sorted(r.line for r in got.collect()) == ["one", "one", "two", "two"]


def test_raw_files_compressed_by_folder_and_glob(spark, workdir):
    import gzip

    folder = os.path.join(workdir, "raw")
    os.makedirs(folder)
    with gzip.open(os.path.join(folder, "access.log.1.gz"), "wb") as fh:
        fh.write(b"\xef\xbb\xbfg1\ng2\n")
    write_bytes(os.path.join(folder, "access.log.2"), b"p1\np2\n")
    by_folder = sorted(r.line for r in read_log_text(spark, folder).collect())
    assert by_folder == ["g1", "g2", "p1", "p2"]
    by_glob = read_log_text(spark, os.path.join(folder, "*.gz")).collect()
    assert sorted(r.line for r in by_glob) == ["g1", "g2"]
    assert all(r.source.endswith("access.log.1.gz") for r in by_glob)
