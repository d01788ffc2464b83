"""Delivered lines: positions from storage order, headers, fields, bad lines."""

import os
import tempfile

from canopy.sources import lines
from canopy.sources.tables import read_review_lines


def test_row_index_does_not_depend_on_split_size(spark, sf001):
    path = os.path.join(sf001, "review_lines.parquet")
    base = {(r[0], r[1], r[2]) for r in lines.row_index(spark.read.parquet(path)).collect()}
    spark.conf.set("spark.sql.files.maxPartitionBytes", "65536")
    try:
        small = {(r[0], r[1], r[2]) for r in lines.row_index(spark.read.parquet(path)).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert base == small
    per_file = {}
    for f, i, _ in base:
        per_file.setdefault(f, []).append(i)
    assert all(sorted(v) == list(range(len(v))) for v in per_file.values())


def _write(root, name, text):
    path = os.path.join(root, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8", newline="") as h:
        h.write(text)


def test_text_files_scan_validate_and_parse(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    header = "\t".join(f"c{i}" for i in range(15))
    # Made-up delivered lines: good, quoted, empty, cut short before the body, bad rating,
    # extra fields, cut short before the votes, empty from the body on, only a space, and
    # a file with Windows line ends.
    good = "US\t1\tR1\tP\t1\tt\tToys\t5\t2\t2\tY\tN\th\tbody\t2015-08-31"
    quoted = 'US\t1\tR2\tP\t1\t"quoted\tToys\t2\t0\t0\tN\tY\th\t\t2015-08-31'
    short = "US\t1\tR3\tP\t1\tt\tToys\t5\t2\t2\tY\tN\th"
    stub = "US\t1\tR7\tP\t1\tt\tToys\t5"
    hollow = short + "\t\t"
    bad = "US\t1\tR4\tP\t1\tt\tToys\tx\t2\t2\tY\tN\th\tbody\t2015-08-31"
    extra = good.replace("R1", "R5") + "\tx\ty"
    _write(root, "feed/a.tsv", "\n".join([header, good, quoted, "", short, bad, extra, good, stub, hollow, " "]) + "\n")
    _write(root, "feed/b.tsv", "\r\n".join([header, good.replace("R1", "R6")]) + "\r\n")
    indexed = lines.index_text_files(spark, root)
    assert {(r["file_name"], r["line_index"]) for r in indexed.collect()} == (
        {("feed/a.tsv", i) for i in range(11)} | {("feed/b.tsv", i) for i in range(2)}
    )
    bad_lines = {(r["file_name"], r["line_index"], r["reason"]) for r in
                 lines.validate_review_lines(indexed).collect()}
    few = {("feed/a.tsv", i, "too_few_fields") for i in (4, 8, 9, 10)}
    assert bad_lines == few | {("feed/a.tsv", 5, "bad_star_rating")}
    parsed = {(r["file_name"], r["line_index"]): r for r in lines.parse_review_lines(indexed).collect()}
    assert set(parsed) == {("feed/a.tsv", 1), ("feed/a.tsv", 2), ("feed/a.tsv", 6),
                           ("feed/a.tsv", 7), ("feed/b.tsv", 1)}
    assert parsed[("feed/a.tsv", 2)]["star_rating"] == "low"
    assert parsed[("feed/a.tsv", 2)]["review_length"] == "short"
    assert parsed[("feed/a.tsv", 1)]["vine"] is True
    assert parsed[("feed/b.tsv", 1)]["review_id"] == "R6"


def test_scan_tsv_keeps_empty_pieces_and_strips_one_cr(spark):
    df = spark.createDataFrame(
        [("f", 0, "a\t\tb\t"), ("f", 1, ""), ("f", 2, "x\r\r"), ("f", 3, '"q\tr')],
        "file_name string, line_index long, line string",
    )
    got = {r["line_index"]: (r["fields"], r["n_fields"]) for r in lines.scan_tsv(df).collect()}
    assert got[0] == (["a", "", "b", ""], 4)
    assert got[1] == ([""], 1)
    assert got[2] == (["x\r"], 1)
    assert got[3] == (['"q', "r"], 2)


def test_bad_lines_lose_their_carriage_return(spark):
    df = spark.createDataFrame([("f", 0, "h"), ("f", 1, "x\r"), ("f", 2, "\r")], "file_name string, line_index long, line string")
    assert [tuple(r) for r in lines.validate_review_lines(df).collect()] == [("f", 1, "too_few_fields", "x")]


def test_table_lines_drop_one_header_per_file(spark, sf001):
    indexed = lines.row_index(read_review_lines(spark, sf001))
    kept = lines.drop_header(indexed)
    n_files = indexed.select("file_name").distinct().count()
    assert kept.count() == indexed.count() - n_files
