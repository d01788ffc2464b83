"""Streaming jobs end with the batch results, across batches and restarts."""

import datetime as dt
import os
import tempfile

import pyarrow.parquet as pq
import pytest

from canopy.operators import features as feat
from canopy.operators import versions
from canopy.plans import reviews, streams, training
from canopy.streaming import reviews as sr

from compare import normalize
from fixtures import REVIEW_COLUMNS, review_row


def _chunks(src_dir, dest, parts, start=0, stop=None):
    """Copy the review table into ``parts`` files in stored order; write files [start, stop)."""
    table = pq.read_table(os.path.join(src_dir, "reviews.parquet"))
    size = -(-table.num_rows // parts)
    os.makedirs(dest, exist_ok=True)
    for i in range(start, parts if stop is None else stop):
        pq.write_table(table.slice(i * size, size), os.path.join(dest, f"chunk-{i:03d}.parquet"))


def _run_in_two_parts(spark, src, job, parts=6):
    """Run ``job(stream, out, ck)`` on half the chunks, stop, add the rest, resume."""
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    landing = os.path.join(work, "landing")
    out, ck = os.path.join(work, "out"), os.path.join(work, "ck")
    _chunks(src, landing, parts, 0, parts // 2)
    job(sr.table_stream(spark, landing, "chunk-*.parquet", 1), out, ck).awaitTermination()
    _chunks(src, landing, parts, parts // 2)
    job(sr.table_stream(spark, landing, "chunk-*.parquet", 1), out, ck).awaitTermination()
    return out


def _same(a, b):
    assert normalize(tuple(r) for r in a.collect()) == normalize(tuple(r) for r in b.collect())


def test_ingest_survives_restart(spark, sf001):
    out = _run_in_two_parts(spark, sf001, sr.ingest_reviews)
    batch = feat.parse_reviews(spark.read.parquet(os.path.join(sf001, "reviews.parquet")),
                               ["review_id", "received_at"])
    got = sr.read_batches(spark, f"{out}/features", batch.schema)
    _same(got, batch)


def test_value_counts_and_gains_survive_restart(spark, sf001):
    out = _run_in_two_parts(spark, sf001, sr.value_counts)
    _same(spark.read.parquet(f"{out}/counts"), reviews.value_counts(spark, sf001))
    out = _run_in_two_parts(spark, sf001, sr.information_gain)
    got = {r["attribute"]: r["gain"] for r in spark.read.parquet(f"{out}/gains").collect()}
    want = {r["attribute"]: r["gain"] for r in reviews.information_gain(spark, sf001).collect()}
    assert got == pytest.approx(want, abs=1e-12)


def test_upsert_and_dedupe_survive_restart(spark, sf001):
    raw = spark.read.parquet(os.path.join(sf001, "reviews.parquet"))
    out = _run_in_two_parts(spark, sf001, sr.upsert_reviews)
    _same(sr.current_reviews(spark, out), versions.latest_versions(raw))
    out = _run_in_two_parts(spark, sf001, sr.dedupe_reviews)
    _same(spark.read.parquet(f"{out}/rows"), raw.distinct())


def test_refit_tree_ends_with_the_batch_tree(spark, sf0001):
    out = _run_in_two_parts(spark, sf0001, sr.refit_tree, parts=3)
    nodes, _ = training.fit_counts(training.review_counts(spark, sf0001), spark)
    _same(sr.latest_model(spark, out), nodes)
    versions = spark.read.parquet(f"{out}/versions").select("version").distinct().count()
    assert versions == 3


def test_file_ingest_handles_each_file_once(spark, sf0001):
    from canopy.sources import lines
    from canopy.sources.tables import read_review_lines

    indexed = lines.row_index(read_review_lines(spark, sf0001))
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    root, out, ck = os.path.join(work, "in"), os.path.join(work, "out"), os.path.join(work, "ck")
    files = {}
    for r in indexed.orderBy("file_name", "line_index").collect():
        files.setdefault(r["file_name"], []).append(r["line"])
    names = sorted(files)
    for i, name in enumerate(names):
        path = os.path.join(root, name)
        os.makedirs(os.path.dirname(path), exist_ok=True)
        with open(path, "w", encoding="utf-8", newline="") as h:
            h.write("\n".join(files[name]) + "\n")
        if i == 0:
            sr.ingest_files(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    sr.ingest_files(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    sr.ingest_files(spark, root, out, ck, max_files_per_trigger=1).awaitTermination()
    want = lines.parse_review_lines(indexed)
    _same(sr.read_batches(spark, f"{out}/features", want.schema), want)
    bad = lines.validate_review_lines(indexed)
    _same(sr.read_batches(spark, f"{out}/quarantine", bad.schema), bad)


@pytest.fixture(scope="module")
def two_layouts(spark):
    """The same made-up tables twice: reviews in one file, and in a folder of three."""
    days = [dt.datetime(2015, 8, 1 + k // 9, 12) for k in range(40)]
    rows = [
        review_row(f"R{k % 35}", star=str(k % 5 + 1), votes=str(k % 3), vine="YN"[k % 2], received=day, date=f"2015-08-{k % 4 + 1:02d}")
        for k, day in enumerate(days)
    ]
    table = spark.createDataFrame(rows + rows[:5], REVIEW_COLUMNS).toArrow()
    model = [
        ("r", None, 0, None, None, "vine", 0.1, None, 40),
        ("r.00", "r", 1, "vine", "true", None, None, "Helpful", 20),
        ("r.01", "r", 1, "vine", "false", None, None, "Not Helpful", 20),
    ]
    nodes = spark.createDataFrame([(streams.STREAM_MODEL, *node) for node in model], (
        "model_id string, node_id string, parent_id string, depth int, edge_attribute string, "
        "edge_value string, split_attribute string, gain double, prediction string, n_rows bigint"
    )).toArrow()
    work = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    single, several = os.path.join(work, "single"), os.path.join(work, "several")
    for folder in (single, several):
        os.makedirs(folder)
        pq.write_table(nodes, os.path.join(folder, "tree_nodes.parquet"))
    pq.write_table(table, os.path.join(single, "reviews.parquet"))
    os.makedirs(os.path.join(several, "reviews.parquet"))
    for k in range(3):
        pq.write_table(table.slice(15 * k, 15), os.path.join(several, "reviews.parquet", f"part-{k}.parquet"))
    return single, several


@pytest.mark.parametrize("job", [
    streams.streaming_accuracy_by_day,
    streams.streaming_daily_label_counts,
    streams.streaming_dedupe_reviews,
    streams.streaming_information_gain,
    streams.streaming_ingest_reviews,
    streams.streaming_refit_tree,
    streams.streaming_score_reviews,
    streams.streaming_upsert_reviews,
    streams.streaming_value_counts,
])
def test_a_table_may_be_a_folder_of_files(spark, two_layouts, job):
    single, several = two_layouts
    want = job(spark, single)
    assert want.count()
    _same(job(spark, several), want)
