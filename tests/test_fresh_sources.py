"""Jobs read their source anew, and stored tables are merged, not replaced."""

import os
import random
import shutil
import tempfile

import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from canopy import __main__ as cli
from canopy.operators.tree import fit_tree, observed_domains
from canopy.plans import feeds, reviews


def copy_of(folder, *tables):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    for t in tables:
        shutil.copy(f"{folder}/{t}.parquet", root)
        os.chmod(f"{root}/{t}.parquet", 0o644)
    return root


def test_upsert_keeps_reviews_that_the_new_batch_lacks(spark, sf0001):
    root = copy_of(sf0001, "reviews")
    first = feeds.upsert_reviews(spark, root).count()
    assert feeds.upsert_reviews(spark, root).count() == first
    pq.write_table(pq.read_table(f"{root}/reviews.parquet").slice(0, 20), f"{root}/reviews.parquet")
    assert feeds.upsert_reviews(spark, root).count() == first


def test_many_attributes_are_told_apart(spark):
    rng = random.Random(1)
    names = [f"a{i}" for i in range(34)]
    # Only the last two attributes tell the label: their exclusive or, with a lean to a33.
    rows = []
    for _ in range(400):
        bits = [str(rng.randint(0, 1)) for _ in names]
        rows.append((*bits, "yes" if bits[33] == "1" and bits[32] == "1" else "no"))
    df = spark.createDataFrame(rows, [*names, "label"])
    nodes, _ = fit_tree(df, names, "label", observed_domains(df, names), 150, "shannon")
    splits = {r.node_id: r.split_attribute for r in nodes.where("split_attribute IS NOT NULL").collect()}
    assert set(splits.values()) == {"a32", "a33"} and len(splits) == 2


def test_flag_columns(spark, sf0001):
    assert reviews.yn_flags(spark, sf0001).columns == ["review_id", "vine_flag", "verified_flag"]
    assert reviews.validate_reviews(spark, sf0001).columns[2] == "reason"


def test_command_line_runs_a_folder_of_files(spark):
    root = tempfile.mkdtemp(prefix="run-", dir="/tmp")
    # Made-up review lines.
    line = "US\t1\tR{}\tP\t1\tt\tToys\t{}\t{}\t2\tY\tN\th\tbody\t2015-08-31\n"
    with open(f"{root}/a.tsv", "w") as out:
        out.write("header\n" + "".join(line.format(i, i % 5 + 1, i % 3) for i in range(60)))
    row = cli.run(spark, "train_evaluate_files", root).first()
    assert row.n_train + row.n_test == 60
