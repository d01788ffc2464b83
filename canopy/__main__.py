"""Run one job from the command line and print its result.

    spark-submit --py-files canopy.zip canopy/__main__.py train_evaluate /data/reviews_folder
    python -m canopy gain_ranking /data/reviews_folder --rows 20

The job name is a function of ``canopy.plans`` taking (spark, data_dir), or one
that reads delivered TSV files below a folder; jobs that write tables use ``spark.canopy.output.dir`` or the checkpoint folder of the
session.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import DataFrame, SparkSession

from canopy.plans import documents, feeds, reviews, stored, streams, texts, training, validation
from canopy.plans.common import output_path

FILE_JOB = ["spark", "files_root", "out_dir"]
MODULES = (reviews, training, validation, texts, feeds, stored, documents, streams)


def _is_job(fn, module) -> bool:
    if not inspect.isfunction(fn) or fn.__module__ != module.__name__:
        return False
    params = list(inspect.signature(fn).parameters)
    return params[:2] in (["spark", "data_dir"], FILE_JOB[:2])


def find_job(name: str):
    for module in MODULES:
        fn = getattr(module, name, None)
        if not name.startswith("_") and _is_job(fn, module):
            return fn
    jobs = sorted(n for m in MODULES for n, f in vars(m).items() if not n.startswith("_") and _is_job(f, m))
    raise SystemExit(f"unknown job {name!r}; jobs: {', '.join(jobs)}")


def run(spark: SparkSession, name: str, folder: str) -> DataFrame:
    job = find_job(name)
    if list(inspect.signature(job).parameters) == FILE_JOB:
        return job(spark, folder, output_path(spark, name))
    return job(spark, folder)


def main() -> None:
    parser = argparse.ArgumentParser(prog="canopy", description=__doc__.splitlines()[0])
    parser.add_argument("job", help="job name, e.g. train_evaluate, gain_ranking, id3_fit")
    parser.add_argument("data_dir", help="folder holding the input tables")
    parser.add_argument("--rows", type=int, default=50, help="rows to print")
    args = parser.parse_args()
    spark = SparkSession.builder.appName(f"canopy-{args.job}").getOrCreate()
    run(spark, args.job, args.data_dir).show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
