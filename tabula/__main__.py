"""Run one job as a standalone Spark application.

    python -m tabula list
    python -m tabula run JOB --input TABLES_DIR --output OUT_DIR [--master URL] [--checkpoint-dir DIR]
        [--work-dir DIR] [--table-dir DIR --batch-id N] [--model-dir DIR]

Under ``spark-submit`` the master and resources come from the submit command. The job's main
table is written to ``OUT_DIR/JOB/main`` and each side output (quarantine, predictions, ...) to
``OUT_DIR/JOB/<name>``, all as Parquet. Existing output folders are never replaced: the run fails
instead. A streaming job started again with the same ``--work-dir`` goes on where it stopped; a
stored table given by ``--table-dir`` takes every ``--batch-id`` once.
"""

from __future__ import annotations

import argparse
import json
import posixpath
import sys

from pyspark.sql import SparkSession

from tabula.plans.catalog import JOBS, run
from tabula.session import CHECKPOINT_KEY


def main(argv: list[str] | None = None) -> int:
    """Parse the command line, run the job and write its outputs; returns the exit status."""
    parser = argparse.ArgumentParser(prog="python -m tabula")
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("list", help="list the jobs")
    job = sub.add_parser("run", help="run one job")
    job.add_argument("name", choices=sorted(JOBS))
    job.add_argument("--input", required=True, help="folder with one Parquet table per input")
    job.add_argument("--output", required=True, help="folder that receives the job's outputs")
    job.add_argument("--master", default=None, help="Spark master when not run by spark-submit")
    job.add_argument("--checkpoint-dir", default=None, help=f"shared folder for {CHECKPOINT_KEY}")
    job.add_argument("--work-dir", help="folder in which a streaming job keeps its progress")
    job.add_argument("--table-dir", help="folder of a stored table to merge into")
    job.add_argument("--batch-id", type=int, help="number of the batch to merge")
    job.add_argument("--model-dir", help="folder of a saved model")
    args = parser.parse_args(argv)
    if args.command == "list":
        print("\n".join(sorted(JOBS)))
        return 0
    builder = SparkSession.builder.appName(f"tabula-{args.name}")
    if args.master:
        builder = builder.master(args.master)
    if args.checkpoint_dir:
        builder = builder.config(CHECKPOINT_KEY, args.checkpoint_dir)
    spark = builder.getOrCreate()
    if args.checkpoint_dir:
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    kept = {k: v for k in ("work_dir", "table_dir", "batch_id", "model_dir") if (v := getattr(args, k)) is not None}
    result = run(spark, args.name, args.input, **kept)
    written = {}
    for part, df in [("main", result.main), *result.sides.items()]:
        path = posixpath.join(args.output, args.name, part)
        df.write.parquet(path)
        written[part] = path
    print(json.dumps({"job": args.name, "outputs": written}))
    return 0


if __name__ == "__main__":
    sys.exit(main())
