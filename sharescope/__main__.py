"""Run the full access report from the command line, e.g. under spark-submit.

    spark-submit --conf spark.checkpoint.dir=hdfs:///shared/ckpt \\
        sharescope/__main__.py <snapshot folder> <output folder> [--format json] [--one-file]

Loads and checks the nine tables, keeps in-scope resources, normalises
policies, builds the sorted report and writes CSV, header and quarantine under
``<output>/runs/<run_id>/``, committing the run in ``<output>/commits/``.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from sharescope.plans.run import checkup_run


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="sharescope", description=__doc__.splitlines()[0])
    parser.add_argument("snapshot", help="folder holding one export per inventory table")
    parser.add_argument("output", help="folder to write the run into")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json"])
    parser.add_argument("--one-file", action="store_true", help="write the report as a single CSV file")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("sharescope").getOrCreate()
    result = checkup_run(spark, args.snapshot, args.output, fmt=args.format, one_file=args.one_file)
    print(f"committed run {result.run_id} at {result.run_dir}")


if __name__ == "__main__":
    main()
