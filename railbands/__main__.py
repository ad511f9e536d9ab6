"""``python -m railbands DATA_DIR``: the whole project from delivered CSV files to scored price models."""

from __future__ import annotations

import argparse
from collections.abc import Sequence

from pyspark.sql import SparkSession

from railbands.plans.project import price_project


def main(arguments: Sequence[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="railbands", description="Prepare delivered rail quotes and compare price models.")
    parser.add_argument("data_dir", help="folder of the Parquet tables")
    parser.add_argument("--run-dir", default="Result", help="new folder for all outputs (default: Result)")
    given = parser.parse_args(arguments)
    spark = SparkSession.builder.appName("railbands").getOrCreate()
    price_project(spark, given.data_dir, given.run_dir).show(truncate=False)


if __name__ == "__main__":
    main()
