"""Command line: publish one project's dataset.

    python -m villus --tables <snapshot folder> --project_id PRJ0000001 --type prod [--otu]
        [--output-root <shared folder>] [--name <dataset name>]

On a cluster, submit ``villus/__main__.py`` with ``spark-submit`` and the
package on ``--py-files``.

Runs exactly one build and publishes it as Parquet plus an external SQL table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from villus.plans.publish import ANIMAL_TYPES, publish_project
from villus.session import configure


def parse_args(argv=None) -> argparse.Namespace:
    parser = argparse.ArgumentParser(description="Build and publish one project's dataset.")
    parser.add_argument("--tables", required=True, help="folder holding <table>.parquet for the ten lab tables")
    parser.add_argument("--project_id", required=True, help="project to publish")
    parser.add_argument("--type", required=True, choices=ANIMAL_TYPES, help="prod (farm) or pets")
    parser.add_argument("--otu", action="store_true", help="publish the OTU matrix instead of the sample table")
    parser.add_argument("--output-root", default=None, help="root folder of published datasets")
    parser.add_argument("--name", default=None, help="dataset name (default: the project ID)")
    return parser.parse_args(argv)


def main(argv=None) -> None:
    args = parse_args(argv)
    spark = configure(SparkSession.builder.appName("villus-publish").getOrCreate())
    table = publish_project(
        spark, args.tables, args.project_id, args.type, args.otu, args.output_root, args.name
    )
    print(f"published {table.count()} rows")


if __name__ == "__main__":
    main()
