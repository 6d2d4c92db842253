"""Run one layer stage, or all of them in order, from what is stored.

    python -m citylayers all --root /lake/311 --exports /landing/311 --layout csv

Prints one line of JSON per stage: its name, whether it was written or skipped, and the number of
rows written.  A stage whose input is missing is skipped, which is not an error.  Spark takes its
settings from its own configuration, for example when started by spark-submit.
"""

from __future__ import annotations

import argparse
import json
import sys
from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import SparkSession

from citylayers.config import LayerConfig
from citylayers.plans.layers import STAGES


def parse_arguments(argv: Sequence[str] | None = None) -> tuple[list[str], LayerConfig]:
    """The stages to run, and where the tables are."""
    parser = argparse.ArgumentParser(prog="python -m citylayers", description="Run the layer stages.")
    parser.add_argument("stage", choices=[*STAGES, "all"])
    parser.add_argument("--root", required=True, help="folder that holds all tables")
    parser.add_argument("--exports", help="raw exports, if they are not below the root folder")
    parser.add_argument("--layout", choices=["lines", "csv"], default="lines", help="a table of lines, or CSV files")
    parser.add_argument("--glob", default=LayerConfig.raw_glob, help="which files below the exports folder to load")
    parser.add_argument("--format", default="parquet", help="table format")
    args = parser.parse_args(argv)
    cfg = LayerConfig.under(args.root, args.format)
    cfg = replace(cfg, raw_exports=args.exports or cfg.raw_exports, raw_layout=args.layout, raw_glob=args.glob)
    return list(STAGES) if args.stage == "all" else [args.stage], cfg


def main(argv: Sequence[str] | None = None) -> None:
    stages, cfg = parse_arguments(argv)
    spark = SparkSession.builder.appName(f"citylayers {' '.join(stages)}").getOrCreate()
    for name in stages:
        result = STAGES[name](spark, cfg)
        print(json.dumps({"stage": result.stage, "status": result.status, "rows_written": result.rows_written}), flush=True)


if __name__ == "__main__":
    sys.exit(main())
