"""Run one job and write its result as Parquet.

    spark-submit --py-files marketlens.zip -m marketlens JOB SOURCE_DIR OUTPUT_DIR
    python -m marketlens feature_table /data/tables /data/out/feature_table

SOURCE_DIR holds players.parquet, clubs.parquet, player_valuations.parquet,
appearances.parquet and new_players.parquet.  The session comes from the
launcher (spark-submit settings apply); set spark.checkpoint.dir to a shared
folder on a cluster.
"""

from __future__ import annotations

import argparse
import inspect

from pyspark.sql import SparkSession

from marketlens.plans import explore, features, group_models, models, scoring, splits, tree_models


def _jobs() -> dict:
    """Public functions of the plan modules with the job signature (spark, root) -> DataFrame."""
    found = {}
    for module in (features, explore, splits, models, group_models, tree_models, scoring):
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if name.startswith("_") or fn.__module__ != module.__name__:
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "root"] and fn.__annotations__.get("return") == "DataFrame":
                found[name] = fn
    return found


JOBS = _jobs()


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="marketlens", description=__doc__.split("\n")[0])
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("source_dir")
    parser.add_argument("output_dir")
    args = parser.parse_args(argv)
    spark = (SparkSession.builder.appName(f"marketlens-{args.job}")
             .config("spark.sql.session.timeZone", "UTC")
             .config("spark.sql.adaptive.enabled", "true").getOrCreate())
    JOBS[args.job](spark, args.source_dir).write.mode("errorifexists").parquet(args.output_dir)


if __name__ == "__main__":
    main()
