"""Run one named job from the command line.

    python -m moodlens JOB DATA_DIR [--out PATH] [--show N]
    spark-submit --py-files moodlens.zip moodlens/__main__.py JOB DATA_DIR [--out PATH]

``DATA_DIR`` holds the landed raw tables.  The job's result is written as
Parquet to ``--out`` (replacing it) or, without ``--out``, its first rows are
printed.  ``python -m moodlens --list`` names every job.
"""

from __future__ import annotations

import argparse
import inspect
import sys
from collections.abc import Callable

from moodlens.plans import (
    audience, clusters, corpus_a, corpus_b, explorer, linkage, moods, ratings, rebuild, recommendations, tags,
)
from moodlens.streaming import blocks_stream, current_stream, daily_stream, ratings_stream, sessions_stream, unify_stream

_MODULES = (corpus_a, corpus_b, linkage, ratings, moods, clusters, explorer, rebuild, audience, tags, recommendations)
# Building blocks of the jobs that share the job signature but are not jobs.
_HELPERS = {"clustering_input", "linked_crosswalk", "loaded_titles", "listed_titles", "stored_predictions", "store_monthly_stars"}
_STREAMS = {
    "stream_curate_ratings": ratings_stream.stream_curate_ratings,
    "stream_ingest_prize_ratings": blocks_stream.stream_ingest_prize_ratings,
    "stream_unify_ratings": unify_stream.stream_unify_ratings,
    "stream_daily_rating_counts": daily_stream.stream_daily_rating_counts,
    "stream_current_ratings": current_stream.stream_current_ratings,
    "stream_viewing_sessions": sessions_stream.stream_viewing_sessions,
}


def jobs() -> dict[str, Callable]:
    """Every public job of the plan modules taking ``(spark, data_dir)``, by name."""
    found: dict[str, Callable] = dict(_STREAMS)
    for module in _MODULES:
        for name, fn in vars(module).items():
            if name.startswith("_") or not inspect.isfunction(fn) or fn.__module__ != module.__name__:
                continue
            sig = inspect.signature(fn)
            params = list(sig.parameters.values())
            takes_inputs = [p.name for p in params[:2]] == ["spark", "data_dir"] and all(
                p.default is not inspect.Parameter.empty for p in params[2:]
            )
            returns_frame = sig.return_annotation == "DataFrame"
            if takes_inputs and returns_frame and not name.endswith("_of") and name not in _HELPERS:
                found[name] = fn
    return dict(sorted(found.items()))


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="moodlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder of landed raw tables")
    parser.add_argument("--out", help="write the result here as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print without --out")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    registry = jobs()
    if args.list:
        print("\n".join(registry))
        return 0
    if args.job not in registry or not args.data_dir:
        parser.error(f"give a job ({', '.join(registry)}) and a data folder")
    from pyspark.sql import SparkSession

    spark = SparkSession.builder.appName(f"moodlens {args.job}").getOrCreate()
    result = registry[args.job](spark, args.data_dir)
    if args.out:
        result.write.mode("overwrite").parquet(args.out)
    else:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
