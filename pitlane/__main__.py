"""Run one job from the command line.

    python -m pitlane driver_standings /data/landing_tables --show 20
    python -m pitlane full_refresh_load /data/landing_tables --output /data/out/fact
    python -m pitlane incremental_batch_load /data/landing --files --store /data/lake --batch-id 2025-03

``--master`` picks the Spark master (default: the one spark-submit gives,
else ``local[*]``); ``--checkpoint-dir`` names the shared work folder when the
cluster does not.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from pitlane import jobs
from pitlane.session import build_session


def _runnable(fn) -> bool:
    params = list(inspect.signature(fn).parameters.values())
    return ([p.name for p in params[:2]] == ["spark", "data_dir"]
            and all(p.default is not inspect.Parameter.empty for p in params[2:]))


def job_names() -> list[str]:
    """Every job callable as ``job(spark, data_dir)``."""
    return sorted(name for name, fn in vars(jobs).items()
                  if inspect.isfunction(fn) and not name.startswith("_")
                  and fn.__module__ == jobs.__name__ and _runnable(fn)
                  and name != "model")


def main(argv: list[str] | None = None) -> int:
    parser = argparse.ArgumentParser(prog="python -m pitlane", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    parser.add_argument("job", choices=job_names())
    parser.add_argument("data_dir", help="folder of landing tables (<entity>.parquet)")
    parser.add_argument("--show", type=int, default=20, help="rows to print (0: none)")
    parser.add_argument("--output", help="write the result as Parquet to this path")
    parser.add_argument("--master", default=None)
    parser.add_argument("--checkpoint-dir", default=None)
    parser.add_argument("--store", help="folder of a lasting lakehouse, for the load jobs")
    parser.add_argument("--batch-id", help="the batch to load or to look at")
    parser.add_argument("--files", action="store_true", default=None,
                        help="data_dir holds landing files in batch folders")
    parser.add_argument("--key-buckets", type=int,
                        help="parts of each season in a new lakehouse's large tables")
    args = parser.parse_args(argv)
    job = getattr(jobs, args.job)
    options = {name: value for name in ("store", "batch_id", "files", "key_buckets")
               if (value := getattr(args, name)) is not None}
    unknown = options.keys() - inspect.signature(job).parameters.keys()
    if unknown:
        parser.error(f"{args.job} takes no {', '.join(sorted(unknown))}")

    spark = build_session(args.master)
    if args.checkpoint_dir and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(args.checkpoint_dir)
    result = job(spark, args.data_dir, **options)
    if args.output:
        result.write.mode("overwrite").parquet(args.output)
    if args.show:
        result.show(args.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
