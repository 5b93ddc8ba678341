"""Run one job from the command line.

    python -m hourcast location_summary /data/forecasts            # show the first rows
    python -m hourcast upsert_forecasts /data/forecasts --out /data/merged
    python -m hourcast --list

``--out`` writes the result as Parquet to a new folder. Stateful jobs keep their snapshots and
checkpoints under ``spark.checkpoint.dir`` (``--checkpoint-dir`` sets it when the session has
none).
"""

from __future__ import annotations

import argparse
import inspect

from hourcast import jobs


def job_names() -> list[str]:
    names = []
    for name, fn in inspect.getmembers(jobs, inspect.isfunction):
        params = list(inspect.signature(fn).parameters)
        if fn.__module__ == jobs.__name__ and params == ["spark", "data_dir"]:
            names.append(name)
    return sorted(names)


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="hourcast", description=__doc__.splitlines()[0])
    parser.add_argument("job", nargs="?", help="job name (see --list)")
    parser.add_argument("data_dir", nargs="?", help="folder holding the <table>.parquet files")
    parser.add_argument("--out", help="write the result as Parquet to this new folder")
    parser.add_argument("--rows", type=int, default=20, help="rows to show without --out")
    parser.add_argument("--master", help="Spark master, for example local[8]")
    parser.add_argument("--checkpoint-dir", help="shared folder for state, if the session has none")
    parser.add_argument("--list", action="store_true", help="list the jobs and exit")
    args = parser.parse_args(argv)
    if args.list or not args.job:
        print("\n".join(job_names()))
        return
    if args.job not in job_names():
        parser.error(f"unknown job {args.job!r}; see --list")
    if not args.data_dir:
        parser.error("data_dir is required")
    from hourcast.session import build_session
    conf = {"spark.checkpoint.dir": args.checkpoint_dir} if args.checkpoint_dir else {}
    spark = build_session(f"hourcast-{args.job}", master=args.master, conf=conf)
    result = getattr(jobs, args.job)(spark, args.data_dir)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    else:
        result.show(args.rows, truncate=False)


if __name__ == "__main__":
    main()
