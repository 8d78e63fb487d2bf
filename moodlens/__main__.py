"""Command line: run one job over a warehouse folder.

    python -m moodlens sentiment_counts /data/warehouse [--show 20] [--out /data/results/counts]

With ``--out`` the job's result is also stored as parquet in that new folder. Jobs over capture
files also need ``--capture-folder``.
"""

from __future__ import annotations

import argparse
import inspect
from collections.abc import Callable

from moodlens.plans import insights, jobs
from moodlens.session import build_session


def required(job: Callable) -> list[str]:
    """The names of a job's arguments without a default."""
    return [p.name for p in inspect.signature(job).parameters.values() if p.default is p.empty]


def all_jobs() -> dict[str, Callable]:
    """Every job that the command line can give all arguments."""
    return {name: fn for module in (jobs, insights) for name, fn in sorted(vars(module).items())
            if inspect.isfunction(fn) and fn.__module__ == module.__name__ and not name.startswith("_")
            and required(fn) in (["spark", "folder"], ["spark", "folder", "capture_folder"])}


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="moodlens", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=sorted(all_jobs()))
    parser.add_argument("folder", help="warehouse folder holding the stored tables")
    parser.add_argument("--capture-folder", help="folder of capture text files, for the jobs that read one")
    parser.add_argument("--show", type=int, default=20, help="rows to print")
    parser.add_argument("--out", help="new folder to store the result in as parquet")
    parser.add_argument("--master", help="Spark master, when not set by spark-submit")
    args = parser.parse_args(argv)
    job = all_jobs()[args.job]
    takes_files = "capture_folder" in required(job)
    if takes_files != bool(args.capture_folder):
        parser.error(f"{args.job} {'needs' if takes_files else 'takes no'} --capture-folder")
    spark = build_session(master=args.master)
    result = job(spark, args.folder, *[args.capture_folder] * takes_files)
    if args.out:
        result.write.mode("errorifexists").parquet(args.out)
    result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
