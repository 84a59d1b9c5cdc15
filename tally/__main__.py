"""Command line: list the jobs, show a job's result, or write it out.

    python -m tally jobs
    python -m tally show roster.nationality_top_k --tables /data/tables -n 20
    python -m tally show corpus.corpus_grep_count --tables /data/tables --set pattern='th[a-z]'
    python -m tally write corpus.corpus_word_count --tables /data/tables --out /data/out/wc
    python -m tally watch --feed /data/feed --keyword storm

A job is ``module.function`` from :mod:`tally.plans`, a function of a session
and a tables folder. ``write`` stores the result as tab-separated text lines
(the default, one line per row in the job's order) or as Parquet, replacing
earlier output at ``--out``. ``--set name=value`` passes a job parameter such
as ``pattern``, ``k`` or ``keyword`` (whole numbers are passed as integers).
``watch`` runs the live keyword stream over a feed folder, printing up to ten
matches per one-second batch until stopped.
"""

from __future__ import annotations

import argparse
import importlib
import inspect
import pkgutil

from tally import plans
from tally.session import build_session
from tally.sinks.text import write_tsv


def _job_modules():
    for info in pkgutil.iter_modules(plans.__path__):
        if not info.name.endswith("_sql"):
            yield info.name, importlib.import_module(f"tally.plans.{info.name}")


def list_jobs() -> list[tuple[str, str]]:
    """``(module.function, summary)`` for every job taking a session and a tables folder."""
    found = []
    for mod_name, module in _job_modules():
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith(("_", "run_")):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "tables"]:
                summary = (inspect.getdoc(fn) or "").split("\n")[0]
                found.append((f"{mod_name}.{name}", summary))
    return sorted(found)


def resolve(job: str):
    mod_name, _, name = job.partition(".")
    return getattr(importlib.import_module(f"tally.plans.{mod_name}"), name)


def job_arguments(pairs: list[str]) -> dict:
    """``name=value`` pairs as keyword arguments; whole numbers become ints."""
    kwargs = {}
    for pair in pairs:
        name, sep, value = pair.partition("=")
        if not sep or not name:
            raise SystemExit(f"--set expects name=value, got {pair!r}")
        kwargs[name] = int(value) if value.lstrip("-").isdigit() else value
    return kwargs


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="tally", description=__doc__,
                                     formatter_class=argparse.RawDescriptionHelpFormatter)
    sub = parser.add_subparsers(dest="command", required=True)
    sub.add_parser("jobs", help="list the jobs")
    show = sub.add_parser("show", help="print the first rows of a job's result")
    show.add_argument("job")
    show.add_argument("--tables", required=True)
    show.add_argument("-n", type=int, default=20)
    write = sub.add_parser("write", help="write a job's result")
    write.add_argument("job")
    write.add_argument("--tables", required=True)
    write.add_argument("--out", required=True)
    write.add_argument("--format", choices=["tsv", "parquet"], default="tsv")
    watch = sub.add_parser("watch", help="run the live keyword stream")
    watch.add_argument("--feed", required=True)
    watch.add_argument("--keyword", default="storm")
    for p in (show, write):
        p.add_argument("--set", action="append", default=[], metavar="NAME=VALUE")
    for p in (show, write, watch):
        p.add_argument("--master", default=None)
    args = parser.parse_args(argv)

    if args.command == "jobs":
        for name, summary in list_jobs():
            print(f"{name:55s} {summary}")
        return
    spark = build_session(args.master)
    if args.command == "show":
        resolve(args.job)(spark, args.tables, **job_arguments(args.set)).show(
            args.n, truncate=False)
    elif args.command == "write":
        df = resolve(args.job)(spark, args.tables, **job_arguments(args.set))
        if args.format == "parquet":
            df.write.mode("overwrite").parquet(args.out)
        else:
            write_tsv(df, df.columns, args.out)
    elif args.command == "watch":
        from tally.plans.messages import run_keyword_console

        run_keyword_console(spark, args.feed, args.keyword).awaitTermination()


if __name__ == "__main__":
    main()
