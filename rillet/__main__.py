"""Run one batch job from the command line.

    python -m rillet <job> <table folder> [--output PATH | --show N] [--master URL]

``<job>`` is a job function of ``rillet.plans`` (for example ``area_counts`` or
``keyed_command_replay``).  With ``--output`` the result is written as Parquet
to a new folder (an existing one is never replaced); otherwise its first
``--show`` rows are printed.
"""

from __future__ import annotations

import argparse
import inspect

from rillet.plans import addresses, geo, keyed, ledger, words
from rillet.session import build_session

_MODULES = (geo, words, addresses, ledger, keyed)


def jobs() -> dict:
    """Every public ``(spark, folder)`` job of the batch plans, by name."""
    found = {}
    for module in _MODULES:
        for name, fn in inspect.getmembers(module, inspect.isfunction):
            if fn.__module__ != module.__name__ or name.startswith("_"):
                continue
            params = list(inspect.signature(fn).parameters.values())
            required = [p for p in params if p.default is inspect.Parameter.empty]
            if [p.name for p in required] == ["spark", "folder"]:
                found[name] = fn
    return found


def main(argv: list[str] | None = None) -> None:
    registry = jobs()
    parser = argparse.ArgumentParser(prog="python -m rillet", description="Run a rillet batch job.",
                                     epilog="jobs: " + ", ".join(sorted(registry)))
    parser.add_argument("job", choices=sorted(registry), metavar="job", help="name of the job to run")
    parser.add_argument("folder", help="folder of <table>.parquet inputs")
    parser.add_argument("--output", help="new folder to write the result to as Parquet")
    parser.add_argument("--show", type=int, default=20, help="rows to print when not writing")
    parser.add_argument("--master", help="Spark master, when not set by the launcher")
    args = parser.parse_args(argv)
    spark = build_session(args.master, app_name=f"rillet-{args.job}")
    result = registry[args.job](spark, args.folder)
    if args.output:
        result.write.mode("errorifexists").parquet(args.output)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
