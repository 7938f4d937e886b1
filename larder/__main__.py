"""Run one job from the command line.

    python -m larder <job> <tables folder> [name=value ...] [--out PATH] [--format parquet|json|csv]

Without ``--out`` the first rows are printed. Parameters are passed to the job as keyword
arguments (numbers become ints). Jobs are looked up in ``larder.plans`` and ``larder.streaming``.
"""

from __future__ import annotations

import argparse
import importlib

JOB_MODULES = ["larder.plans.jobs", "larder.plans.posting", "larder.plans.imports", "larder.plans.reports",
               "larder.plans.entries", "larder.plans.replay", "larder.plans.uploads", "larder.streaming.jobs"]


def find_job(name: str):
    for module in JOB_MODULES:
        m = importlib.import_module(module)
        job = getattr(m, name, None)
        if callable(job) and not name.startswith("_"):
            return job
    raise SystemExit(f"unknown job: {name}")


def parse_params(pairs: list[str]) -> dict:
    params = {}
    for pair in pairs:
        key, _, value = pair.partition("=")
        params[key] = int(value) if value.lstrip("-").isdigit() else value
    return params


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="python -m larder", description="Run a larder job over a folder of tables.")
    parser.add_argument("job")
    parser.add_argument("location")
    parser.add_argument("params", nargs="*", help="name=value parameters of the job")
    parser.add_argument("--out", help="write the result here instead of printing it")
    parser.add_argument("--format", default="parquet", choices=["parquet", "json", "csv"])
    parser.add_argument("--show", type=int, default=20, help="rows to print when there is no --out")
    args = parser.parse_args(argv)

    from larder.session import session

    spark = session()
    result = find_job(args.job)(spark, args.location, **parse_params(args.params))
    if args.out:
        writer = result.write.mode("overwrite")
        getattr(writer, args.format)(args.out)
    else:
        result.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
