"""Run a job or report from the command line and write its result as Parquet.

    python -m streamhealth list
    python -m streamhealth JOB DATA_DIR OUTPUT [--component C] [--as-of yyyy-MM-dd]
        [--threshold X] [--folder F] [--catch-up] [--mode overwrite|append|errorifexists]

DATA_DIR holds the stored tables (linear_export.parquet, rio_export.parquet,
fact_history.parquet, loaded_files.parquet, archive_files.parquet).
"""

from __future__ import annotations

import argparse
import inspect
import sys

from streamhealth.plans.catalog import JOBS, describe
from streamhealth.session import build_session


def main(argv: list[str] | None = None) -> int:
    args = list(sys.argv[1:] if argv is None else argv)
    if args[:1] == ["list"]:
        for name, doc in describe():
            print(f"{name:32s} {doc}")
        return 0
    parser = argparse.ArgumentParser(prog="python -m streamhealth")
    parser.add_argument("job", choices=sorted(JOBS))
    parser.add_argument("data_dir")
    parser.add_argument("output")
    parser.add_argument("--component")
    parser.add_argument("--as-of", dest="as_of")
    parser.add_argument("--threshold", type=float)
    parser.add_argument("--folder")
    parser.add_argument("--catch-up", dest="catch_up", action="store_true")
    parser.add_argument("--mode", default="errorifexists")
    opts = parser.parse_args(args)
    fn = JOBS[opts.job]
    accepted = inspect.signature(fn).parameters
    options = {
        k: v
        for k, v in vars(opts).items()
        if k in accepted and k not in ("data_dir",) and v not in (None, False)
    }
    spark = build_session(f"streamhealth-{opts.job}")
    result = fn(spark, opts.data_dir, **options)
    result.write.mode(opts.mode).parquet(opts.output)
    return 0


if __name__ == "__main__":
    sys.exit(main())
