"""Command line: ``python -m mercato <job> <raw_dir> [--out PATH] [--format F]``.

``python -m mercato list`` prints the job names. A job's result is shown, or
written to ``--out`` as Parquet (default), CSV or JSON lines.
"""

from __future__ import annotations

import argparse
import inspect
import sys

from mercato import jobs
from mercato.plans import operations


def _jobs() -> dict:
    out = {}
    for mod in (operations, jobs):
        for name, fn in vars(mod).items():
            if name.startswith("_") or not callable(fn) or getattr(fn, "__module__", "") not in (
                    mod.__name__,):
                continue
            params = list(inspect.signature(fn).parameters)
            if params[:2] == ["spark", "raw_dir"]:
                out[name] = fn
    return out


def main(argv: list[str] | None = None) -> int:
    p = argparse.ArgumentParser(prog="python -m mercato")
    p.add_argument("job")
    p.add_argument("raw_dir", nargs="?")
    p.add_argument("--out")
    p.add_argument("--format", default="parquet", choices=["parquet", "csv", "json"])
    p.add_argument("--master")
    p.add_argument("--show", type=int, default=20)
    a = p.parse_args(argv)
    table = _jobs()
    if a.job == "list":
        print("\n".join(sorted(table)))
        return 0
    if a.job not in table or not a.raw_dir:
        p.error(f"unknown job {a.job!r} or missing raw_dir; try 'list'")
    from mercato.session import build_session
    spark = build_session(a.master)
    df = table[a.job](spark, a.raw_dir)
    if a.out:
        if a.format == "csv":
            from mercato.sources.csv import write_csv
            write_csv(df, a.out)
        elif a.format == "json":
            from mercato.sources.json import write_json_lines
            write_json_lines(df, a.out)
        else:
            df.write.parquet(a.out)
    else:
        df.show(a.show, truncate=False)
    return 0


if __name__ == "__main__":
    sys.exit(main())
