"""Run one job: ``python -m plantstar JOB FOLDER [--out PATH] [--show N] [--base PATH] [--target PATH]``.

FOLDER holds the input tables as ``<name>.parquet``. The result is written as
Parquet to ``--out`` or its first rows are shown. A streaming job run again with
the same ``--base`` reads on from where it stopped, and a fact job appends to its table under ``--target``.
"""

from __future__ import annotations

import argparse
import inspect

from plantstar.plans import jobs
from plantstar.session import build_session


def main(argv: list[str] | None = None) -> None:
    names = sorted(n for n, job in inspect.getmembers(jobs, inspect.isfunction)
                   if not n.startswith("_") and (job.__module__ == jobs.__name__ or n in jobs.__all__))
    p = argparse.ArgumentParser(prog="plantstar")
    p.add_argument("job", choices=names)
    p.add_argument("folder")
    p.add_argument("--out")
    p.add_argument("--show", type=int, default=20)
    p.add_argument("--base")
    p.add_argument("--target")
    args = p.parse_args(argv)
    spark = build_session(f"plantstar-{args.job}")
    df = getattr(jobs, args.job)(spark, args.folder, **{k: v for k in ("base", "target") if (v := getattr(args, k))})
    if args.out:
        df.write.mode("error").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
