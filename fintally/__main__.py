"""Run a job over a folder of tables: ``python -m fintally <job> <tables> <out> [options]``.

Jobs: ``statements`` (``--mode train|predict|both``, ``--model PATH``),
``budget`` (``--savings-rate R``) and ``portfolio``. Spark settings come from
the environment (``spark-submit`` or ``SPARK_*`` variables); ``--master``
is only for local runs.
"""

from __future__ import annotations

import argparse

from fintally.plans import jobs
from fintally.session import build_session


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(prog="fintally")
    parser.add_argument("job", choices=["statements", "budget", "portfolio"])
    parser.add_argument("tables", help="folder holding the input tables as <name>.parquet")
    parser.add_argument("out", help="folder for the job's outputs")
    parser.add_argument("--mode", default=jobs.BOTH, choices=[jobs.TRAIN, jobs.PREDICT, jobs.BOTH])
    parser.add_argument("--model", default=None, help="where to save or load the category model")
    parser.add_argument("--savings-rate", type=float, default=0.20)
    parser.add_argument("--master", default="local[*]")
    args = parser.parse_args(argv)
    spark = build_session(args.master, f"fintally-{args.job}")
    if args.job == "statements":
        jobs.statement_job(spark, args.tables, args.out, args.mode, args.model)
    elif args.job == "budget":
        jobs.budget_job(spark, args.tables, args.out, args.savings_rate)
    else:
        jobs.portfolio_job(spark, args.tables, args.out)
    spark.stop()


if __name__ == "__main__":
    main()
