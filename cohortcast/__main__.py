"""Runs one query of the catalog from the command line.

    python -m cohortcast QUERY DATA_DIR [name=value ...] [--out PATH] [--show N]

Parameters are passed as ``name=value`` (for example ``kpi=2026-06-01`` or
``min_buyers=50``). With ``--out`` the result is written as Parquet to a new
folder; otherwise the first rows are printed.
"""

from __future__ import annotations

import argparse
import ast

from cohortcast.plans import catalog
from cohortcast.session import build_session, input_bytes, shuffle_partitions_for
from cohortcast.streaming import catalog as streaming_catalog


def _value(text: str):
    try:
        return ast.literal_eval(text)
    except (ValueError, SyntaxError):
        return text


def main(argv=None) -> None:
    """Parses the command line, runs the query and shows or writes the result."""
    parser = argparse.ArgumentParser(prog="cohortcast")
    parser.add_argument("query")
    parser.add_argument("data_dir")
    parser.add_argument("params", nargs="*", help="name=value")
    parser.add_argument("--out")
    parser.add_argument("--show", type=int, default=20)
    args = parser.parse_args(argv)
    module = catalog if hasattr(catalog, args.query) else streaming_catalog
    query = getattr(module, args.query)
    params = dict(p.split("=", 1) for p in args.params)
    spark = build_session(f"cohortcast-{args.query}")
    if not spark.sparkContext.getConf().contains("spark.sql.shuffle.partitions"):
        tables = ("users", "payments", "forecast_1m", "coefficients", "user_forecast_3m")
        size = input_bytes(spark, [f"{args.data_dir.rstrip('/')}/{t}.parquet" for t in tables])
        spark.conf.set("spark.sql.shuffle.partitions", str(shuffle_partitions_for(size)))
    df = query(spark, args.data_dir, **{k: _value(v) for k, v in params.items()})
    if args.out:
        df.write.mode("errorifexists").parquet(args.out)
    else:
        df.show(args.show, truncate=False)


if __name__ == "__main__":
    main()
