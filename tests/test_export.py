"""Parallel read-back ranges of the database publisher select each row once."""

import duckdb

from cohortcast.sources.export import hash_range_predicates


def test_hash_ranges_partition_every_key():
    con = duckdb.connect()
    # made-up ids of every shape: typical, short, empty, NULL and non-ASCII
    con.execute("CREATE TABLE t(user_id VARCHAR)")
    ids = [f"u_{i:012x}" for i in range(0, 5000, 7)] + ["a", "", None, "zz", "é"]
    con.executemany("INSERT INTO t VALUES (?)", [(i,) for i in ids])
    preds = hash_range_predicates("user_id", 8)
    seen = []
    for p in preds:
        seen += [r[0] for r in con.execute(f"SELECT user_id FROM t WHERE {p}").fetchall()]
    assert sorted(seen, key=repr) == sorted(ids, key=repr)
    sizes = [con.execute(f"SELECT COUNT(*) FROM t WHERE {p}").fetchone()[0] for p in preds]
    assert min(sizes) > 0


def test_publishing_repeated_keys_fails_before_connecting(spark):
    import pytest

    from cohortcast.sources.export import publish_jdbc
    df = spark.createDataFrame([("u1", 1), ("u1", 2)], "user_id string, v int")
    # the address is made up; the check must fail before any connection
    with pytest.raises(ValueError):
        publish_jdbc(df, "jdbc:none://nowhere/db", "user_forecast_3m", {})


def test_csv_export_keeps_every_text(spark, scratch):
    import datetime

    from cohortcast.sources import schemas
    from cohortcast.sources.export import export_coefficients
    # made-up segments that delimited text could change
    texts = [" DE ", "", "\\N", "a\nb", "a\\nb", 'say "x", y', "\\", "c\r\nd", "\\\\N"]
    rows = [(datetime.date(2026, 6, 1), t, "", "M", None, 5) for t in texts]
    df = spark.createDataFrame(rows, schemas.COEFFICIENTS)
    for _ in range(2):
        got = export_coefficients(df, scratch + "/csv")
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


def test_only_the_listed_date_forms_parse(spark):
    import pytest

    from cohortcast.functions.columns import wallclock
    good = ["2026-01-05 13:04:59", "2026-01-05T13:04:59", "2026-01-05 13:04:59.000000", "2026-01-05", None]
    df = spark.createDataFrame([(t,) for t in good], "t string")
    assert len(df.select(wallclock("t").alias("t")).collect()) == len(good)
    for bad in ("2026", "2026-01", "2026-01-05 10", "soon"):
        with pytest.raises(Exception, match="unparseable"):
            spark.createDataFrame([(bad,)], "t string").select(wallclock("t")).collect()
