"""Every catalog query equals its SQL statement on the shared test tables."""

import os

import pytest

from cohortcast.plans import catalog, sql_statements
from tests.compare import diff, duck_rows, rows_of

PAIRS = {
    name: (getattr(catalog, name), getattr(sql_statements, name.upper()))
    for name in dir(catalog)
    if not name.startswith("_") and hasattr(sql_statements, name.upper())
    and callable(getattr(catalog, name))
}
SCALES = [s for s in os.environ.get("COHORTCAST_TEST_SCALES", "sf0.001,odd").split(",") if s]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(PAIRS))
def test_query_matches_sql_statements(spark, data_root, scale, name):
    folder = os.path.join(data_root, scale)
    if not os.path.isdir(folder):
        pytest.skip(f"{folder} missing")
    query, sql = PAIRS[name]
    df = query(spark, folder)
    names, expected = duck_rows(folder, sql)
    assert df.columns == names
    got = rows_of(df)
    only_spark, only_sql = diff(got, expected)
    assert not only_spark and not only_sql, (name, only_spark, only_sql)
