"""Idempotent writes: month replacement, the upsert and the gated refresh."""

import datetime as dt
import os
from decimal import Decimal

import pytest
from cohortcast.sources import schemas
from cohortcast.sources.versioned import VersionedTable
from tests import builders as b

UTC = dt.timezone.utc


def _history_rows(table):
    return sorted((str(r.kpi_dt), r.country, r.age_group, r.gender, r.buyers)
                  for r in table.read().collect())


def test_uncommitted_version_is_ignored(spark, scratch):
    table = VersionedTable(spark, scratch + "/t", schemas.COEFFICIENTS)
    table.commit(b.coefficients(spark, [("2026-06-01", "", "", "", "0.1", 1)]))
    os.makedirs(scratch + "/t/0000000099")  # a folder left by a crashed writer
    open(scratch + "/t/0000000099/part-0.parquet", "w").close()
    assert table.read().count() == 1
    table.commit(b.coefficients(spark, [("2026-06-01", "", "", "", "0.2", 2)] * 2))
    assert table.read().count() == 2
