"""Typed readers of the input tables.

Every reader declares its schema. Times that arrive as text are turned into
wall-clock ``TIMESTAMP_NTZ`` values, so no time-zone shift can move a payment
into another day; text that does not parse fails the read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.functions.columns import wallclock
from cohortcast.sources import schemas


#: How delimited text spells NULL, so that an empty text stays ''.
CSV_NULL = "\\N"


def _read(spark: SparkSession, path: str, schema, fmt: str = "parquet", **options) -> DataFrame:
    reader = spark.read.schema(schema)
    if fmt == "csv":  # an empty attribute is the wildcard, so NULL needs a mark of its own
        reader = reader.option("header", True).option("nullValue", CSV_NULL)
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.format(fmt).load(path)


def typed_users(raw: DataFrame) -> DataFrame:
    """Users with ``registered_at`` parsed as wall-clock time; repeats kept."""
    return raw.select("user_id", "country", "age_group", "gender",
                      wallclock("registered_at").alias("registered_at"))


def typed_payments(raw: DataFrame) -> DataFrame:
    """Payments with ``created_at`` parsed as wall-clock time; copies kept."""
    return raw.select("payment_id", "user_id", "amount", "status",
                      wallclock("created_at").alias("created_at"))


def read_users(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Users at ``path``, typed."""
    return typed_users(_read(spark, path, schemas.RAW_USERS, fmt, **options))


def read_payments(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """Payments at ``path``, typed."""
    return typed_payments(_read(spark, path, schemas.RAW_PAYMENTS, fmt, **options))


def read_forecasts(spark: SparkSession, path: str, fmt: str = "parquet", **options) -> DataFrame:
    """One-month forecasts at ``path``."""
    return _read(spark, path, schemas.FORECASTS, fmt, **options)


def read_coefficients(spark: SparkSession, path: str, fmt: str = "parquet",
                      **options) -> DataFrame:
    """Stored coefficients at ``path``."""
    df = _read(spark, path, schemas.COEFFICIENTS, fmt, **options)
    return df.select(*[F.col(f.name) for f in schemas.COEFFICIENTS.fields])


def read_user_forecasts(spark: SparkSession, path: str, fmt: str = "parquet",
                        **options) -> DataFrame:
    """Stored three-month forecasts at ``path``."""
    return _read(spark, path, schemas.USER_FORECASTS, fmt, **options)


class InputFolder:
    """The five tables of one folder, each stored as ``<name>.<fmt>``.

    ``names`` says under which other names tables are stored, for example
    ``{"users": "clean_users"}``. ``options`` go to every reader.
    """

    def __init__(self, spark: SparkSession, folder: str, fmt: str = "parquet", names=None,
                 **options):
        self.spark = spark
        self.names = dict(names or {})
        self.folder = folder.rstrip("/")
        self.fmt = fmt
        self.options = options

    def path(self, name: str) -> str:
        """Location of table ``name`` in the folder."""
        return f"{self.folder}/{self.names.get(name, name)}.{self.fmt}"

    def raw_users(self) -> DataFrame:
        """Users as stored, times still text."""
        return _read(self.spark, self.path("users"), schemas.RAW_USERS, self.fmt, **self.options)

    def raw_payments(self) -> DataFrame:
        """Payments as stored, times still text."""
        return _read(self.spark, self.path("payments"), schemas.RAW_PAYMENTS, self.fmt,
                     **self.options)

    def users(self) -> DataFrame:
        """Users with typed registration times."""
        return typed_users(self.raw_users())

    def payments(self) -> DataFrame:
        """Payments with typed payment times."""
        return typed_payments(self.raw_payments())

    def forecasts(self) -> DataFrame:
        """The versioned one-month forecasts."""
        return read_forecasts(self.spark, self.path("forecast_1m"), self.fmt, **self.options)

    def coefficients(self) -> DataFrame:
        """The stored coefficient history."""
        return read_coefficients(self.spark, self.path("coefficients"), self.fmt, **self.options)

    def user_forecasts(self) -> DataFrame:
        """The stored three-month forecasts."""
        return read_user_forecasts(self.spark, self.path("user_forecast_3m"), self.fmt,
                                   **self.options)
