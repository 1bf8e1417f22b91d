"""Exports: delimited text for finance, and publishing to a relational database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cohortcast.sources import schemas
from cohortcast.sources.readers import CSV_NULL
from cohortcast.sources.versioned import VersionedTable

CSV_OPTIONS = {"header": "true", "nullValue": CSV_NULL, "emptyValue": '""', "escape": '"',
               "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false",
               "dateFormat": "yyyy-MM-dd"}


def _texts(df: DataFrame, change) -> DataFrame:
    return df.withColumns({c: change(F.col(c)) for c, kind in df.dtypes if kind == "string"})


def escaped(text):
    """Writes backslashes and line breaks as ``\\\\``, ``\\n`` and ``\\r``, so that each row is
    one line and no text looks like the mark for NULL."""
    for plain, code in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(code))
    return text


def unescaped(text):
    """Undoes ``escaped``."""
    def breaks(part):
        return F.replace(F.replace(part, F.lit("\\n"), F.lit("\n")), F.lit("\\r"), F.lit("\r"))
    return F.array_join(F.transform(F.split(text, r"\\\\"), breaks), "\\")


def coefficient_csv(spark: SparkSession, location: str) -> VersionedTable:
    """The coefficient history as headed CSV text under ``location``.

    Each export is a new version; readers take the newest complete one, so an
    export replaces the earlier one at the same location without deleting it.
    NULL is written as ``\\N`` and an empty string as ``""``, so the wildcard
    ``''`` and a NULL coefficient both survive a round trip.
    """
    read_options = {k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"}
    return VersionedTable(spark, location, schemas.COEFFICIENTS, fmt="csv",
                          write_options=CSV_OPTIONS, read_options=read_options)


def export_coefficients(coefficients: DataFrame, location: str) -> DataFrame:
    """Writes the coefficients as CSV and returns the export read back, equal to
    the input row by row; see ``escaped`` for backslashes and line breaks."""
    table = coefficient_csv(coefficients.sparkSession, location)
    table.commit(_texts(coefficients.select(*[f.name for f in schemas.COEFFICIENTS.fields]), escaped))
    return _texts(table.read(), unescaped)


def publish_jdbc(df: DataFrame, url: str, table: str, properties: dict,
                 key: str = "user_id") -> None:
    """Replaces the contents of a database table with ``df``.

    ``truncate`` keeps the table, its key on ``key`` and its grants, and only
    empties it, so the table should be created with its key beforehand (a
    table Spark creates has no key). The write is parallel, one connection
    per partition; ``df`` is checked for a repeated or NULL ``key`` first, so
    the key constraint cannot fail half-way through the load."""
    dup = (df.groupBy(key).count().where((F.col("count") > 1) | F.col(key).isNull())
           .limit(1).collect())
    if dup:
        raise ValueError(f"rows repeat or lack {key}; nothing published")
    (df.write.mode("overwrite").option("truncate", "true")
     .jdbc(url, table, properties=properties))


def read_jdbc_by_hash(spark: SparkSession, url: str, table: str, properties: dict, schema,
                      key: str = "user_id", parts: int = 8) -> DataFrame:
    """Reads a table back in ``parts`` parallel ranges that cover every row
    exactly once: each range takes one residue of a hash of the key, and rows
    with a NULL key go to the first range."""
    df = spark.read.jdbc(url, table, predicates=hash_range_predicates(key, parts),
                         properties=properties)
    return df.select(*[F.col(f.name).cast(f.dataType) for f in schema.fields])


def hash_range_predicates(key: str, parts: int) -> list[str]:
    """``parts`` SQL conditions that together select every row exactly once:
    one residue each of a hash of ``key``, with NULL and empty keys in the
    first."""
    predicates = []
    for i in range(parts):
        cond = f"(LENGTH({key}) > 0 AND MOD({_sql_hash(key)}, {parts}) = {i})"
        if i == 0:
            cond = f"{cond} OR {key} IS NULL OR LENGTH({key}) = 0"
        predicates.append(cond)
    return predicates


def _sql_hash(key: str) -> str:
    """A portable non-negative integer hash of a non-empty text key, from its
    length and the codes of its first and last characters."""
    return (f"(LENGTH({key}) * 31 + ASCII(SUBSTR({key}, 1, 1)) * 7"
            f" + ASCII(SUBSTR({key}, LENGTH({key}), 1)))")
