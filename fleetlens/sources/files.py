"""Delimited-text readers and writers.

``read_csv_declared`` reads by position under a declared schema and ignores the header's names;
``read_csv_inferred`` takes names from the header and infers types. Both keep text exactly as
stored (no trimming) and read RFC 4180 quoting, where a quote inside a quoted field is doubled.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Text options shared by every reader and writer of the fleet's delimited files.
CSV_OPTIONS = {
    "sep": ",",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]",
}

# NULL is written as nothing and empty text as "". The reader gives fields with nothing in them its null
# value, which must therefore be a text that no field holds, or empty text would be NULL, too.
WRITE_OPTIONS = CSV_OPTIONS | {"nullValue": "", "emptyValue": '""'}
READ_OPTIONS = CSV_OPTIONS | {"nullValue": "\x00null\x00", "emptyValue": ""}


def read_csv_declared(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Read delimited text by position under ``schema``, skipping one header line.

    A field that does not parse as its type becomes NULL and the row is kept; a short line gets
    NULL for its missing fields.
    """
    return (
        spark.read.schema(schema)
        .options(**READ_OPTIONS)
        .option("header", "true")
        .option("enforceSchema", "true")
        .option("mode", "PERMISSIVE")
        .csv(path)
    )


def read_csv_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read delimited text taking names from the header and inferring column types."""
    return spark.read.options(**READ_OPTIONS).option("header", "true").option("inferSchema", "true").csv(path)


def write_csv(df: DataFrame, path: str, columns: Sequence[str] | None = None, single_file: bool = False) -> None:
    """Replace ``path`` with a CSV export with a header, columns in the given order.

    Output is written in parallel, one file per partition; ``single_file`` funnels the rows
    through one task and is only meant for small exports.
    """
    out = df.select(*columns) if columns else df
    if single_file:
        out = out.coalesce(1)
    out.write.mode("overwrite").options(**WRITE_OPTIONS).option("header", "true").csv(path)


# Day-first fuel sheet dates: day and month of one or two digits, a four-digit year.
DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"


def parse_day_first_date(text: F.Column) -> F.Column:
    """``d/M/yyyy`` text to a DATE; any other text or an impossible date gives NULL."""
    day = F.regexp_extract(text, DAY_FIRST_DATE, 1)
    month = F.regexp_extract(text, DAY_FIRST_DATE, 2)
    year = F.regexp_extract(text, DAY_FIRST_DATE, 3)
    iso = F.concat_ws("-", year, F.lpad(month, 2, "0"), F.lpad(day, 2, "0"))
    return F.when(text.rlike(DAY_FIRST_DATE), F.try_to_date(iso, "yyyy-MM-dd"))


def read_fuel_log(fuel_log: DataFrame) -> DataFrame:
    """Type the six-column fuel file: ``driverid, truckid, model, date, miles, gas``."""
    return fuel_log.select(
        "driverid",
        "truckid",
        "model",
        parse_day_first_date(F.col("Date")).alias("date"),
        F.col("Miles").cast("int").alias("miles"),
        F.col("Gas").cast("int").alias("gas"),
    )
