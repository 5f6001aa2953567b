"""Loading the fleet tables and applying their row rules.

A table folder holds one Parquet dataset per table, named ``<table>.parquet``. ``trucks`` and
``driver_risk`` may deliver a row twice; their rows with equal ``driverid`` are copies, so they
are read once by keeping one row per ``driverid``. This hashes one column instead of all 111 and
leaves the data partitioned by ``driverid`` for the joins that follow.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under the folder ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one fleet table from a table folder."""
    return spark.read.parquet(table_path(base, name))


def distinct_drivers(df: DataFrame) -> DataFrame:
    """One row per ``driverid`` of a table whose rows with equal ``driverid`` are copies."""
    return df.dropDuplicates(["driverid"])


@dataclass
class FleetTables:
    """Lazy handles on the fleet tables of one folder."""

    spark: SparkSession
    base: str
    _cache: dict = field(default_factory=dict)

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.base, name)
        return self._cache[name]

    @property
    def trucks(self) -> DataFrame:
        """Wide history, one row per driver (copies removed)."""
        return distinct_drivers(self.table("trucks"))

    @property
    def geolocation(self) -> DataFrame:
        return self.table("geolocation")

    @property
    def fuel_log(self) -> DataFrame:
        return self.table("fuel_log")

    @property
    def driver_risk(self) -> DataFrame:
        """Reported risky-event counts, one row per driver (copies removed)."""
        return distinct_drivers(self.table("driver_risk"))

    @property
    def model_risk(self) -> DataFrame:
        return self.table("model_risk")

    @property
    def city_risk(self) -> DataFrame:
        return self.table("city_risk")

    @property
    def event_type_counts(self) -> DataFrame:
        return self.table("event_type_counts")
