"""Landing tables, registering them in the catalog and publishing job outputs.

Landing copies each source table in full into its own folder as Parquet, replacing the folder.
Registration points catalog names at landed folders without copying. Publishing writes a new
version folder and then swaps the table's location, so a reader sees the old or the new version,
never a half-written one, and a job may read the table it replaces.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlens.sources.locations import run_id


class LandingError(RuntimeError):
    """Raised when a table fails to land; names the table."""


def landed_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}"


def landed_summary(spark: SparkSession, path: str, name: str) -> DataFrame:
    """``table_name, row_count, size_bytes`` of a landed folder, read back from its data files.

    Sizes come from the folder's listing, which also has files without rows; no content is read.
    """
    size = spark.read.format("binaryFile").load(path).agg(F.sum("length")).scalar()
    counted = spark.read.parquet(path).agg(F.count(F.lit(1)).alias("row_count"))
    return counted.select(F.lit(name).alias("table_name"), "row_count", size.alias("size_bytes"))


def land_tables(
    spark: SparkSession,
    tables: Mapping[str, DataFrame],
    dest_root: str,
    names: Sequence[str] | None = None,
) -> DataFrame:
    """Land each named table in ``dest_root/<name>``, in order, stopping at the first failure.

    Every column, type, NULL and repeated row is kept. Re-running replaces each folder, so a run
    after a partial one leaves the same landed data.
    """
    order = list(names) if names is not None else list(tables)
    summaries = []
    for name in order:
        try:
            if name not in tables:
                raise KeyError(f"no source table named {name}")
            path = landed_path(dest_root, name)
            tables[name].write.mode("overwrite").parquet(path)
        except Exception as exc:
            raise LandingError(f"landing table {name} failed: {exc}") from exc
        summaries.append(landed_summary(spark, path, name))
    if not summaries:
        return spark.createDataFrame([], "table_name string, row_count bigint, size_bytes bigint")
    out = summaries[0]
    for part in summaries[1:]:
        out = out.unionByName(part)
    return out


def register_locations(spark: SparkSession, database: str, locations: Mapping[str, str]) -> DataFrame:
    """Create ``database`` if absent and (re)register each ``name -> folder`` as a Parquet table.

    Registration only points at the files: nothing is copied or changed, and running it twice
    gives the same catalog state.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{database}`")
    for name, path in locations.items():
        spark.sql(f"DROP TABLE IF EXISTS `{database}`.`{name}`")
        spark.catalog.createTable(f"{database}.{name}", path=path, source="parquet")
    rows = [(database, name.lower()) for name in locations]
    return spark.createDataFrame(rows, "database string, table_name string")


def register_tables(
    spark: SparkSession, database: str, landed_root: str, names: Sequence[str]
) -> DataFrame:
    """Register each landed folder ``landed_root/<name>`` under its name in ``database``."""
    return register_locations(spark, database, {name: landed_path(landed_root, name) for name in names})


def publish_table(spark: SparkSession, df: DataFrame, name: str, root: str) -> DataFrame:
    """Write ``df`` as a new version of table ``name`` and point the name at it.

    The new version goes to its own folder first. The name is a view of the latest version's folder, and
    replacing a view is one change of the catalog, also if the columns differ. So a reader finds the old
    or the new version at every moment, and the old one may itself be an input of ``df``.
    """
    version_path = f"{root.rstrip('/')}/{name}/v-{run_id()}"
    df.write.mode("errorifexists").parquet(version_path)
    if spark.catalog.tableExists(name) and spark.catalog.getTable(name).tableType != "VIEW":
        # A plain table of an earlier release makes way once; from then on, versions are swapped.
        spark.sql(f"ALTER TABLE {name} RENAME TO {name}_before_{run_id().replace('-', '_')}")
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{version_path}`")
    return spark.table(name)
