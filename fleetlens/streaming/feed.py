"""Structured Streaming over the telematics feed.

Three jobs read the feed as a stream:

* ``ingest``: usable rows (``driverid`` and ``event_ind`` known) go to an observations table
  with re-sent copies dropped by ``event_seq`` across batches; unusable rows go to a quarantine
  table, every copy kept. Both sinks are file sinks, which commit each batch exactly once.
* ``running_driver_risk``: distinct risky ``event_seq`` per driver.
* ``running_last_location``: per driver and per location column, the value at the largest
  ``event_seq`` where it is known; a late row never replaces a later one.

The two running aggregates emit only the drivers that changed in each batch (update mode) and
append them to a log, one partition per batch, rewritten whole if a batch is replayed. The current
state is each driver's row from the latest batch that touched it; regular snapshots of it spare
readers the older batches. Every
query checkpoints, so a stopped job resumes where it left off without losing or repeating rows.

``dropDuplicates`` on ``event_seq`` keeps one state entry per distinct sequence number, so state is
kept in RocksDB, on disk, unless the session names another store.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from fleetlens.sources.schemas import GEOLOCATION_SCHEMA
from fleetlens.sources.tables import table_path

LOCATION_COLUMNS = (("latitude", "last_latitude"), ("longitude", "last_longitude"), ("city", "last_city"), ("state", "last_state"))

#: Batches between two snapshots of a running aggregate.
SNAPSHOT_EVERY = 20

STATE_STORE_KEY = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def start(writer: DataStreamWriter, spark: SparkSession) -> StreamingQuery:
    """Start a query that keeps its state in RocksDB; a store that the session has set stays.

    A query copies the session's settings when it starts, so the setting is taken back at once.
    """
    if spark.conf.get(STATE_STORE_KEY, None):
        return writer.start()
    spark.conf.set(STATE_STORE_KEY, ROCKSDB)
    try:
        return writer.start()
    finally:
        spark.conf.unset(STATE_STORE_KEY)


def stream_path(path: str) -> str:
    """A stream source path that names exactly ``path``, be it one file or a folder."""
    parent, _, name = path.rstrip("/").rpartition("/")
    return f"{parent}/{{{name}}}"


def read_feed(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The feed at ``path`` (Parquet file or folder) as a stream under the declared schema."""
    reader = spark.readStream.schema(GEOLOCATION_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(stream_path(path))


def feed_source(spark: SparkSession, base: str) -> DataFrame:
    """The ``geolocation`` table of a table folder as a stream."""
    return read_feed(spark, table_path(base, "geolocation"))


def _read_or_empty(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """The table at ``path``; empty if no batch has written it yet. Any other fault is raised."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as fault:
        if fault.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


@dataclass
class IngestResult:
    observations: DataFrame
    quarantine: DataFrame


def usable(df: DataFrame) -> Column:
    return F.col("driverid").isNotNull() & F.col("event_ind").isNotNull()


def ingest(
    spark: SparkSession,
    feed: DataFrame,
    observations_path: str,
    quarantine_path: str,
    checkpoint_dir: str,
    available_now: bool = True,
) -> IngestResult:
    """Append clean, de-duplicated observations and quarantine unusable rows.

    With ``available_now`` the call processes what is available and returns the two tables;
    otherwise it starts both queries and returns at once.
    """
    good = feed.filter(usable(feed)).dropDuplicates(["event_seq"])
    bad = feed.filter(~usable(feed))
    queries = []
    for df, path, name in ((good, observations_path, "observations"), (bad, quarantine_path, "quarantine")):
        writer = (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("path", path)
            .option("checkpointLocation", f"{checkpoint_dir.rstrip('/')}/{name}")
        )
        if available_now:
            writer = writer.trigger(availableNow=True)
        queries.append(start(writer, spark))
    if available_now:
        for query in queries:
            query.awaitTermination()
    return IngestResult(
        observations=_read_or_empty(spark, observations_path, GEOLOCATION_SCHEMA),
        quarantine=_read_or_empty(spark, quarantine_path, GEOLOCATION_SCHEMA),
    )


def _run_update_log(
    updates: DataFrame, state_path: str, checkpoint_dir: str, schema: T.StructType, available_now: bool = True
):
    """Run an update-mode aggregate, appending each batch's changed rows to ``state_path/log/batch=N``.

    Every ``SNAPSHOT_EVERY`` batches the state so far is written as a snapshot first. A batch that runs
    again finds its snapshot finished if its log is there.
    """
    root = state_path.rstrip("/")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        if batch_id and batch_id % SNAPSHOT_EVERY == 0:
            log = _read_or_empty(batch.sparkSession, f"{root}/log", schema)
            if batch_id not in _numbers(log, "batch"):
                state = current_state(batch.sparkSession, root, schema)
                state.write.mode("overwrite").parquet(f"{root}/snapshots/before={batch_id}")
        batch.write.mode("overwrite").parquet(f"{root}/log/batch={batch_id}")

    writer = (
        updates.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    query = start(writer, updates.sparkSession)
    if available_now:
        query.awaitTermination()
    return query


def _numbers(table: DataFrame, partition: str) -> set[int]:
    """The values of a partition column that the table's file names show; no file is read."""
    return {int(number) for path in table.inputFiles() for number in re.findall(rf"/{partition}=(\d+)/", path)}


def current_state(spark: SparkSession, state_path: str, schema: T.StructType) -> DataFrame:
    """Each key's row from the latest batch that changed it; the key is the schema's first column.

    Reads the latest snapshot and the batches since. A snapshot counts once the batch that it was
    written before is in the log, for then it is complete.
    """
    root, (key, *values) = state_path.rstrip("/"), schema.names
    log = _read_or_empty(spark, f"{root}/log", T.StructType([*schema.fields, T.StructField("batch", T.LongType())]))
    snapshots = _read_or_empty(
        spark, f"{root}/snapshots", T.StructType([*schema.fields, T.StructField("before", T.LongType())])
    )
    begin = max(_numbers(snapshots, "before") & _numbers(log, "batch"), default=0)
    rows = log.where(F.col("batch") >= begin).unionByName(
        snapshots.where(F.col("before") == begin).withColumn("batch", F.col("before") - 1).drop("before")
    )
    latest = rows.groupBy(key).agg(F.max_by(F.struct(*values), F.col("batch")).alias("_v"))
    return latest.select(key, *[F.col("_v")[name].alias(name) for name in values])


DRIVER_RISK_STATE = T.StructType(
    [T.StructField("driverid", T.StringType()), T.StructField("risky_event_count", T.LongType())]
)


def running_driver_risk(
    spark: SparkSession, feed: DataFrame, state_path: str, checkpoint_dir: str, available_now: bool = True
) -> DataFrame:
    """Risky observations per driver, each ``event_seq`` counted once across batches."""
    risky = (
        feed.filter((F.col("event_ind") == 1) & F.col("driverid").isNotNull())
        .select("driverid", "event_seq")
        .dropDuplicates(["event_seq"])
    )
    updates = risky.groupBy("driverid").agg(F.count(F.lit(1)).alias("risky_event_count"))
    _run_update_log(updates, state_path, checkpoint_dir, DRIVER_RISK_STATE, available_now)
    return current_state(spark, state_path, DRIVER_RISK_STATE)


LAST_LOCATION_STATE = T.StructType(
    [
        T.StructField("driverid", T.StringType()),
        T.StructField("last_latitude", T.DoubleType()),
        T.StructField("last_longitude", T.DoubleType()),
        T.StructField("last_city", T.StringType()),
        T.StructField("last_state", T.StringType()),
    ]
)


def running_last_location(
    spark: SparkSession, feed: DataFrame, state_path: str, checkpoint_dir: str, available_now: bool = True
) -> DataFrame:
    """Each driver's last known position, each column from its latest known ``event_seq``."""

    def latest(col: str) -> Column:
        return F.max(F.when(F.col(col).isNotNull(), F.struct(F.col("event_seq").alias("s"), F.col(col).alias("v"))))

    per_driver = (
        feed.filter(F.col("driverid").isNotNull())
        .groupBy("driverid")
        .agg(*[latest(col).alias(col) for col, _ in LOCATION_COLUMNS])
    )
    updates = per_driver.select("driverid", *[F.col(col)["v"].alias(out) for col, out in LOCATION_COLUMNS])
    _run_update_log(updates, state_path, checkpoint_dir, LAST_LOCATION_STATE, available_now)
    return current_state(spark, state_path, LAST_LOCATION_STATE)
