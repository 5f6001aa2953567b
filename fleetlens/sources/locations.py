"""Where jobs write: the output root and the checkpoint root.

Both are read from the session so that a cluster's shared storage is used:

* outputs go under ``fleetlens.output.dir`` when set, else under ``spark.sql.warehouse.dir``;
* checkpoints and staged tables go under the session's checkpoint folder. A session without one
  may use the output root when it runs on one machine; on a cluster it stops with an error, since
  executors cannot see each other's local disks.

Each run that needs fresh folders takes a new, uniquely named one; nothing is ever cleared.
"""

from __future__ import annotations

import time
import uuid

from pyspark.sql import DataFrame, SparkSession

OUTPUT_DIR_KEY = "fleetlens.output.dir"


def output_root(spark: SparkSession) -> str:
    configured = spark.conf.get(OUTPUT_DIR_KEY, None)
    if configured:
        return configured.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/fleetlens"


def checkpoint_root(spark: SparkSession) -> str:
    """The folder that driver and executors share for checkpoints, streams and staged tables."""
    context = spark.sparkContext
    configured = (
        spark.conf.get("spark.checkpoint.dir", None)
        or context.getConf().get("spark.checkpoint.dir", None)
        or context.getCheckpointDir()
    )
    if configured:
        return configured.rstrip("/") + "/fleetlens"
    if context.master == "local" or context.master.startswith("local["):
        return output_root(spark) + "/checkpoints"
    raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")


def run_id() -> str:
    """A sortable unique name for one run."""
    return time.strftime("%Y%m%dT%H%M%S") + "-" + uuid.uuid4().hex[:8]


def new_run_dir(root: str, label: str) -> str:
    """A fresh folder name ``<root>/<label>/<run id>`` (not created here)."""
    return f"{root.rstrip('/')}/{label}/{run_id()}"


def staged(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as Parquet into the shared folder and return a frame that reads it.

    This cuts the lineage: later actions read the table, also after an executor is lost, instead
    of computing ``df`` again.
    """
    spark = df.sparkSession
    path = new_run_dir(checkpoint_root(spark), label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
