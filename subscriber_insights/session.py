"""Session settings the jobs rely on, and the shared folder for checkpoints and outputs."""

import uuid

from pyspark.sql import SparkSession


def use_utc(spark: SparkSession) -> None:
    """Render and bucket instants in UTC; daily partitions and ISO texts depend on it."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def accept_repeated_json_keys(spark: SparkSession) -> None:
    """Parse JSON objects with a repeated key as standard parsers do: the last value wins.

    Without this, Spark's JSON-to-VARIANT parser rejects such bodies outright.
    """
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")


def keep_state_on_disk(spark: SparkSession) -> None:
    """Keep the state of streams in RocksDB rather than on the heap, unless a provider is set.

    The state of the event jobs holds every event id ever applied.
    """
    provider = "spark.sql.streaming.stateStore.providerClass"
    if not spark.conf.get(provider, None):
        spark.conf.set(provider, "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider")


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (`spark.checkpoint.dir`).

    Streaming checkpoints, lineage cuts and job outputs that have no explicit path live
    here, because every executor can reach it and it survives the loss of any one of them.
    """
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = spark.sparkContext.getCheckpointDir()
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor can reach"
        )
    return folder.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job."""
    return f"{shared_dir(spark)}/{job}-{uuid.uuid4().hex[:12]}"
