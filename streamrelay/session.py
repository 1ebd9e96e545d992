"""Session helpers: where jobs keep checkpoints and written tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

# transformWithState keeps its state in RocksDB.
STATE_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def shared_dir(spark: SparkSession) -> str:
    """Return the cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    Streams keep their checkpoints and jobs write their destinations below it,
    so that every executor and a restarted driver see the same files.
    """
    path = spark.sparkContext.getCheckpointDir()
    if not path:
        path = spark.conf.get("spark.checkpoint.dir", None)
    if not path:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder every executor shares"
        )
    return path.rstrip("/")


def own_session(spark: SparkSession) -> SparkSession:
    """A session with the settings of ``spark`` that can change them for itself."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder below the shared checkpoint folder for one run of a job."""
    return f"{shared_dir(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written as Parquet below the shared folder and read back.

    Later steps start from the files: each takes only the columns it needs, and a
    lost executor costs no more than the tasks it was running.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def apply_streaming_conf(spark: SparkSession, encoding: str | None = None) -> None:
    """Set the state store the stateful streams need, before a query starts.

    ``encoding="avro"`` stores state rows as Avro, which lets a state record
    gain or lose fields across restarts; it must be chosen before the first
    checkpoint of a query and kept for its life. Operators that do not
    support Avro (such as ``dropDuplicatesWithinWatermark``) need the default
    ``unsaferow``.
    """
    if spark.conf.get("spark.sql.streaming.stateStore.providerClass", None) != STATE_PROVIDER:
        spark.conf.set("spark.sql.streaming.stateStore.providerClass", STATE_PROVIDER)
    if encoding is not None:
        spark.conf.set("spark.sql.streaming.stateStore.encodingFormat", encoding)
