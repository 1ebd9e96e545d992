"""Landed topic records: one row per Kafka record, with Kafka's own columns.

A record table has ``topic, partition, offset, record_ts, key, value``; the
triple ``(topic, partition, offset)`` names one record, and a record landed
twice appears as two identical rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

def columns(**types: str) -> T.StructType:
    """A schema from the type name of each column."""
    schema = T.StructType()
    for name, kind in types.items():
        schema.add(name, kind)
    return schema


RECORD_SCHEMA = columns(
    topic="string", partition="integer", offset="long", record_ts="timestamp", key="binary", value="binary")


def table_path(tables_dir: str, name: str) -> str:
    """Path of one table in a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one Parquet table of a folder of tables."""
    return spark.read.parquet(table_path(tables_dir, name))


def read_records(spark: SparkSession, path: str) -> DataFrame:
    """Read a landed topic table with the fixed record schema.

    Columns outside the schema are not read; a column of another type fails
    the read instead of being coerced silently. See :func:`spread`.
    """
    return spread(spark, spark.read.schema(RECORD_SCHEMA).parquet(path))


def spread(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Give a scan that arrives in fewer splits than the cluster has cores a round-robin spread.

    Decoding record values is the heaviest per-row work of the jobs. A large
    table arrives in many splits and is decoded in parallel as it is read; a
    table stored as a few large row groups would otherwise be decoded by a
    few tasks. Filters and column pruning still reach the scan below the spread.
    """
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
