"""Replay a landed topic table as a file stream, in arrival order.

The table is cut into chunks along ``record_ts`` (rows of one instant stay
in one chunk), written once to a staging folder partitioned by chunk, and
each chunk is moved into the stream's source folder only when the previous
one has been processed, so the stream sees records in order of
``(arrival, partition, offset)`` whatever the micro-batch sizes. A move is a
rename, so a running query never lists a half-written chunk.

After the last chunk, :meth:`ReplayFeed.finish` stages two tick records
(null value, so they decode to nothing) dated after every due time: they
move the watermark past all pending timers, as the passing of time would on a
live topic, so the replay ends with every timer run out.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamrelay.functions.timecols import epoch_us
from streamrelay.sources.records import RECORD_SCHEMA

SOURCE_SCHEMA = T.StructType(RECORD_SCHEMA.fields + [T.StructField("chunk", T.IntegerType())])


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf), p


def _mkdirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def _exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    """Move a folder with the Hadoop file system of the path (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    src_path = jvm.org.apache.hadoop.fs.Path(src)
    dst_path = jvm.org.apache.hadoop.fs.Path(dst)
    fs = src_path.getFileSystem(conf)
    fs.mkdirs(dst_path.getParent())
    if not fs.rename(src_path, dst_path):
        raise RuntimeError(f"could not move {src} to {dst}")


# Most rows, about, that one chunk and so one micro-batch of a replay holds.
CHUNK_ROWS = 5_000_000
# Most rows of one staged file: small enough that the files of a chunk spread evenly over the cores.
FILE_ROWS = 100_000


class ReplayFeed:
    """Stage a record table chunk by chunk into a file-stream source folder."""

    def __init__(self, spark: SparkSession, records: DataFrame, run_dir: str, chunks: int = 8):
        self.spark = spark
        self.run_dir = run_dir
        self.source_dir = f"{run_dir}/source"
        self.staging_dir = f"{run_dir}/staging"
        t = epoch_us(F.col("record_ts"))
        chunks = max(chunks, -(-records.count() // CHUNK_ROWS))
        probs = [i / chunks for i in range(1, chunks)] or [0.5]
        # One pass gives the chunk cuts (approximate quantiles of the record
        # time), the last record time and the topic name.
        bounds = records.agg(
            F.percentile_approx(t, probs, 1000).alias("cuts"),
            F.max("record_ts").alias("hi"),
            F.first("topic").alias("topic"),
        ).first()
        cuts = sorted(set(int(c) for c in (bounds["cuts"] or []))) if chunks > 1 else []
        # Without records the clock only has to pass the timers of restored state.
        self._last_ts = bounds["hi"] or dt.datetime.now(dt.timezone.utc)
        self._topic = bounds["topic"]
        chunk = F.size(F.filter(F.lit(cuts), lambda c: c < t)) if cuts else F.lit(0)
        self.chunks = len(cuts) + 1
        self.staged = 0
        _mkdirs(spark, self.source_dir)
        # All chunks are cut in one pass and parked in the staging folder.
        (
            records.select(*RECORD_SCHEMA.fieldNames())
            .withColumn("chunk", chunk.cast("int"))
            .write.partitionBy("chunk").option("maxRecordsPerFile", FILE_ROWS)
            .parquet(self.staging_dir)
        )
        self._positions = self._next_by_chunk().checkpoint()

    def _next_by_chunk(self) -> DataFrame:
        """The offset at which each partition goes on after each chunk."""
        parts = ["topic", "partition"]
        staged = self.spark.read.schema(SOURCE_SCHEMA).parquet(self.staging_dir)
        own = staged.groupBy(*parts, "chunk").agg(F.min("offset").alias("low"), F.max("offset").alias("high"))
        every = own.select(*parts).distinct().withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(self.chunks - 1))))
        by_chunk = Window.partitionBy(*parts).orderBy("chunk")
        to_come = F.min("low").over(by_chunk.rowsBetween(1, Window.unboundedFollowing))
        done = F.max("high").over(Window.partitionBy(*parts)) + 1
        return every.join(own, [*parts, "chunk"], "left").select(*parts, "chunk", F.coalesce(to_come, done).alias("next_offset"))

    def stream(self) -> DataFrame:
        """The streaming DataFrame over the source folder, with the record columns."""
        return (
            self.spark.readStream.schema(SOURCE_SCHEMA)
            .parquet(self.source_dir)
            .drop("chunk")
        )

    def next_offsets(self) -> DataFrame:
        """Where each partition goes on after the chunks staged so far: ``topic, partition, next_offset``.

        Records are staged by their time, so a later chunk may hold lower
        offsets; the next offset never lies beyond one that is still to come.
        """
        return self._positions.where(F.col("chunk") == min(self.staged, self.chunks) - 1).drop("chunk")

    def _move(self, index: int) -> None:
        _rename(self.spark, f"{self.staging_dir}/chunk={index}", f"{self.source_dir}/chunk={index}")

    def stage_next(self) -> bool:
        """Stage the next non-empty chunk; False when every chunk is staged."""
        while self.staged < self.chunks:
            index = self.staged
            self.staged += 1
            if _exists(self.spark, f"{self.staging_dir}/chunk={index}"):
                self._move(index)
                return True
        return False

    def finish(self, after: dt.timedelta, index: int) -> None:
        """Stage a tick record dated ``after`` past the last record (one call per tick)."""
        tick_ts = self._last_ts + after
        chunk = self.chunks + index
        tick = self.spark.createDataFrame(
            [(self._topic, -1, -1 - index, tick_ts, None, None)], RECORD_SCHEMA
        )
        tick.coalesce(1).write.parquet(f"{self.staging_dir}/chunk={chunk}")
        self._move(chunk)
