"""Record-level jobs over a folder of input tables; each takes ``(spark, tables_dir)``.

Sources start each topic partition at the consumer group's committed offset
(or the earliest offset present); offsets to commit after a run are one past
the largest offset read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamrelay.operators.ordering import late_records as late
from streamrelay.plans import inputs
from streamrelay.session import new_run_dir
from streamrelay.sinks.files import append_commits
from streamrelay.sources.offsets import commit_rows, select_from_offsets
from streamrelay.sources.offsets import next_offsets as next_offs
from streamrelay.sources.offsets import starting_offsets as start_offs

SOURCE_COLUMNS = ["topic", "partition", "offset", "arrival_ts", "key", "value"]

# Reference SQL (DuckDB, tables as views under their names) stating what the
# record-level jobs return; the tests compare each job with its statement.

# Offsets to commit per partition of both topics: one past the largest offset.
NEXT_OFFSETS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset" FROM click_records
  UNION ALL
  SELECT topic, "partition", "offset" FROM trigger_records)
SELECT topic, "partition", max("offset") + 1 AS next_offset, count(DISTINCT "offset") AS records
FROM r GROUP BY topic, "partition"
"""

# Start offset per partition: the group's latest commit unless below the smallest offset.
STARTING_OFFSETS_SQL = """
WITH r AS (
  SELECT topic, "partition", "offset" FROM click_records
  UNION ALL
  SELECT topic, "partition", "offset" FROM trigger_records),
b AS (SELECT topic, "partition", min("offset") AS lo FROM r GROUP BY topic, "partition"),
c AS (
  SELECT topic, "partition", committed_offset AS co FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE group_id = 'group_id')
  WHERE rn = 1)
SELECT b.topic, b."partition",
       CASE WHEN c.co >= b.lo THEN c.co ELSE b.lo END AS start_offset,
       coalesce(c.co >= b.lo, false) AS from_commit
FROM b LEFT JOIN c ON b.topic = c.topic AND b."partition" = c."partition"
"""

# Records below the largest time of a lower offset of their partition.
LATE_RECORDS_SQL = """
WITH r AS (
  SELECT DISTINCT topic, "partition", "offset", record_ts FROM click_records
  UNION
  SELECT DISTINCT topic, "partition", "offset", record_ts FROM trigger_records),
p AS (
  SELECT *, max(record_ts) OVER (PARTITION BY topic, "partition" ORDER BY "offset"
                                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prior_max_ts
  FROM r)
SELECT topic, "partition", "offset", record_ts, prior_max_ts,
       (epoch_us(prior_max_ts) - epoch_us(record_ts)) // 1000 AS lag_ms
FROM p WHERE record_ts < prior_max_ts
"""

_SOURCE_SQL = """
WITH lo AS (SELECT topic, "partition", min("offset") AS lo FROM {table} GROUP BY topic, "partition"),
c AS (
  SELECT topic, "partition", committed_offset AS co FROM (
    SELECT *, row_number() OVER (PARTITION BY topic, "partition"
                                 ORDER BY committed_at DESC, committed_offset DESC) AS rn
    FROM consumer_offsets WHERE group_id = 'group_id')
  WHERE rn = 1),
s AS (
  SELECT lo.topic, lo."partition", CASE WHEN c.co >= lo.lo THEN c.co ELSE lo.lo END AS start_offset
  FROM lo LEFT JOIN c ON lo.topic = c.topic AND lo."partition" = c."partition")
SELECT DISTINCT r.topic, r."partition", r."offset", r.record_ts AS arrival_ts, r.key, r.value
FROM {table} r JOIN s ON r.topic = s.topic AND r."partition" = s."partition"
WHERE r."offset" >= s.start_offset
"""

# Click records from each partition's start offset, one row per record.
CLICK_SOURCE_SQL = _SOURCE_SQL.format(table="click_records")

# Trigger records from each partition's start offset, one row per record.
TRIGGER_SOURCE_SQL = _SOURCE_SQL.format(table="trigger_records")


def _both_topics(spark: SparkSession, tables_dir: str, columns: list[str]) -> DataFrame:
    clicks = inputs.click_records(spark, tables_dir).select(*columns)
    triggers = inputs.trigger_records(spark, tables_dir).select(*columns)
    return clicks.unionByName(triggers)


def _source(records: DataFrame, offsets: DataFrame) -> DataFrame:
    selected = select_from_offsets(records, offsets)
    return selected.withColumn("arrival_ts", F.col("record_ts")).select(*SOURCE_COLUMNS).distinct()


def click_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click records from each partition's start offset, one row per record, undecoded."""
    return _source(inputs.click_records(spark, tables_dir), inputs.consumer_offsets(spark, tables_dir))


def trigger_source(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Trigger records from each partition's start offset, one row per record, undecoded."""
    return _source(inputs.trigger_records(spark, tables_dir), inputs.consumer_offsets(spark, tables_dir))


def starting_offsets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each partition of both topics starts, and whether that comes from a commit."""
    records = _both_topics(spark, tables_dir, ["topic", "partition", "offset"])
    return start_offs(records, inputs.consumer_offsets(spark, tables_dir))


def next_offsets(spark: SparkSession, tables_dir: str, commits_dir: str | None = None) -> DataFrame:
    """Commit the offsets that follow every record of both topics, and return them.

    They are appended to ``commits_dir``, by default a fresh folder. The few
    rows, one per partition, are checkpointed so that the topics are read once.
    """
    offsets = next_offs(_both_topics(spark, tables_dir, ["topic", "partition", "offset"])).checkpoint()
    append_commits(commit_rows(offsets), commits_dir or new_run_dir(spark, "offsets"))
    return offsets


def late_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Records of both topics that arrived below an earlier offset's time."""
    return late(_both_topics(spark, tables_dir, ["topic", "partition", "offset", "record_ts"]))
