"""Kafka topics as streaming destinations.

Routed rows carry their destination in a ``topic`` column: the writer is
given no ``topic`` option, which would send every row to one topic. The
alert destination is one fixed topic. Records have no key. Delivery is at
least once; the checkpoint makes a restart resume after the last committed
micro-batch.

This needs the ``spark-sql-kafka`` package on the cluster's class path.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery


def write_routed(encoded: DataFrame, bootstrap: str, checkpoint: str) -> StreamingQuery:
    """Send each ``(topic, value)`` row to the topic it names."""
    return (
        encoded.select("topic", "value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )


def write_fixed(encoded: DataFrame, bootstrap: str, topic: str, checkpoint: str) -> StreamingQuery:
    """Send every ``value`` row to the single topic ``topic``."""
    return (
        encoded.select("value")
        .writeStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap)
        .option("topic", topic)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .start()
    )
