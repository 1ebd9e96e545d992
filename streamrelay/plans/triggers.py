"""The trigger job: alert when a START is neither stopped nor restarted in time.

Plan: decode -> normalise status -> keep valid triggers (START or STOP, a
user, a non-blank name) -> per key ``(userId, triggerName)`` look one valid
row ahead (:mod:`streamrelay.operators.timeout`) -> alert rows
``userId, triggerName, timestamp, due_at``. One scan, one shuffle on the key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.operators.filters import filter_triggers
from streamrelay.operators.timeout import timeout_alerts, timeout_marked

TRIGGER_FIELDS = [
    "topic", "partition", "offset", "arrival_ts", "userId", "triggerName", "status", "timestamp",
]
ALERT_COLUMNS = ["userId", "triggerName", "timestamp", "due_at"]


def valid_triggers(triggers: DataFrame) -> DataFrame:
    """Valid triggers of decoded rows (copies allowed), narrowed to what the alerts use."""
    return filter_triggers(triggers.select(*TRIGGER_FIELDS))


def trigger_to_alert(triggers: DataFrame, wait_ms: int = config.ALERT_WAIT_MS, as_of=None,
                     seeds: DataFrame | None = None) -> DataFrame:
    """The alert job on decoded triggers: one row per alert."""
    return timeout_alerts(valid_triggers(triggers), wait_ms, as_of, seeds)


def start_outcomes(triggers: DataFrame, wait_ms: int = config.ALERT_WAIT_MS, as_of=None,
                   seeds: DataFrame | None = None) -> DataFrame:
    """Every valid START with its outcome: fired, cancelled, replaced or pending."""
    return timeout_marked(valid_triggers(triggers), wait_ms, as_of, seeds)


def seeds_from_snapshot(snapshot: DataFrame) -> DataFrame:
    """Saved pending alerts as seeds of the alert logic: key, payload timestamp, due time.

    The payload timestamp is read from the state JSON of either state version.
    """
    state = F.from_json(F.col("state"), "timestamp BIGINT")
    return snapshot.select(
        F.col("user_id").alias("userId"),
        F.col("trigger_name").alias("triggerName"),
        state["timestamp"].alias("timestamp"),
        F.col("timer_at").alias("due_at"),
    )
