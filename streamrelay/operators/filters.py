"""Row filters of the two jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from streamrelay import config
from streamrelay.functions.text import is_not_blank


def filter_clicks(clicks: DataFrame, platforms=config.ROUTED_PLATFORMS) -> DataFrame:
    """Keep clicks whose normalised platform is WEB or APP (null and others dropped)."""
    return clicks.where(F.col("platform").isin(list(platforms)))


def valid_trigger(status="status", user="userId", name="triggerName"):
    """True for a trigger the alert logic acts on: START or STOP, a user, a non-blank name."""
    return (
        F.col(status).isin(list(config.KNOWN_STATUSES))
        & F.col(user).isNotNull()
        & is_not_blank(F.col(name))
    )


def filter_triggers(triggers: DataFrame) -> DataFrame:
    """Keep valid triggers; the name stays untrimmed and case-sensitive."""
    return triggers.where(valid_trigger())


def trigger_drop_reason(status="status", user="userId", name="triggerName"):
    """Why a decoded trigger is not valid, in order: bad_status, null_user, blank_name."""
    return (
        F.when(~F.coalesce(F.col(status).isin(list(config.KNOWN_STATUSES)), F.lit(False)), F.lit("bad_status"))
        .when(F.col(user).isNull(), F.lit("null_user"))
        .when(~is_not_blank(F.col(name)), F.lit("blank_name"))
    )
