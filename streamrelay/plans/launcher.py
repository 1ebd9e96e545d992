"""Start every enabled job, each with its own input, checkpoint and output.

A job whose flag is off is not started. The enabled jobs run at the same time,
each in a session of its own, since their state stores are set up differently.
Each replays its own topic table and keeps its files in its own folder, and the
launcher reports how many rows each destination received.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from streamrelay import config
from streamrelay.plans.streams import alerts_of_replay, products_of_replay
from streamrelay.session import new_run_dir, own_session


@dataclass(frozen=True)
class JobSettings:
    """Which jobs run, and their parameters."""

    click_to_product: bool = True
    trigger_to_alert: bool = True
    dedup_ttl_ms: int = config.DEDUP_TTL_MS
    alert_wait_ms: int = config.ALERT_WAIT_MS


def start_jobs(spark: SparkSession, tables_dir: str, settings: JobSettings = JobSettings(),
               run_dir: str | None = None) -> DataFrame:
    """Run the enabled jobs together; one row per job run: ``job, rows`` written.

    Each job's files lie in a folder with its name below ``run_dir``, by
    default a fresh one.
    """
    run = run_dir or new_run_dir(spark, "jobs")
    jobs: dict[str, Callable[[SparkSession, str], DataFrame]] = {}
    if settings.click_to_product:
        jobs["click_to_product"] = lambda session, folder: products_of_replay(
            session, tables_dir, folder, ttl_ms=settings.dedup_ttl_ms)
    if settings.trigger_to_alert:
        jobs["trigger_to_alert"] = lambda session, folder: alerts_of_replay(
            session, tables_dir, folder, wait_ms=settings.alert_wait_ms)
    with ThreadPoolExecutor(max_workers=max(len(jobs), 1)) as pool:
        written = {name: pool.submit(lambda name=name, job=job: job(own_session(spark), f"{run}/{name}").count())
                   for name, job in jobs.items()}
    return spark.createDataFrame([(name, rows.result()) for name, rows in written.items()], "job STRING, rows BIGINT")


def run_enabled_jobs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both jobs enabled with their default settings."""
    return start_jobs(spark, tables_dir, JobSettings())
