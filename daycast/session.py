"""Spark session setup, the shared scratch directory, and helpers for jobs with multiple outputs."""

import math
import re
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_CONCURRENT_STEPS = 8

SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Recording the Python call site of every column expression dominates planning time on wide tables.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Avoids TCP latency in Python tasks. Local only: a cluster's working directory can exceed the socket path limit.
LOCAL_DEFAULTS = {"spark.python.unix.domain.socket.enabled": "true"}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Start a session with the recommended settings. If ``master`` is omitted, ``spark-submit`` sets it."""
    defaults = SESSION_DEFAULTS | (LOCAL_DEFAULTS if _is_local(master or "") else {})
    builder = SparkSession.builder.appName("daycast").config(
        map={**defaults, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder below ``spark.checkpoint.dir``, which every executor can reach.

    Only a single-machine session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and not _is_local(sc.master):
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="daycast-"))
    root = configured_dir or sc.getCheckpointDir()
    return f"{root.rstrip('/')}/daycast-{sc.applicationId}"


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique scratch path in the shared directory."""
    return f"{get_shared_dir(spark)}/run-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``df`` to shared storage so that it survives executor loss."""
    get_shared_dir(df.sparkSession)
    return df.checkpoint()


def max_result_bytes(spark: SparkSession) -> float:
    """Return the maximum number of bytes an action can collect before Spark aborts it."""
    limit = (
        spark.sparkContext.getConf()
        .get("spark.driver.maxResultSize", "1g")
        .strip()
        .lower()
    )
    number, unit = re.fullmatch(r"([0-9]+)([kmgtp]?)b?", limit).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit) or math.inf


def run_concurrently(spark: SparkSession, *steps: Callable[[], Any]) -> list[Any]:
    """Run independent steps as concurrent Spark jobs and return their results in order."""
    with ThreadPoolExecutor(MAX_CONCURRENT_STEPS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
        return [future.result() for future in futures]


def _is_local(master: str) -> bool:
    return master.partition("[")[0] == "local"
