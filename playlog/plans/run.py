"""Shared context for the steps of a job run: scratch space, row counts and concurrent writes."""

from __future__ import annotations

import logging
from collections.abc import Callable
from concurrent.futures import Future, ThreadPoolExecutor
from typing import Any, Self

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count_if, expr

from playlog.scratch import ScratchFolder, materialize

log = logging.getLogger(__name__)

_MAX_CONCURRENT_STEPS = 8


def observe_row_counts(
    rows: DataFrame, **conditions: Column | str
) -> tuple[DataFrame, Observation]:
    """Attach an observation that counts rows per condition on write, avoiding a second pass."""
    observation = Observation()
    count_exprs = [
        count_if(expr(condition) if isinstance(condition, str) else condition).alias(
            name
        )
        for name, condition in conditions.items()
    ]
    return rows.observe(observation, *count_exprs), observation


def log_counts(job: str, counts: dict[str, Any]) -> None:
    log.info(
        "%s: %s", job, ", ".join(f"{name}={value}" for name, value in counts.items())
    )


def materialize_and_log_counts(
    step: str, rows: DataFrame, **conditions: Column | str
) -> DataFrame:
    """Materialize a DataFrame and log the number of rows matching each condition."""
    observed, observation = observe_row_counts(rows, **conditions)
    rows = materialize(observed)
    log_counts(step, observation.get)
    return rows


class Run:
    """Context manager for a job run. Waits for all steps on exit and logs ``counts`` on success."""

    def __init__(self, spark: SparkSession, job: str):
        self.counts: dict[str, int] = {}
        self._spark = spark
        self._job = job
        self._scratch = ScratchFolder(spark)
        self._pool = ThreadPoolExecutor(_MAX_CONCURRENT_STEPS)
        self._started: list[Future] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, exc_type: type | None, *_exc_info: object) -> None:
        with self._scratch, self._pool:
            if exc_type is None:
                self.wait()
                if self.counts:
                    log_counts(self._job, self.counts)

    def keep(self, rows: DataFrame, **conditions: Column | str) -> DataFrame:
        """Materialize a DataFrame for the rest of the run and record row counts per condition."""
        if not conditions:
            return self._scratch.keep(rows)
        observed, observation = observe_row_counts(rows, **conditions)
        materialized = self._scratch.keep(observed)
        self.counts.update(observation.get)
        return materialized

    def start(self, step: Callable[..., Any], *args: Any) -> Future:
        """Run a step in a background thread so small writes do not leave the cluster idle."""
        future = self._pool.submit(inheritable_thread_target(self._spark)(step), *args)
        self._started.append(future)
        return future

    def start_counted(
        self, metric_name: str, write_fn: Callable[..., int], *args: Any
    ) -> None:
        """Start a background write and record the row count it returns under ``metric_name``."""
        self.start(lambda: self.counts.update({metric_name: write_fn(*args)}))

    def wait(self) -> None:
        """Wait for submitted steps in order, re-raising the first failure."""
        while self._started:
            self._started.pop(0).result()
