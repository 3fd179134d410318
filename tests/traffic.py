"""Measure Spark input, shuffle and result sizes using an event log enabled only for a code block."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

# Upper bound on the size of the metrics that each task sends to the driver with its result.
_REPORT_BYTES = 20_000


@contextmanager
def traffic(spark, folder: Path) -> Iterator[Counter]:
    """Yield a counter that is populated with task metric totals on exit.

    Its keys are ``read_rows``, ``shuffled_rows``, ``shuffled_bytes`` and ``collected_bytes``.
    """
    folder.mkdir(exist_ok=True)
    jvm = spark._jvm
    spark_context = spark._jsc.sc()
    totals = Counter()
    conf = spark_context.getConf().set("spark.eventLog.compress", "false")
    conf.set("spark.eventLog.rolling.enabled", "false")
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        "events", jvm.scala.Option.empty(), jvm.java.net.URI(folder.as_uri()), conf
    )
    spark_context.listenerBus().waitUntilEmpty()
    listener.start()
    spark_context.addSparkListener(listener)
    try:
        yield totals
    finally:
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.removeSparkListener(listener)
        listener.stop()
    for line in (folder / "events").read_text().splitlines():
        if task_metrics := json.loads(line).get("Task Metrics"):
            totals.update(
                read_rows=task_metrics["Input Metrics"]["Records Read"],
                shuffled_rows=task_metrics["Shuffle Write Metrics"][
                    "Shuffle Records Written"
                ],
                shuffled_bytes=task_metrics["Shuffle Write Metrics"][
                    "Shuffle Bytes Written"
                ],
                collected_bytes=max(0, task_metrics["Result Size"] - _REPORT_BYTES),
            )
    assert totals["shuffled_rows"], "The event log has recorded no work."
