"""Poll the live service for each listener's latest plays. Intended to run hourly."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from playlog.files import FileSystemClient
from playlog.operators.ranking import assign_row_numbers
from playlog.plans.cursors import current_cursors
from playlog.plans.run import materialize_and_log_counts
from playlog.schemas import PLAY_PAGES
from playlog.sources.inputs import get_input_path, read_input
from playlog.sources.pages import PAGE_LIMIT
from playlog.sources.service import Fetch, RateLimit, fetch_pages
from playlog.sources.store import Store


def _get_next_page_id(spark: SparkSession, landing: str) -> int:
    if not FileSystemClient(spark, landing).exists(get_input_path(landing, PLAY_PAGES)):
        return 1
    landed_pages = read_input(spark, landing, PLAY_PAGES)
    return landed_pages.selectExpr("coalesce(max(page_id), 0) + 1").first()[0]


def poll(
    spark: SparkSession,
    landing: str,
    store_folder: str,
    fetch: Fetch,
    accounts: DataFrame | None = None,
    rate_limit: RateLimit = RateLimit(),
) -> DataFrame:
    """Fetch one page of plays after each listener's cursor, then land and return the responses.

    ``accounts`` has one row per ``listener_id`` to poll and defaults to all stored listeners.
    ``fetch`` receives its columns, ``after`` (None for a new listener) and the page ``limit``.
    Failed requests are written with a null body so they appear in the poll health report.
    """
    cursors = current_cursors(Store(spark, store_folder))
    requests = cursors.selectExpr("listener_id", "cursor_ms as after")
    if accounts is not None:
        requests = accounts.join(requests, "listener_id", "left")
    requests = assign_row_numbers(requests, "page_id").withColumns(
        {
            "page_id": col("page_id") + _get_next_page_id(spark, landing),
            "limit": lit(PAGE_LIMIT),
        }
    )
    responses = PLAY_PAGES.conform(fetch_pages(requests, fetch, rate_limit), "after")
    pages = materialize_and_log_counts(
        "poll", responses, polls="true", unanswered="body is null"
    )
    PLAY_PAGES.conform(pages).write.mode("append").parquet(
        get_input_path(landing, PLAY_PAGES)
    )
    return pages
