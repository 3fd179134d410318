"""Evaluation metrics on held-out data, stored in each model table's version metadata."""

from __future__ import annotations

from collections.abc import Mapping
from typing import Any

from playlog.plans.run import log_counts
from playlog.sources.store import Table


def report_scores(
    model_table: Table, metric: str, score: float | None, baseline: float | None
) -> None:
    """Log the scores of a saved model and a naive baseline, and record both in table metadata."""
    scores = {"metric": metric, "model": score, "baseline": baseline}
    latest_version = model_table.versions.latest()
    model_table.versions.add(latest_version, latest_version.folders, scores=scores)
    log_counts(model_table.spec.name, scores)


def latest_scores(model_table: Table) -> Mapping[str, Any]:
    return model_table.versions.latest().notes["scores"]
