"""Predict skips with an additive log-odds model.

Each factor level has an effect, fitted to the residuals of the preceding factors and shrunk
towards 0. Effects are stored in a table, so the model scales to any number of listeners and tracks.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, lit, timestamp_millis

from playlog.functions.times import as_utc
from playlog.learning.scores import report_scores
from playlog.operators.joins import (
    find_hot_keys,
    sample_for_skew,
    salted_join,
    union_all,
)
from playlog.schemas import TableSpec
from playlog.scratch import ScratchFolder, materialize
from playlog.sources.history import filter_history_plays
from playlog.sources.store import Store

SKIP_EFFECTS = TableSpec(
    "skip_effects",
    {"factor": "string", "value": "string", "effect": "double"},
    key=("factor", "value"),
    area="models",
)

# Factors in fitting order, each mapped to the SQL expression that computes its value for a play.
_FACTORS = {
    "start": "coalesce(reason_start, '')",
    "device": "concat(coalesce(platform, ''), '/', coalesce(string(shuffle), ''))",
    "listener": "string(listener_id)",
    "track": "track_id",
}
_INTERCEPT_FACTOR = "overall"

# Factors whose cardinality grows with the data.
_HIGH_CARDINALITY_FACTORS = ("listener", "track")

# Smoothing pseudo-count: each factor level gets this many extra plays at its expected skip rate.
_PRIOR_PLAYS = 30

_PROBABILITY_SQL = "1 / (1 + exp(-greatest(least(log_odds, 15), -15)))"


def _with_effect(
    df: DataFrame, plays: DataFrame, effects: DataFrame, factor: str
) -> DataFrame:
    """Add a factor's effect to each play's ``log_odds``. Unseen factor levels contribute 0."""
    value_sql = f"{_FACTORS[factor]} as value"
    hot_keys = (
        find_hot_keys(sample_for_skew(plays).selectExpr(value_sql), "value")
        if factor in _HIGH_CARDINALITY_FACTORS
        else {}
    )
    factor_effects = effects.filter(col("factor") == factor).select("value", "effect")
    return salted_join(
        df.selectExpr("*", value_sql), factor_effects, "value", "left", hot_keys
    ).selectExpr(*plays.columns, "log_odds + coalesce(effect, 0) as log_odds")


def _with_intercept(df: DataFrame, effects: DataFrame) -> DataFrame:
    intercept = effects.filter(col("factor") == _INTERCEPT_FACTOR).first().effect
    return df.withColumn("log_odds", lit(intercept))


def _fit_factor(df: DataFrame, factor: str) -> DataFrame:
    """Compute the smoothed log odds ratio of observed to expected skips for each factor level."""
    skip_rates = df.groupBy(expr(f"{_FACTORS[factor]} as value")).agg(
        expr(f"avg({_PROBABILITY_SQL}) as expected"),
        expr(f"""(count_if(skipped) + {_PRIOR_PLAYS} * avg({_PROBABILITY_SQL}))
                / (count(*) + {_PRIOR_PLAYS}) as observed"""),
    )
    effect_sql = (
        "ln(observed / (1 - observed)) - ln(expected / (1 - expected)) as effect"
    )
    return skip_rates.selectExpr(f"'{factor}' as factor", "value", effect_sql)


def fit_effects(train_df: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Fit the effects table on plays labelled with ``skipped``. Empty input gives even odds."""
    intercept_df = train_df.selectExpr(
        f"'{_INTERCEPT_FACTOR}' as factor",
        "'' as value",
        "ln((count_if(skipped) + 1) / (count_if(not skipped) + 1)) as effect",
    )
    effects = [scratch.keep(intercept_df)]
    scored_plays = _with_intercept(train_df, effects[0])
    for factor in _FACTORS:
        effects.append(scratch.keep(_fit_factor(scored_plays, factor)))
        scored_plays = _with_effect(scored_plays, train_df, effects[-1], factor)
    return union_all(effects)


def with_skip_probability(plays: DataFrame, effects: DataFrame) -> DataFrame:
    scored_plays = _with_intercept(plays, effects)
    for factor in _FACTORS:
        scored_plays = _with_effect(scored_plays, plays, effects, factor)
    return scored_plays.selectExpr(
        *plays.columns, f"{_PROBABILITY_SQL} as skip_probability"
    )


def learn_skips(store: Store, entries: DataFrame, cutoff: datetime) -> DataFrame:
    """Fit and save the model on history entries before ``cutoff``, then score the later ones."""
    is_before_cutoff = timestamp_millis("unix_timestamp") < as_utc(cutoff)
    with ScratchFolder(store.spark) as scratch:
        plays = filter_history_plays(
            entries, "platform", "reason_start", "shuffle", "skipped"
        )
        plays = scratch.keep(plays.drop("played_at"))
        train_df = plays.filter(is_before_cutoff).filter("skipped is not null")
        model_table = store.table(SKIP_EFFECTS)
        model_table.replace(fit_effects(train_df, scratch))
        predictions = materialize(
            with_skip_probability(
                plays.filter(~is_before_cutoff), model_table.read()
            ).select("file_id", "entry_index", "skipped", "skip_probability")
        )
        base_rate = train_df.selectExpr("avg(int(skipped))").scalar()
        test_df = predictions.filter("skipped is not null").withColumn(
            "rate", base_rate
        )
        log_loss_exprs = [
            f"-avg(ln(if(skipped, {p}, 1 - {p})))" for p in ("skip_probability", "rate")
        ]
        report_scores(
            model_table, "log loss", *test_df.selectExpr(*log_loss_exprs).first()
        )
    return predictions
