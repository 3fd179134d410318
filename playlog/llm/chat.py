"""Format logged chat turns as training texts, using only built-in Spark functions.

A service that logs every request stores the same conversation repeatedly, slightly longer each
time. To deduplicate these snapshots, each turn gets a rolling hash of the conversation prefix. An
anti-join removes any conversation whose final hash matches a proper prefix of another. Only hashes
are shuffled during deduplication; the texts are shuffled once, for rendering.

Very long conversations are split into *parts* by turn number, so that hashing and rendering are
spread across tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_compact,
    array_join,
    bit_xor,
    coalesce,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    expr,
    isnull,
    lag,
    length,
    lit,
    md5,
    row_number,
    size,
    sort_array,
    struct,
    unhex,
    when,
    xxhash64,
)

from playlog.llm.frames import workspace
from playlog.scratch import materialize


@dataclass(frozen=True)
class ChatTemplate:
    """Delimiters around the role and text of each turn. Defaults to ChatML."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    trained_role: str = "assistant"


TURNS_PER_PART = 10_000

_UNKNOWN_ROLE = "unknown"
_HASH_COLUMNS = ("low", "high")
_PREFIX_KEY = ["position", *_HASH_COLUMNS]
_PART_KEY = ["chat", "part"]


def _assign_turn_positions(turns: DataFrame, turns_per_part: int) -> DataFrame:
    """Assign each turn a conversation key (``chat``), a ``part`` and a sort key (``place``)."""
    last_part_sql = f"(count(*) - 1) div {int(turns_per_part)}"
    part_bounds = (
        turns.dropna(subset="conv_id")
        .groupBy("conv_id")
        .agg(
            expr("min(turn) as origin"),
            expr(
                f"(double(max(turn)) - min(turn) + 1) / ({last_part_sql} + 1) as width"
            ),
            expr(f"{last_part_sql} as last_part"),
        )
    )
    # Materialize the bounds so Spark knows they are small and can avoid shuffling the texts.
    turns_with_bounds = turns.select("conv_id", "turn", "role", "text").join(
        materialize(part_bounds.filter("last_part > 0")), "conv_id", "left"
    )
    role = coalesce("role", lit(_UNKNOWN_ROLE))
    text = coalesce("text", lit(""))
    digest = unhex(md5(concat_ws(":", length(role), role, text)))
    sort_key = struct(
        isnull("turn").alias("unnumbered"), "turn", digest.alias("digest")
    )
    return turns_with_bounds.select(
        struct(when(isnull("conv_id"), sort_key).alias("stray"), "conv_id").alias(
            "chat"
        ),
        expr(
            "coalesce(least(floor((double(turn) - origin) / width), last_part), 0) as part"
        ),
        sort_key.alias("place"),
        role.alias("role"),
        text.alias("text"),
    )


def _with_preceding_aggregates(
    df: DataFrame, agg_func: Callable[[str], Column], *columns: str
) -> DataFrame:
    """Add ``<column>_before``, the aggregate over the conversation's earlier parts (0 if none)."""
    window = (
        Window.partitionBy("chat")
        .orderBy("part")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    part_aggs = df.groupBy(*_PART_KEY).agg(
        *(agg_func(name).alias(name) for name in columns)
    )
    preceding_aggs = {f"{name}_before": agg_func(name).over(window) for name in columns}
    return df.join(
        part_aggs.withColumns(preceding_aggs).drop(*columns).fillna(0), _PART_KEY
    )


def _turn_hashes(positioned_turns: DataFrame) -> DataFrame:
    """Compute each turn's 1-based ``position`` and a 128-bit hash of its content and position."""
    distinct_turns = positioned_turns.select(*_PART_KEY, "place").distinct()
    position = row_number().over(Window.partitionBy(*_PART_KEY).orderBy("place"))
    return (
        _with_preceding_aggregates(
            distinct_turns.withColumn("turns", lit(1)), F.sum, "turns"
        )
        .withColumn("position", col("turns_before") + position)
        .withColumns(
            {
                name: xxhash64(lit(name), "position", "place.digest")
                for name in _HASH_COLUMNS
            }
        )
        .select(*_PART_KEY, *_PREFIX_KEY)
    )


def _maximal_chats(hashes: DataFrame) -> DataFrame:
    """Return each distinct ``chat`` that is not a prefix of another, with its ``copies`` count."""
    window = Window.partitionBy(*_PART_KEY).orderBy("position")
    # XOR out the turn's own hash to get the hash of the prefix that precedes it.
    prefixes = _with_preceding_aggregates(hashes, bit_xor, *_HASH_COLUMNS).select(
        expr("position - 1 as position"),
        *(
            bit_xor(name)
            .over(window)
            .bitwiseXOR(expr(f"{name} ^ {name}_before"))
            .alias(name)
            for name in _HASH_COLUMNS
        ),
    )
    return (
        hashes.groupBy("chat")
        .agg(
            count("*").alias("position"),
            *(bit_xor(name).alias(name) for name in _HASH_COLUMNS),
        )
        .groupBy(*_PREFIX_KEY)
        .agg(F.min("chat").alias("chat"), count("*").alias("copies"))
        .join(prefixes.distinct(), _PREFIX_KEY, "left_anti")
        .drop(*_PREFIX_KEY)
    )


def format_conversations(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render conversations from ``conv_id, turn, role, text`` rows, dropping prefix snapshots.

    Returns ``conv_id``, ``part``, ``n_turns``, ``copies``, ``text`` and ``loss_spans``. The spans
    are code point offsets (0-based, end-exclusive) of the trained role's texts and end markers.
    ``part`` starts at 0; a conversation with more than ``turns_per_part`` input rows continues in
    additional output rows. Whole conversations are compared by role and text, and the smallest id
    is kept among duplicates.

    A null text is treated as empty and a null role as ``unknown``. Duplicate rows count once. Null
    turn numbers sort last, ties on turn number are broken by MD5 digest, and a turn with a null
    ``conv_id`` forms its own conversation. Texts are not truncated, and markers inside them are not
    escaped. Other columns are ignored, and empty input returns an empty result.
    """
    if turns_per_part < 1:
        raise ValueError("A part needs at least one turn.")
    with workspace(turns.sparkSession) as scratch:
        positioned_turns = _assign_turn_positions(turns, turns_per_part)
        hashes = scratch.keep(_turn_hashes(positioned_turns))
        deduped_parts = materialize(
            _maximal_chats(hashes).join(hashes.select(*_PART_KEY).distinct(), "chat")
        )

    turn_window = Window.partitionBy(*_PART_KEY).orderBy("place")
    body = concat("text", lit(template.after_text))
    turn_text = concat(
        lit(template.before_role), "role", lit(template.after_role), body
    )
    span = struct((col("end") - length(body)).alias("start"), "end")
    loss_span = when(col("role") == template.trained_role, span)
    rendered_turn = struct("end", turn_text.alias("piece"), loss_span.alias("span"))
    return (
        positioned_turns.join(deduped_parts, _PART_KEY)
        .withColumn(
            "is_repeat", col("place").eqNullSafe(lag("place").over(turn_window))
        )
        .filter("not is_repeat")
        .withColumn("end", F.sum(length(turn_text)).over(turn_window))
        .groupBy(*_PART_KEY, "copies")
        .agg(sort_array(collect_list(rendered_turn)).alias("turns"))
        .select(
            "chat.conv_id",
            "part",
            size("turns").cast("long").alias("n_turns"),
            "copies",
            array_join("turns.piece", "").alias("text"),
            array_compact("turns.span").alias("loss_spans"),
        )
    )
