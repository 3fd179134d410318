"""Top-N selection and row numbering that avoid sending a large group to a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, monotonically_increasing_id, spark_partition_id

from playlog.scratch import Keep, materialize


def top_n_per_group(
    df: DataFrame,
    group_columns: Sequence[str],
    order_by: str,
    n: int,
    rank_column: str = "place",
) -> DataFrame:
    """Return the first ``n`` rows of each group by the SQL ``order_by`` clause, ranked from 1.

    Spark applies the limit in every task before the shuffle, so skewed groups are reduced first.
    """
    rank_sql = f"row_number() over (partition by {', '.join(group_columns)} order by {order_by}) as {rank_column}"
    return df.selectExpr("*", rank_sql).filter(f"{rank_column} <= {int(n)}")


def first_per_group(
    df: DataFrame, group_columns: Sequence[str], order_by: str
) -> DataFrame:
    """Return the first row of each group by the SQL ``order_by`` clause, with all its columns."""
    return top_n_per_group(df, group_columns, order_by, 1, "_place").drop("_place")


def assign_row_numbers(
    df: DataFrame, output_column: str, materialize_fn: Keep = materialize
) -> DataFrame:
    """Assign consecutive row numbers from 0, following the sort order if the input is sorted.

    Each partition numbers its own rows, and the result is materialized so retries cannot change it.
    Only per-partition statistics are collected to the driver, to compute each partition's offset.
    """
    position_columns = {
        "_partition": spark_partition_id(),
        "_id": monotonically_increasing_id(),
    }
    materialized_df = materialize_fn(df.withColumns(position_columns))
    partition_stats = (
        materialized_df.groupBy("_partition").agg(F.min("_id"), count("*")).collect()
    )
    offsets, total = {}, 0
    for partition_id, first_id, row_count in sorted(partition_stats):
        offsets[partition_id] = total - first_id
        total += row_count
    offsets_sql = ", ".join(
        f"{offsets.get(p, 0)}L" for p in range(max(offsets, default=0) + 1)
    )
    return materialized_df.selectExpr(
        *df.columns, f"_id + array({offsets_sql})[_partition] as {output_column}"
    )
