"""Unions and skew-aware joins for data with hot keys, such as a very popular track."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, lit, pmod, sequence, when

from playlog.session import get_shuffle_partitions

# A hot key's salt buckets are sized so that this many fill an average shuffle partition.
_PARTS_PER_PARTITION = 8
# Minimum row count needed to estimate a key's share of the data.
_MIN_HOT_ROWS = 16


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def skew_join(
    facts: DataFrame, details: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Equi-join so that adaptive query execution (AQE) can split hot ``facts`` keys across tasks.

    AQE splits a skewed partition only if both sides were shuffled specifically for this join and
    the next step does not rely on its partitioning. The optimization is silently skipped when an
    adjacent step groups or joins on the same key. Adding the key's hash as a join key gives the
    join its own partitioning. Spark still broadcasts ``details`` if it is small enough.
    """
    keys = [on] if isinstance(on, str) else list(on)
    # Hashes depend on the data type, so cast both sides to their common type before hashing.
    key_types = facts.selectExpr(*keys).union(details.selectExpr(*keys)).dtypes
    casts_sql = ", ".join(f"cast({key} as {dtype})" for key, dtype in key_types)
    key_hash_sql = f"xxhash64({casts_sql}) as _key_hash"
    hashed_facts, hashed_details = (
        df.selectExpr("*", key_hash_sql) for df in (facts, details)
    )
    return hashed_facts.join(hashed_details, ["_key_hash", *keys], how).drop(
        "_key_hash"
    )


def find_hot_keys(df: DataFrame, column: str) -> dict[Any, int]:
    """Map each key that would fill a large share of a shuffle partition to its salt count.

    Salt counts scale with the key's share of rows and the number of partitions, so there are at
    most eight hot keys and sixteen salts per partition, regardless of the row count.
    """
    num_buckets = _PARTS_PER_PARTITION * get_shuffle_partitions(df.sparkSession)
    key_counts = df.rollup(column).agg(F.count("*").alias("_rows"))
    key_counts = key_counts.filter(col("_rows") >= _MIN_HOT_ROWS)
    # The largest count in a rollup is the grand total.
    top_counts = key_counts.orderBy(desc("_rows")).take(num_buckets + 1)
    salt_counts = {
        key: -(-count * num_buckets // top_counts[0][1])
        for key, count in top_counts
        if key is not None
    }
    return {
        key: 1 << (num_salts - 1).bit_length()
        for key, num_salts in salt_counts.items()
        if num_salts > 1
    }


def _salt_count(column: str, hot: Mapping[Any, int]) -> Column:
    """Return each row's salt count. Counts are powers of two, so a few ``isin`` checks suffice."""
    keys_by_salt_count = defaultdict(list)
    num_salts = lit(1)
    for key, count in hot.items():
        keys_by_salt_count[count].append(key)
    for count, keys in keys_by_salt_count.items():
        num_salts = when(col(column).isin(keys), count).otherwise(num_salts)
    return num_salts


def with_salt(
    df: DataFrame, column: str, hot: Mapping[Any, int], spread_by: Column | str
) -> DataFrame:
    """Add a ``_salt`` column that distributes each ``hot`` key's rows across salt buckets."""
    return df.withColumn("_salt", pmod(F.hash(spread_by), _salt_count(column, hot)))


def sample_for_skew(df: DataFrame) -> DataFrame:
    """Sample rows for hot key detection. The sample affects salting only, not the join result."""
    return df.sample(0.02, seed=1)


def salted_join(
    plays: DataFrame,
    details: DataFrame,
    on: str | Sequence[str],
    how: str = "inner",
    hot: Mapping[Any, int] | None = None,
    spread_by: Column | str = "unix_timestamp",
) -> DataFrame:
    """Run a :func:`skew_join` with salted hot keys, for unaggregated plays.

    AQE measures skew in compressed bytes and can miss it because rows with the same key compress
    well. The ``hot`` values of the first join key, detected from ``plays`` by default, are
    therefore salted up front. Only ``details`` rows for those keys are replicated per salt.
    """
    keys = [on] if isinstance(on, str) else list(on)
    hot = find_hot_keys(sample_for_skew(plays), keys[0]) if hot is None else hot
    salted = with_salt(plays, keys[0], hot, spread_by)
    replicated = details.withColumn(
        "_salt", explode(sequence(lit(0), _salt_count(keys[0], hot) - 1))
    )
    return skew_join(salted, replicated, [*keys, "_salt"], how).drop("_salt")
