"""Dictionary encoding of long ids as integers, for steps that shuffle the same ids repeatedly."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from playlog.operators.joins import skew_join
from playlog.scratch import Keep, materialize

# Range partitioning collects a sample of keys to the driver, so use only a prefix of long strings.
_SAMPLED_CHARS = 128


def _apply_codebook(
    df: DataFrame, codebook: DataFrame, columns: tuple[str, ...]
) -> DataFrame:
    for column in columns:
        joined = skew_join(df, codebook.toDF(column, "_translated"), column, "left")
        df = joined.withColumn(column, col("_translated")).select(df.columns)
    return df


class IdEncoder:
    """Maps a single column of ids to order-preserving integer codes. Nulls stay null."""

    def __init__(self, ids: DataFrame, keep: Keep = materialize):
        ids = ids.toDF("id").filter("id is not null").distinct()
        range_key = (
            f"left(id, {_SAMPLED_CHARS})" if ids.dtypes == [("id", "string")] else "id"
        )
        sorted_ids = ids.repartitionByRange(expr(range_key)).sortWithinPartitions("id")
        # The codebook grows with the data, so use a shuffle hash join instead of broadcasting it.
        codebook = keep(sorted_ids.withColumn("code", monotonically_increasing_id()))
        self._book = codebook.hint("shuffle_hash")

    def encode(self, df: DataFrame, *columns: str) -> DataFrame:
        return _apply_codebook(df, self._book, columns)

    def decode(self, df: DataFrame, *columns: str) -> DataFrame:
        return _apply_codebook(df, self._book.select("code", "id"), columns)
