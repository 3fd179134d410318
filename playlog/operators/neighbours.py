"""Approximate nearest neighbour search for low-dimensional points, using a single sort.

Points that are close in space are usually close along a Z-order curve too. Each point is mapped to
several randomly rotated and shifted curves, Spark sorts them, and neighbours are searched within
small blocks of the sorted rows. Work and memory per point are constant, regardless of density.
See Zhang, Li and Jestes, "Efficient Parallel kNN Joins for Large Data in MapReduce", 2012.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, percentile_approx

from playlog.operators.ranking import top_n_per_group
from playlog.session import get_shuffle_partitions

_SEARCH_BLOCK_SIZE = 512
_QUANTIZATION_BITS = 16


def _compute_curve_positions(
    frames: Iterator[pd.DataFrame], centre: np.ndarray, spread: float, curves: int
) -> Iterator[pd.DataFrame]:
    """Yield each point once per curve, with its Z-order ``position`` as sortable bytes."""
    dimensions = len(centre)
    for frame in frames:
        scaled = (frame.drop(columns="id").to_numpy() - centre) / spread
        for curve in range(curves):
            rng = np.random.default_rng(curve)
            rotation, _ = np.linalg.qr(rng.normal(size=(dimensions, dimensions)))
            normalized = (
                np.arctan(scaled @ rotation) / np.pi + 0.5 + rng.random(dimensions)
            ) / 2
            quantized = (normalized * (2**_QUANTIZATION_BITS - 1)).astype(">u2")
            bits = np.unpackbits(quantized.view(np.uint8), axis=1).reshape(
                -1, dimensions, _QUANTIZATION_BITS
            )
            interleaved = np.packbits(
                bits.transpose(0, 2, 1).reshape(-1, dimensions * _QUANTIZATION_BITS),
                axis=1,
            )
            yield frame.assign(
                position=[bytes([curve]) + row.tobytes() for row in interleaved]
            )


def _find_nearest_in_block(block: pd.DataFrame, count: int) -> pd.DataFrame:
    block = block.drop_duplicates("id")
    ids = block["id"].to_numpy()
    points = block.drop(columns="id").to_numpy()
    count = min(count, len(ids) - 1)
    centred = points - np.median(points, axis=0)
    # Within each row, these scores sort in the same order as the squared distances.
    distance_scores = (centred**2).sum(axis=1) - 2 * centred @ centred.T
    np.fill_diagonal(distance_scores, np.nan)
    nearest = np.argpartition(distance_scores, count, axis=1)[:, :count]
    distances = np.linalg.norm(points[:, None] - points[nearest], axis=2)
    return pd.DataFrame(
        {
            "id": ids.repeat(count),
            "other_id": ids[nearest].ravel(),
            "distance": distances.ravel(),
        }
    )


def _search_sorted_blocks(
    frames: Iterator[pd.DataFrame], count: int
) -> Iterator[pd.DataFrame]:
    """Search sorted points block by block, merging any remainder into the last block."""
    buffer = None
    for frame in frames:
        buffer = pd.concat([buffer, frame])
        while len(buffer) >= 2 * _SEARCH_BLOCK_SIZE:
            yield _find_nearest_in_block(buffer.iloc[:_SEARCH_BLOCK_SIZE], count)
            buffer = buffer.iloc[_SEARCH_BLOCK_SIZE:]
    if buffer is not None:
        yield _find_nearest_in_block(buffer, count)


def find_nearest_neighbours(
    df: DataFrame,
    id_column: str,
    feature_columns: Sequence[str],
    count: int,
    curves: int = 8,
) -> DataFrame:
    """Find ``count`` approximate nearest neighbours for each point.

    Returns ``id``, ``other_id``, the Euclidean ``distance`` and the rank as ``place``. Values in
    ``feature_columns`` must be finite. Increasing ``curves`` improves recall.
    """
    points_df = df.select(col(id_column).alias("id"), *feature_columns)
    quantiles = [
        percentile_approx(column, [0.01, 0.5, 0.99], 1000) for column in feature_columns
    ]
    num_points, *ranges = points_df.agg(F.count("*"), *quantiles).first()
    low, centre, high = (
        np.array(ranges).T if num_points else np.zeros((3, len(feature_columns)))
    )
    add_positions = partial(
        _compute_curve_positions,
        centre=centre,
        spread=(high - low).max() or 1.0,
        curves=curves,
    )

    # Each range partition holds several blocks, so every point has enough candidate neighbours.
    ranges = max(
        1,
        min(
            get_shuffle_partitions(df.sparkSession),
            num_points * curves // (8 * _SEARCH_BLOCK_SIZE),
        ),
    )
    id_type = points_df.schema["id"].dataType.simpleString()
    candidates_df = (
        points_df.mapInPandas(
            add_positions, f"{points_df.schema.toDDL()}, position binary"
        )
        .repartitionByRange(ranges, "position", "id")
        .sortWithinPartitions("position", "id")
        .drop("position")
        .mapInPandas(
            partial(_search_sorted_blocks, count=count),
            f"id {id_type}, other_id {id_type}, distance double",
        )
        .repartition("id")
        .groupBy("id", "other_id")
        .agg(expr("min(distance) as distance"))
    )
    return top_n_per_group(candidates_df, ["id"], "distance, other_id", count)
