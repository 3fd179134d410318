"""Track embeddings in which tracks played near each other in sessions have similar vectors.

Each track is initialised with a random vector and iteratively updated to the weighted sum of its
neighbours' vectors; see Chen et al., "Fast and Accurate Network Embeddings via Very Sparse Random
Projection", 2019. Unlike Word2Vec, this never needs the whole vocabulary on one machine.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from playlog.analytics.credits import count_plays
from playlog.operators.joins import skew_join
from playlog.operators.sessions import count_track_transitions
from playlog.schemas import PLAYED, TableSpec
from playlog.scratch import ScratchFolder
from playlog.sources.store import Store

TRACK_EMBEDDINGS = TableSpec(
    "track_embeddings",
    {"track_id": "string", "embedding": "array<float>"},
    key=("track_id",),
    area="models",
)


def _build_weighted_neighbours(plays: DataFrame, scratch: ScratchFolder) -> DataFrame:
    """Build weighted edges from each track to itself and to tracks played just before or after it.

    Popular tracks co-occur with most others and carry little signal, so neighbours are
    down-weighted by play count.
    """
    bidirectional_sql = """inline(array((track_id, next_track_id as neighbour),
                                (next_track_id as track_id, track_id as neighbour)))"""
    play_counts = scratch.keep(count_plays(plays).toDF("neighbour", "plays"))
    edges = (
        count_track_transitions(plays)
        .filter("track_id != next_track_id")
        .selectExpr(bidirectional_sql, "times")
    )
    self_loops = play_counts.selectExpr("neighbour", "neighbour", "1")
    return skew_join(edges.union(self_loops), play_counts, "neighbour").selectExpr(
        "track_id", "neighbour", "times / pow(plays, 0.75) as weight"
    )


def _propagate_embeddings(neighbours: DataFrame, components: list[str]) -> DataFrame:
    """Return each track's L2-normalised weighted sum of its neighbours' vector components."""
    sums = {
        f"x{dim}": f"sum(weight * {component})"
        for dim, component in enumerate(components)
    }
    norm_sql = f"nullif(sqrt({' + '.join(f'{x} * {x}' for x in sums)}), 0) as length"
    embedding_sql = (
        f"array({', '.join(f'float({x} / length)' for x in sums)}) as embedding"
    )
    totals = neighbours.groupBy("track_id").agg(
        *[expr(f"{s} as {x}") for x, s in sums.items()]
    )
    return totals.selectExpr("*", norm_sql).selectExpr("track_id", embedding_sql)


def learn_embeddings(
    store: Store, dimensions: int = 48, iterations: int = 2
) -> DataFrame:
    """Train and save a unit-length embedding per played track. Dot products measure similarity."""
    indices = range(dimensions)
    random_signs = [
        f"(2 * getbit(xxhash64({i // 64}, neighbour), {i % 64}) - 1)" for i in indices
    ]
    with ScratchFolder(store.spark) as scratch:
        neighbours = scratch.keep(
            _build_weighted_neighbours(store.read(PLAYED), scratch)
        )
        embeddings = _propagate_embeddings(neighbours, random_signs)
        for _ in range(iterations - 1):
            neighbour_embeddings = scratch.keep(embeddings).withColumnRenamed(
                "track_id", "neighbour"
            )
            joined = skew_join(neighbours, neighbour_embeddings, "neighbour")
            embeddings = _propagate_embeddings(
                joined, [f"embedding[{dim}]" for dim in indices]
            )
        store.table(TRACK_EMBEDDINGS).replace(embeddings)
    return store.read(TRACK_EMBEDDINGS)
