"""Near-duplicate document clustering using an exact Jaccard similarity join on word shingles.

Shingles are sorted by ascending corpus frequency. Two similar sets must share a shingle in their
prefixes, which makes them a candidate pair. If both prefixes are extended by m - 1, they must share
m shingles, and each set picks the m with the lowest estimated cost (Wang, Li and Feng, "Can We
Beat the Prefix Filtering?", 2012). Only candidates that pass this filter are verified in full.

A cluster of n near-duplicates has n * n edges, but n are enough to connect it. Identical sets are
therefore deduplicated, each set is first compared only with the most typical set for each of its
prefix shingles, and the full prefix join then runs between sets that are not yet connected. No edge
between components is missed.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction
from itertools import batched, groupby, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    count,
    expr,
    greatest,
    least,
    posexplode,
    row_number,
    xxhash64,
)

from playlog.llm.frames import with_row_key, row_key, workspace
from playlog.llm.window_counts import (
    BLOCK_BYTES,
    Block,
    CountedCorpus,
    WindowAggregation,
    WindowTotals,
)
from playlog.llm.words import Windows, as_lists, lengths_to_offsets, run_offsets
from playlog.operators.graphs import connected_components
from playlog.operators.joins import salted_join, skew_join
from playlog.scratch import ScratchFolder, materialize

# Sets that share a prefix shingle are compared in tiles of about this many shingles per side.
TILE_SHINGLES = 200_000

# A leader is the only set on its side of a tile, so replicating it for every few followers is cheap.
_FOLLOWERS = 32
_MAX_MATCHES = 8

_SETS_SCHEMA = """doc_id long, text_hash long, node long, size long, fingerprint binary, matches long,
           unshared long, rarity double, shingles array<long>"""
_LINKS_SCHEMA = "high long, low long, similarity double"


@dataclass(frozen=True)
class SimilaritySettings:
    """Shingle size in ``words``, and the Jaccard ``threshold`` at which two documents are linked."""

    words: int = 5
    threshold: float = 0.8

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "A shingle needs a word, and the threshold must be in (0, 1]."
            )

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, so rounding never drops a pair exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(10**6).as_integer_ratio()


def choose_prefix_matches(frequencies: np.ndarray, spare: int) -> int:
    """Choose the cheapest prefix overlap to require, given a set's ascending corpus ``frequencies``.

    A similar set may lack up to ``spare`` shingles, so requiring m matches needs a prefix of length
    ``spare`` + m, which is compared for every candidate. At most one in m of the other postings for
    those shingles passes the filter and is verified in full.
    """
    posting_counts = (frequencies[: spare + _MAX_MATCHES] - 1.0).cumsum()[spare:]
    candidates = posting_counts[0]
    matches = np.arange(1, len(posting_counts) + 1)
    passing = np.minimum(candidates, posting_counts / matches)
    return int(
        matches[(candidates * (spare + matches) + passing * len(frequencies)).argmin()]
    )


def _ordered_sets(
    block: Block, totals: Iterator[WindowTotals], similarity: SimilaritySettings
) -> pa.Table:
    """Build each text's shingle set, listing its shingles (rarest first) only if it can have a match.

    The ``unshared`` shingles, which occur in no other text, sort first and are counted, not listed.
    Among near-duplicates, the least edited text has the lowest ``rarity``.
    """
    (counts,) = totals
    hashes = np.empty(len(counts.by_rank), np.int64)
    hashes[counts.ranks] = counts.windows.hashes().view(np.int64)
    packed_keys = np.sort(counts.windows.owners.astype(np.int64) << 32 | counts.ranks)
    runs = run_offsets(packed_keys)
    text_indices = packed_keys[runs[:-1]] >> 32
    ranks = packed_keys[runs[:-1]] & 0xFFFFFFFF
    shingles = hashes[ranks]
    frequencies = np.where(
        counts.by_rank[ranks] > np.diff(runs), counts.by_rank[ranks], 1
    )

    sizes = np.bincount(text_indices, minlength=len(block.rows))
    unshared = np.bincount(text_indices[frequencies == 1], minlength=len(sizes))
    numerator, denominator = similarity.ratio
    max_missing = sizes * (denominator - numerator) // denominator
    spans = [slice(*bounds) for bounds in pairwise(lengths_to_offsets(sizes).tolist())]
    matches = np.zeros_like(sizes)
    shingle_arrays = [shingles[:0]]
    for i in np.flatnonzero((unshared <= max_missing) & (sizes > 0)):
        order = np.argsort(frequencies[spans[i]], kind="stable")
        matches[i] = choose_prefix_matches(frequencies[spans[i]][order], max_missing[i])
        shingle_arrays.append(shingles[spans[i]][order[unshared[i] :]])
    return pa.table(
        {
            "doc_id": block.rows.field("doc_id"),
            "text_hash": block.rows.field("text_hash"),
            "node": block.number + np.arange(len(sizes)),
            "size": sizes,
            "fingerprint": [xxhash.xxh3_128_digest(shingles[span]) for span in spans],
            "matches": matches,
            "unshared": unshared,
            "rarity": np.bincount(text_indices, 1 / frequencies, len(sizes))
            / np.maximum(sizes, 1),
            "shingles": as_lists(
                np.concatenate(shingle_arrays),
                lengths_to_offsets((sizes - unshared) * (matches > 0)),
            ),
        }
    )


class _TileMember(NamedTuple):
    """A shingle set in a tile, and the lower node IDs in that tile to compare it with."""

    tile: int
    node: int
    size: int
    matches: int
    prefix: np.ndarray
    shingles: np.ndarray
    partners: list[int]


def _iter_tile_members(batches: Iterable[pa.RecordBatch]) -> Iterator[_TileMember]:
    for batch in batches:
        names = ("tile", "node", "size", "matches", "prefix")
        columns = [batch[name].to_numpy().tolist() for name in names]
        for *fields, prefix_len, shingle_list, partners in zip(
            *columns, batch["shingles"], batch["partners"]
        ):
            shingles = shingle_list.values.to_numpy()
            partner_ids = partners.values.to_numpy().tolist()
            yield _TileMember(
                *fields, np.sort(shingles[:prefix_len]), np.sort(shingles), partner_ids
            )


def _intersection_size(left: np.ndarray, right: np.ndarray) -> int:
    return np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)


def _link_similarity(
    left: _TileMember, right: _TileMember, ratio: tuple[int, int]
) -> float:
    """Return the Jaccard similarity of two sets, or 0 if it is below the threshold."""
    if _intersection_size(left.prefix, right.prefix) < min(left.matches, right.matches):
        return 0
    overlap = _intersection_size(left.shingles, right.shingles)
    union = left.size + right.size - overlap
    return overlap / union if ratio[1] * overlap >= ratio[0] * union else 0


def _tile_links(
    members: Iterable[_TileMember], ratio: tuple[int, int], spanning: bool
) -> Iterator[tuple[int, int, float]]:
    """Yield a tile's edges with their similarity. With ``spanning``, skip already connected pairs."""
    seen, parents = {}, {}

    def find_root(node: int) -> int:
        while parents[node] != node:
            parents[node] = node = parents[parents[node]]
        return node

    for member in members:
        seen[member.node], parents[member.node] = (
            member._replace(partners=[]),
            member.node,
        )
        for partner in member.partners:
            if spanning and find_root(partner) == find_root(member.node):
                continue
            if similarity := _link_similarity(member, seen[partner], ratio):
                parents[find_root(member.node)] = find_root(partner)
                yield member.node, partner, similarity


@dataclass(frozen=True)
class _PrefixJoin:
    """Prefix-filtered self-join over distinct ``sets``, each a node in the similarity graph.

    With ``spanning``, an edge may be omitted if its endpoints are already connected.
    """

    sets: DataFrame
    similarity: SimilaritySettings
    tile_shingles: int
    scratch: ScratchFolder
    spanning: bool

    def _postings(self, sets: DataFrame) -> DataFrame:
        """Emit an inverted index ``entry`` for each ``shingle`` that can be a pair's first match."""
        base_prefix = F.slice("shingles", 1, expr("int(prefix - matches + 1)"))
        exploded = sets.select("*", posexplode(base_prefix).alias("index", "shingle"))
        return exploded.selectExpr(
            "*", "struct(node, size, unshared + index as position) as entry"
        )

    def _may_link(self) -> Column:
        """Build the positional filter, assuming this is the first shingle ``entry`` and ``other`` share."""
        numerator, denominator = self.similarity.ratio
        max_overlap = expr(
            "least(entry.size - entry.position, other.size - other.position)"
        )
        return denominator * max_overlap >= numerator * (
            expr("entry.size + other.size") - max_overlap
        )

    def _parts(self, shingle_count_sql: str) -> Column:
        return ceil(expr(shingle_count_sql) / self.tile_shingles)

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Verify candidate pairs (``high, low, tile``) and return edges (``high, low, similarity``).

        Each set is shuffled once per tile that needs it, not once per candidate pair.
        """
        endpoints_sql = "inline(array((high as node, low as partner), (low as node, null as partner)))"
        tile_nodes = (
            candidates.selectExpr("tile", endpoints_sql)
            .groupBy("tile", "node")
            .agg(collect_list("partner").alias("partners"))
        )
        ratio = self.similarity.ratio
        spanning = self.spanning

        def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            tiles = groupby(_iter_tile_members(batches), lambda member: member.tile)
            edges = (
                edge
                for _, members in tiles
                for edge in _tile_links(members, ratio, spanning)
            )
            for chunk in batched(edges, 10_000):
                yield pa.record_batch(
                    list(zip(*chunk)), names=["high", "low", "similarity"]
                )

        tiled = skew_join(tile_nodes, self.sets, "node").repartition("tile")
        sorted_tiles = tiled.sortWithinPartitions("tile", "node")
        return self.scratch.keep(sorted_tiles.mapInArrow(verify, _LINKS_SCHEMA))

    def links_to_leaders(self) -> DataFrame:
        """Compare each set with each prefix shingle's *leader*: its posting with the lowest rarity."""
        postings = self._postings(self.sets)
        leaders = postings.groupBy("shingle").agg(
            expr("min_by(entry, (rarity, node)) as other"),
            greatest(self._parts("sum(size)"), ceil(count("*") / _FOLLOWERS)).alias(
                "parts"
            ),
            count("*").alias("holders"),
        )
        entries = postings.select("shingle", "entry")
        return self._verified(
            salted_join(
                entries,
                leaders.filter("holders > 1"),
                "shingle",
                spread_by="entry.node",
            )
            .filter(expr("entry.node != other.node") & self._may_link())
            .groupBy(*_ordered_pair_columns())
            .agg(
                expr(
                    "min(xxhash64(other.node, parts, pmod(hash(entry.node), parts))) as tile"
                )
            )
        )

    def links_across(self, components: DataFrame) -> DataFrame:
        """Run the full prefix join, excluding pairs within the same component.

        Every remaining pair has at least one set outside the shingle's largest component.
        """
        labelled_sets = self.sets.join(components, "node", "left")
        postings = self.scratch.keep(
            self._postings(labelled_sets).selectExpr(
                "shingle", "entry", "coalesce(root, node) as root"
            )
        )
        cross_component_shingles = (
            postings.groupBy("shingle", "root")
            .agg(F.sum("entry.size").alias("volume"))
            .groupBy("shingle")
            .agg(
                expr("max_by(root, (volume, root)) as largest"),
                self._parts("sum(volume)").alias("parts"),
                self._parts("sum(volume) - max(volume)").alias("outer_parts"),
            )
            .filter("outer_parts > 0")
        )
        candidate_postings = self.scratch.keep(
            salted_join(
                postings, cross_component_shingles, "shingle", spread_by="entry.node"
            )
        )
        outside_largest = candidate_postings.filter("root != largest").selectExpr(
            "shingle",
            "entry",
            "root",
            "pmod(hash(entry.node), outer_parts) as outer_part",
            "explode(sequence(0, parts - 1)) as part",
        )
        other_postings = candidate_postings.selectExpr(
            "shingle",
            "entry as other",
            "nullif(root, largest) as other_root",
            "explode(sequence(0, outer_parts - 1)) as outer_part",
            "pmod(hash(entry.node), parts) as part",
        )
        return self._verified(
            outside_largest.join(other_postings, ["shingle", "outer_part", "part"])
            .filter(expr("other_root is null or other_root < root") & self._may_link())
            .groupBy(*_ordered_pair_columns())
            .agg(expr("min(xxhash64(shingle, outer_part, part)) as tile"))
        )

    def components(self) -> DataFrame:
        """Return each linked ``node`` with its ``root``, the lowest node in its connected component."""
        initial = connected_components(self.links_to_leaders().drop("similarity"))
        cross_edges = self.links_across(initial).drop("similarity")
        return (
            initial
            if cross_edges.isEmpty()
            else connected_components(initial.union(cross_edges))
        )


def _ordered_pair_columns() -> list[Column]:
    nodes = ("entry.node", "other.node")
    return [greatest(*nodes).alias("high"), least(*nodes).alias("low")]


def _shingles(block: Block, width: int) -> tuple[Windows, np.ndarray]:
    lengths = block.tokens.lengths
    windows = Windows(
        block.tokens.padded(0, np.maximum(width - lengths, 0) * (lengths > 0)), width
    )
    return windows, np.ones(len(windows.owners), np.int64)


def _shingle_sets(
    documents: DataFrame,
    similarity: SimilaritySettings,
    scratch: ScratchFolder,
    block_bytes: int,
) -> DataFrame:
    aggregation = WindowAggregation([similarity.words], _shingles, np.add, sweeps=2)
    texts = documents.select(row_key(), "text").select("key.*", "text")
    with ScratchFolder(documents.sparkSession) as counts_scratch:
        corpus = CountedCorpus(
            texts, aggregation, counts_scratch, block_bytes, lower=True
        )
        return scratch.keep(
            corpus.map_blocks(
                lambda *args: _ordered_sets(*args, similarity), _SETS_SCHEMA
            )
        )


def _distinct_sets(
    doc_sets: DataFrame, similarity: SimilaritySettings, scratch: ScratchFolder
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate sets that can have a match, returning the equivalence classes and one set per class."""
    numerator, denominator = similarity.ratio
    eligible_sets = doc_sets.filter("matches > 0")
    min_ids = F.min("node").alias("node"), F.min("doc_id").alias("class_id")
    classes = scratch.keep(eligible_sets.groupBy("fingerprint").agg(*min_ids))
    prefix_sql = f"int(size * {denominator - numerator} div {denominator} + matches - unshared) as prefix"
    sets = eligible_sets.join(classes, "node", "left_semi").selectExpr(
        "node", "size", "matches", "unshared", "rarity", prefix_sql, "shingles"
    )
    return classes, scratch.keep(sets)


def near_duplicate_pairs(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> tuple[DataFrame, DataFrame]:
    """Return all edges (``class_id, other_class_id, similarity``) and a ``doc_id, class_id`` mapping.

    Documents with identical, non-empty shingle sets form a class identified by their smallest ID.
    Otherwise behaves like :func:`near_duplicate_groups`, which is far cheaper for large clusters.
    """
    with workspace(documents.sparkSession) as scratch:
        doc_sets = _shingle_sets(documents, similarity, scratch, block_bytes)
        classes, sets = _distinct_sets(doc_sets, similarity, scratch)
        prefix_join = _PrefixJoin(
            sets, similarity, tile_shingles, scratch, spanning=False
        )
        edges = prefix_join.links_across(sets.selectExpr("node", "node as root"))
        for side in ("high", "low"):
            edges = skew_join(
                edges, classes.selectExpr(f"node {side}", f"class_id {side}_id"), side
            )
        pairs = edges.selectExpr(
            "array_sort(array(high_id, low_id)) as ids", "similarity"
        )
        members = salted_join(
            doc_sets, classes.drop("node"), "fingerprint", "left", spread_by="node"
        )
        return (
            materialize(
                pairs.selectExpr(
                    "ids[0] class_id", "ids[1] other_class_id", "similarity"
                )
            ),
            materialize(
                members.selectExpr("doc_id", "coalesce(class_id, doc_id) as class_id")
            ),
        )


def near_duplicate_groups(
    documents: DataFrame,
    similarity: SimilaritySettings = SimilaritySettings(),
    block_bytes: int = BLOCK_BYTES,
    tile_shingles: int = TILE_SHINGLES,
) -> DataFrame:
    """Assign each document to a connected component of near-duplicates.

    Returns ``doc_id``, ``key``, ``n_shingles`` and ``component_id`` (the smallest ID in the
    component, including the row's own). ``leads`` flags the ``key`` of the document with that ID.

    Text is split on ASCII whitespace with A-Z lowercased, and shingles are compared by 64-bit hash.
    A text shorter than a shingle counts as one shingle. ``block_bytes`` and ``tile_shingles`` only
    affect performance.

    Null or empty texts have no shingles and match nothing. Texts are never truncated, and the
    threshold is inclusive. Duplicate rows match like any other copies. A null ID becomes the
    ``component_id`` only if the component has no other ID. Other columns are ignored, and empty
    input produces an empty result.
    """
    with workspace(documents.sparkSession) as scratch:
        doc_sets = _shingle_sets(documents, similarity, scratch, block_bytes)
        classes, sets = _distinct_sets(doc_sets, similarity, scratch)
        components = _PrefixJoin(
            sets, similarity, tile_shingles, scratch, spanning=True
        ).components()
        roots = classes.join(components, "node", "left").selectExpr(
            "fingerprint", "coalesce(root, node) as root"
        )
        assignments = scratch.keep(
            salted_join(
                doc_sets, roots, "fingerprint", "left", spread_by="node"
            ).selectExpr(
                "(doc_id, text_hash) as key", "size", "coalesce(root, node) as root"
            )
        )
        representatives = assignments.groupBy("root").agg(
            expr("min((isnull(key.doc_id), key)).key as first")
        )
        return materialize(
            salted_join(
                assignments, representatives, "root", spread_by="key"
            ).selectExpr(
                "key.doc_id",
                "key",
                "size as n_shingles",
                "first.doc_id as component_id",
                "key = first as leads",
            )
        )


def drop_near_duplicates(
    documents: DataFrame, similarity: SimilaritySettings = SimilaritySettings()
) -> DataFrame:
    """Keep one row per :func:`near_duplicate_groups` cluster, preserving all columns."""
    representatives = near_duplicate_groups(documents, similarity).filter("leads")
    dedup_window = Window.partitionBy("key").orderBy(
        xxhash64(col("row").cast("string"))
    )
    matched_rows = with_row_key(documents).join(representatives, "key", "left_semi")
    return (
        matched_rows.withColumn("copy", row_number().over(dedup_window))
        .filter("copy = 1")
        .select("row.*")
    )
