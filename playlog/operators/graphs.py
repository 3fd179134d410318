"""Iterative graph algorithms built on joins and aggregations, without adjacency lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, lit, when

from playlog.operators.codes import IdEncoder
from playlog.operators.joins import skew_join
from playlog.scratch import ScratchFolder, materialize

_ITERATIONS_PER_WRITE = 5
# Sentinel for the virtual base node. Real node codes are never negative.
_BASE_NODE_SQL = "-1L"


def _checkpoint_and_detect_changes(
    scratch: ScratchFolder, df: DataFrame
) -> tuple[DataFrame, bool]:
    """Checkpoint one iteration's output and report whether any row has ``moved`` set."""
    observation = Observation()
    checkpointed = scratch.keep(
        df.observe(observation, expr("count_if(moved) as moved"))
    )
    return checkpointed.drop("moved"), observation.get["moved"] > 0


def _apply_star_steps(edges: DataFrame) -> DataFrame:
    """Apply one large-star and one small-star step to edges from a ``high`` to a ``low`` node."""
    parents = edges.groupBy("high").agg(F.min("low")).toDF("low", "lower")
    large_star_edges = skew_join(edges, parents, "low", "left").selectExpr(
        "high", "coalesce(lower, low) as low", "lower is not null as moved"
    )
    min_neighbours = large_star_edges.groupBy("high").agg(expr("min(low) as lowest"))
    return (
        skew_join(large_star_edges, min_neighbours, "high")
        .selectExpr(
            "if(low = lowest, high, low) as high",
            "lowest as low",
            "moved or low > lowest as moved",
        )
        .groupBy("high", "low")
        .agg(expr("bool_or(moved) as moved"))
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its component's smallest node, the ``root``.

    Root nodes are omitted. Even a long chain converges in about log(n) iterations; see Kiveris
    et al., "Connected Components in MapReduce and Beyond", 2014.
    """
    edges = edges.toDF("one", "other").filter("one != other")
    with ScratchFolder(edges.sparkSession) as scratch:
        edges = edges.selectExpr(
            "greatest(one, other) as high", "least(one, other) as low"
        )
        edges, has_changes = scratch.keep(edges.distinct()), True
        while has_changes:
            edges, has_changes = _checkpoint_and_detect_changes(
                scratch, _apply_star_steps(edges)
            )
        return materialize(edges.toDF("node", "root"))


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` from edges ``source, target, weight``.

    Dangling nodes (no outgoing edges) distribute their score uniformly. Each score has two parts:
    contributions from incoming edges, and a base score shared by all nodes. The base is modelled
    as a virtual node, so an iteration needs one join and one sum, with no global aggregate.
    Node ids are encoded as integers, so shuffle size per iteration is independent of id length.
    """
    node_count = max(nodes.count(), 1)
    encoder = IdEncoder(nodes.select("node").union(edges.select("source")))
    encoded_nodes = encoder.encode(nodes.selectExpr("node", "node as source"), "source")
    base_node = nodes.sparkSession.range(1, numPartitions=1).selectExpr(
        f"{_BASE_NODE_SQL} as source"
    )

    with ScratchFolder(nodes.sparkSession) as scratch:
        edges = edges.select("source", "target", "weight")
        edges = scratch.keep(encoder.encode(edges, "target", "source"))
        out_weights = edges.groupBy("source").agg(expr("sum(weight) as outgoing"))
        edge_links = skew_join(
            edges, out_weights.hint("shuffle_hash"), "source"
        ).select(
            "source", "target", (expr("weight / outgoing") * damping).alias("share")
        )
        dangling_links = encoded_nodes.join(out_weights, "source", "left_anti").select(
            "source", expr(_BASE_NODE_SQL), lit(damping / node_count)
        )
        direct_links = scratch.keep(
            edge_links.union(dangling_links).union(
                base_node.selectExpr("source", _BASE_NODE_SQL, "0d")
            )
        )
        base_links = (
            direct_links.groupBy("target").sum("share").selectExpr(_BASE_NODE_SQL, "*")
        )
        links = scratch.keep(direct_links.union(base_links))
        teleport = when(
            expr(f"target = {_BASE_NODE_SQL}"), (1 - damping) / node_count
        ).otherwise(0)
        updated_score = expr("sum(share * part)") + teleport
        partial_scores = base_node.withColumn("part", lit(1 / node_count))
        for iteration in range(iterations):
            if iteration % _ITERATIONS_PER_WRITE == 0:
                partial_scores = scratch.keep(partial_scores)
            # A hash join streams the links; a sort-merge join would sort and spill them each time.
            contributions = skew_join(
                links, partial_scores.hint("shuffle_hash"), "source"
            )
            partial_scores = (
                contributions.groupBy("target")
                .agg(updated_score)
                .toDF("source", "part")
            )
        partial_scores = materialize(partial_scores)

    base_score = (
        partial_scores.filter(f"source = {_BASE_NODE_SQL}").select("part").scalar()
    )
    score = expr("coalesce(part, 0)") + base_score
    return encoded_nodes.join(partial_scores, "source", "left").select(
        "node", score.alias("score")
    )


def _propose_labels(votes: DataFrame, labels: DataFrame, round_no: int) -> DataFrame:
    """Return each ``node`` whose top-weighted label (``wanted``) differs from its current one.

    ``has_turn`` flags the nodes that may update in this round.
    """
    # Each pair of rounds updates complementary halves of the nodes, so no node is starved.
    can_update_sql = (
        f"node = voter and pmod(xxhash64(name, {round_no // 2}), 2) = {round_no % 2}"
    )
    round_votes = votes.selectExpr(
        "node", "voter", "weight", f"{can_update_sql} as has_turn"
    )
    # Without the hint, Spark would broadcast all labels through the driver in every round.
    return (
        skew_join(
            round_votes, labels.toDF("voter", "label").hint("shuffle_hash"), "voter"
        )
        .groupBy("node", "label")
        .agg(
            expr("sum(weight) as weight"),
            expr("bool_or(node = voter) as is_own"),
            expr("bool_or(has_turn) as has_turn"),
        )
        .groupBy("node")
        .agg(
            expr("min_by(label, (-weight, not is_own, label)) as wanted"),
            expr("max_by(label, is_own) as label"),
            expr("bool_or(has_turn) as has_turn"),
        )
        .filter("wanted != label")
        .drop("label")
    )


def propagate_labels(edges: DataFrame, max_rounds: int = 1000) -> DataFrame:
    """Detect communities by label propagation, returning ``node`` and ``label``.

    ``edges`` is an undirected graph of ``source, target, weight``. Each node adopts the label with
    the highest total weight among its neighbours, keeping its own on a tie. Synchronous updates
    could oscillate forever, so each round updates only half of the nodes, chosen by hash. Votes are
    recomputed only for nodes that had a proposed change or an updated neighbour. Raises
    ``RuntimeError`` if the labels do not converge within ``max_rounds``.
    """
    both_directions_sql = "inline(array((source as node, target as voter), (target as node, source as voter)))"
    edges = edges.filter("source != target").select("source", "target", "weight")
    with ScratchFolder(edges.sparkSession) as scratch:
        nodes = scratch.keep(
            edges.selectExpr("explode(array(source, target)) as name").distinct()
        )
        encoder = IdEncoder(nodes, scratch.keep)
        # Decimal sums do not depend on the order of addition, so ties are deterministic.
        neighbour_votes = encoder.encode(edges, "source", "target").selectExpr(
            both_directions_sql, "cast(weight as decimal(18, 9))", "null as name"
        )
        self_votes = encoder.encode(
            nodes.selectExpr("name", "name as node"), "node"
        ).selectExpr("node", "node as voter", "cast(0 as decimal(18, 9))", "name")
        votes = scratch.keep(neighbour_votes.union(self_votes))
        labels, active_votes = (
            votes.filter("node = voter").selectExpr("node", "node as label"),
            votes,
        )
        for round_no in range(max_rounds):
            proposals = _propose_labels(active_votes, labels, round_no).withColumn(
                "moved", lit(True)
            )
            proposals, has_changes = _checkpoint_and_detect_changes(scratch, proposals)
            if not has_changes:
                return materialize(encoder.decode(labels, "node", "label"))
            updates = proposals.filter("has_turn").select("node", "wanted")
            joined = labels.join(updates, "node", "left")
            labels = scratch.keep(
                joined.selectExpr("node", "coalesce(wanted, label) as label")
            )
            changed_votes = skew_join(
                votes, updates.selectExpr("node as voter"), "voter", "left_semi"
            )
            active_nodes = scratch.keep(
                changed_votes.select("node").union(proposals.select("node")).distinct()
            )
            active_votes = skew_join(votes, active_nodes, "node", "left_semi")
    raise RuntimeError(f"The labels have not settled after {max_rounds} rounds.")
