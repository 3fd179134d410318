"""Exact set similarity joins that avoid generating every pair of sets with a shared member.

The input is ``memberships_df``: distinct rows of ``set_id`` and ``member``. A very frequent member,
such as a hit track in listeners' libraries, would pair all sets that contain it. Members are
therefore ordered from rare to common, and each set excludes as many of its most common members as
it can without missing a result. Sets are joined only on the rest, their *prefix*. The prefix
overlap bounds the total overlap, and only the few pairs with a high enough bound are verified.

This is prefix and positional filtering, after Xiao, Wang, Lin and Yu, "Efficient Similarity Joins
for Near Duplicate Detection", 2008. Members are ordered only by tiers of similar frequency, so
that no set, however large, has to be sorted or collected in a single task.

A top-k search has only low thresholds to prune by. It therefore counts pairs directly for
infrequent members, and prunes only the common ones. Those pairs far outnumber the input rows, so
all pairs of a small set are counted in one task, which emits only the top-k candidates.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, monotonically_increasing_id

from playlog.operators.joins import salted_join, skew_join
from playlog.operators.partners import (
    OTHER_SET_COLUMNS,
    SET_COLUMNS,
    count_top_k_candidates,
)
from playlog.operators.ranking import assign_row_numbers, top_n_per_group
from playlog.scratch import ScratchFolder, materialize
from playlog.session import get_shuffle_partitions

# A member of at most this many sets is infrequent: its pairs are cheaper to count than to bound.
COMMON_MEMBER_THRESHOLD = 1000
# A set up to this size is small: the posting lists of its infrequent members fit in one task.
MAX_SMALL_SET_SIZE = 1000

_PAIRS_PER_TASK = 4_000_000
_TIERS_PER_DOUBLING = 4
_PAIR_COLUMNS = ("set_id", "other_id", "size", "other_size")
_SMALLER_FIRST = "(size < other_size or (size = other_size and set_id < other_id))"


def _jaccard_sql(overlap_sql: str) -> str:
    return f"{overlap_sql} / (size + other_size - {overlap_sql})"


def _with_smaller_and_larger_ids(pairs_df: DataFrame) -> DataFrame:
    return pairs_df.selectExpr(
        "*",
        f"if({_SMALLER_FIRST}, set_id, other_id) as smaller",
        f"if({_SMALLER_FIRST}, other_id, set_id) as larger",
    )


class _EncodedSets:
    """Integer-encoded ``members`` with their frequency ``tier``, plus statistics per set and tier.

    In ``tiers``, ``rest`` counts the set's members in that tier or higher, and ``above`` those in
    strictly higher tiers. ``tail`` is a 128-bit fingerprint of the members that ``rest`` counts.
    """

    def __init__(self, memberships_df: DataFrame):
        memberships_df = materialize(memberships_df)
        tier = expr(f"int({_TIERS_PER_DOUBLING} * log2(count(*))) as tier")
        codes_df = memberships_df.groupBy("member").agg(tier)
        codes_df = materialize(
            codes_df.withColumn("code", monotonically_increasing_id())
        )
        encoded_df = skew_join(memberships_df, codes_df, "member").selectExpr(
            "set_id", "code member", "tier"
        )
        # These rows fan out in later joins, so repartition evenly even if the data is small.
        self.members = materialize(
            encoded_df.repartition(get_shuffle_partitions(encoded_df.sparkSession))
        )
        suffix_window = "over (partition by set_id order by tier desc)"
        self.tiers = materialize(
            self.members.groupBy("set_id", "tier")
            .agg(
                expr("count(*) as members"),
                expr("bit_xor(xxhash64(1, member)) as low"),
                expr("bit_xor(xxhash64(2, member)) as high"),
            )
            .selectExpr(
                "set_id",
                "tier",
                "sum(members) over (partition by set_id) as size",
                f"sum(members) {suffix_window} as rest",
                f"sum(members) {suffix_window} - members as above",
                f"(bit_xor(low) {suffix_window}, bit_xor(high) {suffix_window}) as tail",
            )
        )

    def _prefixes(self, tiers_df: DataFrame) -> DataFrame:
        prefix_bounds_df = tiers_df.selectExpr(
            "*",
            "min(above) over (partition by set_id) as spared",
            "max(tier) over (partition by set_id) as last_tier",
        )
        return skew_join(self.members, prefix_bounds_df, ["set_id", "tier"])

    def meet(
        self,
        tiers_df: DataFrame,
        other_tiers_df: DataFrame,
        condition: str,
        *extra_columns: str,
    ) -> DataFrame:
        """Join sets on their prefixes, given as tiers, and return pairs with overlap bounds.

        ``least_shared`` counts the shared members up to ``seen_tier``; ``witness`` is one of them.
        """
        other_prefixes_df = self._prefixes(other_tiers_df).selectExpr(
            "member",
            "set_id as other_id",
            *[
                f"{name} as other_{name}"
                for name in ("size", "above", "spared", "last_tier")
            ],
        )
        suffix_bound_sql = (
            "min(least(above, other_above, greatest(spared, other_spared)))"
        )
        return (
            skew_join(self._prefixes(tiers_df), other_prefixes_df, "member")
            .filter(condition)
            .groupBy(*_PAIR_COLUMNS, *extra_columns)
            .agg(
                expr("count(*) as least_shared"),
                expr(f"count(*) + {suffix_bound_sql} as most_shared"),
                expr("min(least(last_tier, other_last_tier)) as seen_tier"),
                expr("min(member) as witness"),
            )
        )

    def measure(self, pairs_df: DataFrame) -> DataFrame:
        """Compute the exact ``shared`` count and ``similarity`` of each candidate pair.

        The smaller set's members above ``seen_tier`` are looked up in the larger set. The
        ``witness`` is included so that a pair with no further overlap still produces a row.
        """
        ordered_pairs_df = _with_smaller_and_larger_ids(pairs_df)
        pair_members_df = skew_join(
            self.members.withColumnRenamed("set_id", "smaller"),
            ordered_pairs_df,
            "smaller",
        )
        probe_df = pair_members_df.filter("tier > seen_tier or member = witness")
        larger_members_df = self.members.selectExpr("set_id as larger", "member")
        return (
            skew_join(probe_df, larger_members_df, ["larger", "member"], "left_semi")
            .groupBy(*_PAIR_COLUMNS)
            .agg(expr("min(least_shared) + count(*) - 1 as shared"))
            .selectExpr(
                "set_id",
                "other_id",
                "shared",
                f"{_jaccard_sql('shared')} as similarity",
            )
        )


def find_similar_pairs(memberships_df: DataFrame, threshold: float) -> DataFrame:
    """Return each unordered pair of sets with a Jaccard similarity of at least ``threshold``."""
    if not 0 < threshold <= 1:
        raise ValueError(
            f"The threshold must be above 0 and at most 1, not {threshold}."
        )
    sets = _EncodedSets(memberships_df)
    meets_threshold = f">= double({threshold!r})"
    # At best, the smaller set matches a set of equal size, and the larger set matches a subset.
    smaller_tiers_df = sets.tiers.filter(f"rest / (2 * size - rest) {meets_threshold}")
    larger_tiers_df = sets.tiers.filter(f"rest / size {meets_threshold}")
    pairs_df = sets.meet(
        smaller_tiers_df,
        larger_tiers_df,
        f"{_SMALLER_FIRST} and size / other_size {meets_threshold}",
    )
    candidates_df = pairs_df.filter(f"{_jaccard_sql('most_shared')} {meets_threshold}")
    return sets.measure(candidates_df).filter(f"similarity {meets_threshold}")


def _build_inverted_index(members_df: DataFrame, num_partitions: int) -> DataFrame:
    # These rows fan out later, so repartition evenly even if the data is small.
    by_member = (
        members_df.select("member", *SET_COLUMNS)
        .repartition(num_partitions, "member")
        .groupBy("member")
    )
    return by_member.agg(
        expr("sort_array(collect_list(struct(size, common, set_id))) holders")
    )


def _count_all_overlaps(index_df: DataFrame) -> DataFrame:
    """Count the ``shared`` members once per pair of sets, and emit each pair in both directions."""
    both_directions_sql = """inline(array(
        struct(set_id, size, common, other_id, other_size, other_common),
        struct(other_id as set_id, other_size as size, other_common as common,
               set_id as other_id, size as other_size, common as other_common)))"""
    return (
        index_df.selectExpr("holders", "posexplode(holders) as (place, one)")
        .selectExpr("*", "explode(sequence(place, size(holders) - 1)) as later")
        .filter("later > place")
        .selectExpr("one.*", "holders[later] as other")
        .groupBy(*SET_COLUMNS, "other.set_id", "other.size", "other.common")
        .count()
        .toDF(*SET_COLUMNS, *OTHER_SET_COLUMNS, "shared")
        .selectExpr(both_directions_sql, "shared")
    )


def _count_candidate_overlaps(
    members_df: DataFrame, k: int, max_small_size: int, num_partitions: int
) -> DataFrame:
    """Count how many of the given members are ``shared`` by each top-k candidate pair.

    Set ids must be integer-encoded. Two large sets co-occur on many members, so their count is
    aggregated across tasks.
    """
    posting_exprs = [
        f"holders.{field} as {alias}"
        for field, alias in zip(SET_COLUMNS, OTHER_SET_COLUMNS)
    ]
    postings_df = (
        _build_inverted_index(members_df, num_partitions)
        .selectExpr(
            f"filter(holders, one -> one.size <= {max_small_size}) as counting",
            *posting_exprs,
        )
        .selectExpr("inline(counting)", *OTHER_SET_COLUMNS)
    )
    large_pairs_df = _count_all_overlaps(
        _build_inverted_index(
            members_df.filter(f"size > {max_small_size}"), num_partitions
        )
    )
    return count_top_k_candidates(postings_df, k, max_small_size, num_partitions).union(
        large_pairs_df
    )


def _top_k_by_similarity(pairs_df: DataFrame, k: int) -> DataFrame:
    scored_df = pairs_df.selectExpr(
        "set_id", "other_id", "shared", f"{_jaccard_sql('shared')} similarity"
    )
    return top_n_per_group(scored_df, ["set_id"], "similarity desc, other_id", k)


def _add_common_member_overlap(
    overlaps_df: DataFrame, common_members_df: DataFrame, k: int
) -> DataFrame:
    """Add the common members to the overlap of every pair that could reach the top ``k`` with them.

    A set's k-th highest similarity in ``overlaps_df`` is a lower bound (``floor``), which serves
    as that set's threshold for prefix filtering over the common members.
    """
    thresholds = _top_k_by_similarity(overlaps_df, k).groupBy("set_id")
    thresholds = materialize(
        thresholds.agg(expr(f"if(count(*) = {k}, min(similarity), 0) floor"))
    )
    pruned_df = skew_join(overlaps_df, thresholds, "set_id").filter(
        f"{_jaccard_sql('(shared + least(common, other_common))')} >= floor"
    )

    sets = _EncodedSets(common_members_df.select("set_id", "member"))
    tiers_df = sets.tiers.drop("size").join(
        common_members_df.select("set_id", "size").distinct(), "set_id"
    )
    tiers_df = materialize(
        tiers_df.join(thresholds, "set_id", "left").fillna({"floor": 0})
    )
    # Sets with the same tail have the same overlap with any set that matches them only there, so
    # the smallest rank highest. This limits the candidates from common members and duplicate sets.
    prefix_pairs_df = sets.meet(
        tiers_df.filter("rest / size >= floor"),
        top_n_per_group(tiers_df, ["tail"], "size, set_id", k + 1),
        "set_id != other_id and least(size, other_size) / greatest(size, other_size) >= floor",
        "floor",
    ).filter(f"{_jaccard_sql('most_shared')} >= floor")

    combined_df = pruned_df.select(*_PAIR_COLUMNS, "shared").union(
        prefix_pairs_df.selectExpr(*_PAIR_COLUMNS, "0")
    )
    candidates_df = materialize(
        combined_df.groupBy(*_PAIR_COLUMNS).agg(expr("max(shared) as shared"))
    )
    smaller_members_df = sets.members.selectExpr("set_id as smaller", "member")
    larger_members_df = sets.members.selectExpr("set_id as larger", "member")
    pair_members_df = skew_join(
        smaller_members_df, _with_smaller_and_larger_ids(candidates_df), "smaller"
    )
    matches_df = skew_join(
        pair_members_df, larger_members_df, ["larger", "member"], "left_semi"
    ).selectExpr(*_PAIR_COLUMNS, "1")
    return (
        candidates_df.union(matches_df)
        .groupBy(*_PAIR_COLUMNS)
        .agg(expr("sum(shared) as shared"))
    )


def find_top_k_similar(
    memberships_df: DataFrame,
    k: int,
    common_threshold: int = COMMON_MEMBER_THRESHOLD,
    max_small_size: int = MAX_SMALL_SET_SIZE,
) -> DataFrame:
    """Return each set's top ``k`` overlapping sets by Jaccard similarity, with ties by lowest id.

    Pairs are counted directly for members of at most ``common_threshold`` sets, which bounds the
    cost per row. All other members are common, and are pruned. Only sets of at most
    ``max_small_size`` members are processed in a single task. The result is exact for any value
    of either limit.
    """
    spark = memberships_df.sparkSession
    with ScratchFolder(spark) as scratch:
        memberships_df = scratch.keep(memberships_df)
        frequencies_df = scratch.keep(
            memberships_df.groupBy("member").agg(expr("count(*) as holders"))
        )
        is_common = col("holders") > common_threshold
        flagged_df = skew_join(
            memberships_df, frequencies_df.filter(is_common), "member", "left"
        )
        num_pairs = (
            frequencies_df.filter(~is_common)
            .selectExpr("coalesce(sum(holders * holders), 0)")
            .first()[0]
        )
        num_partitions = max(
            get_shuffle_partitions(spark), num_pairs // _PAIRS_PER_TASK
        )
        sizes_df = flagged_df.groupBy("set_id").agg(
            expr("count(*) as size"), expr("count(holders) as common")
        )
        # The encoding preserves id order, so ties are broken the same way.
        codes_df = assign_row_numbers(sizes_df.orderBy("set_id"), "code").hint(
            "shuffle_hash"
        )
        encoded_df = salted_join(flagged_df, codes_df, "set_id", spread_by="member")
        encoded_df = scratch.keep(
            encoded_df.selectExpr("code set_id", "size", "common", "member", "holders")
        )
        pairs_df = _count_candidate_overlaps(
            encoded_df.filter("holders is null"), k, max_small_size, num_partitions
        )
        if not frequencies_df.filter(is_common).isEmpty():
            pairs_df = _add_common_member_overlap(
                scratch.keep(pairs_df), encoded_df.filter("holders > 0"), k
            )
        top_k_df = materialize(_top_k_by_similarity(pairs_df, k))
    for id_column in ("set_id", "other_id"):
        id_lookup_df = codes_df.selectExpr(f"code as {id_column}", "set_id as name")
        top_k_df = (
            skew_join(top_k_df, id_lookup_df, id_column)
            .withColumn(id_column, col("name"))
            .select(top_k_df.columns)
        )
    return top_k_df
