from __future__ import annotations

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from playlog.operators.itemsets import frequent_sets
from tests.helpers import make_df, to_sorted_tuples


@pytest.mark.parametrize(
    "min_baskets, items_per_group", [(1, 1000), (5, 1000), (5, 20), (40, 7)]
)
def test_frequent_itemsets_match_brute_force_counts(
    spark, min_baskets, items_per_group
):
    rng = Random(1)
    weights = [1 / (item + 1) for item in range(40)]
    baskets = [
        sorted(set(rng.choices(range(40), weights, k=rng.choice([1, 2, 4, 9, 60]))))
        for _ in range(150)
    ]
    support_counts = Counter(
        itemset for b in baskets for size in (2, 3) for itemset in combinations(b, size)
    )
    rows = [
        (basket_id, item) for basket_id, basket in enumerate(baskets) for item in basket
    ]
    basket_items_df = make_df(spark, "basket int, item int", rows)
    assert to_sorted_tuples(
        frequent_sets(basket_items_df, min_baskets, items_per_group)
    ) == sorted(
        (list(itemset), count)
        for itemset, count in support_counts.items()
        if count >= min_baskets
    )


def test_counts_large_basket_without_combinatorial_explosion(spark):
    """All 3,000 items in the basket are frequent, so brute force would yield over four billion triples."""
    basket_items_df = spark.range(3000).selectExpr(
        "explode(array(-1, id div 3)) as basket", "id as item"
    )
    itemsets_df = frequent_sets(basket_items_df, 2).selectExpr(
        "size(items) as size", "baskets"
    )
    assert to_sorted_tuples(itemsets_df.groupBy("size", "baskets").count()) == [
        (2, 2, 3000),
        (3, 2, 1000),
    ]
