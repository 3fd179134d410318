from __future__ import annotations

from collections import Counter, defaultdict
from itertools import combinations, pairwise, product
from random import Random

import pytest

from playlog.analytics.networks import collaboration_groups
from playlog.operators.graphs import connected_components, page_rank, propagate_labels
from playlog.queries import discovery
from playlog.schemas import ARTIST
from tests.helpers import (
    assert_same_rows,
    make_df,
    run_sql,
    make_play_row,
    to_sorted_tuples,
    write_tables,
)
from tests.traffic import traffic

NAME_BYTES = 512


def make_long_name_sql(id_expr: str) -> str:
    """Return a SQL expression for a node name of ``NAME_BYTES`` bytes that does not compress."""
    return " || ".join(
        f"sha2(concat({part}, ':', {id_expr}), 512)" for part in range(4)
    )


def test_long_randomly_ordered_chain_is_one_component(spark):
    chain = Random(1).sample(range(300), 300)
    edges_df = make_df(
        spark, "a int, b int", [*pairwise(chain), (501, 500), (500, 501), (7, 7)]
    )
    assert to_sorted_tuples(connected_components(edges_df)) == [
        *((n, 0) for n in range(1, 300)),
        (501, 500),
    ]


def test_collaboration_groups_match_sql_for_overlapping_large_and_small_artist_lists(
    spark, tmp_path
):
    rng = Random(2)
    artist_lists = [
        rng.sample(range(150), size) for size in [40, 30, 17, 16, 3, 3, 2, 2, 2, 1] * 2
    ]
    links = [
        (f"t{t}", f"a{a}", 0)
        for t, artists in enumerate([*artist_lists, artist_lists[0]])
        for a in artists
    ]
    data_dir = write_tables(tmp_path, track_artist=links)
    assert_same_rows(
        discovery.artist_collaboration_groups(spark, data_dir),
        run_sql(data_dir, discovery.COLLABORATION_GROUPS_SQL),
    )


def test_track_with_many_artists_avoids_pairwise_expansion(spark):
    links_df = spark.range(50_000).selectExpr(
        "'choir' track_id", "string(id) artist_id"
    )
    groups_df = collaboration_groups(ARTIST.empty(spark), links_df)
    assert to_sorted_tuples(groups_df.drop("artist_id").distinct()) == [
        ("0", 50_000, 49_999)
    ]


def reference_page_rank(nodes: set, weights: Counter) -> dict:
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(20):
        dangling_share = sum(
            scores[node] for node in nodes if node not in out_weights
        ) / len(nodes)
        contributions = dict.fromkeys(nodes, dangling_share)
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


@pytest.mark.parametrize(
    "edges", [[], ["ab", "ba", "ca"], ["ab", "ab", "ac", "bc"]], ids=str
)
def test_page_rank_with_and_without_dangling_nodes(spark, edges):
    weights = Counter(map(tuple, edges))
    rows = [(*edge, weight) for edge, weight in weights.items()]
    ranks_df = page_rank(
        make_df(spark, "node string", "abc"),
        make_df(spark, "source string, target string, weight int", rows),
    )
    assert dict(to_sorted_tuples(ranks_df)) == pytest.approx(
        reference_page_rank(set("abc"), weights), rel=1e-12
    )


def test_additional_page_rank_iterations_do_not_shuffle_node_names(spark, tmp_path):
    ring_df = spark.range(2000).selectExpr(
        f"{make_long_name_sql('id')} source",
        f"{make_long_name_sql('(id + 1) % 2000')} target",
        "1 weight",
    )
    shuffled_bytes = {}
    for iterations in (1, 6):
        with traffic(spark, tmp_path / str(iterations)) as metrics:
            ranks = to_sorted_tuples(
                page_rank(ring_df.selectExpr("source as node"), ring_df, iterations)
            )
        assert [score for _, score in ranks] == pytest.approx([1 / 2000] * 2000)
        shuffled_bytes[iterations] = metrics["shuffled_bytes"]
    assert (shuffled_bytes[6] - shuffled_bytes[1]) / 5 < 2000 * NAME_BYTES / 4


def test_influence_matches_page_rank_of_artist_transitions(spark, data_dir):
    lead_artists = defaultdict(set)
    weights = Counter()
    lead_links = run_sql(data_dir, "FROM track_artist WHERE artist_position = 0")
    for track, artist, _ in to_sorted_tuples(lead_links):
        lead_artists[track].add(artist)
    plays = to_sorted_tuples(
        run_sql(data_dir, "SELECT listener_id, unix_timestamp, track_id FROM played")
    )
    for play, next_play in pairwise(plays):
        if play[0] == next_play[0] and next_play[1] - play[1] <= 1_800_000:
            weights.update(
                (a, b)
                for a, b in product(lead_artists[play[2]], lead_artists[next_play[2]])
                if a != b
            )
    scores = reference_page_rank(set().union(*lead_artists.values()), weights)

    assert to_sorted_tuples(discovery.artist_influence_rank(spark, data_dir)) == [
        (
            artist,
            pytest.approx(score),
            sum(w for (_, b), w in weights.items() if b == artist),
        )
        for artist, score in sorted(scores.items())
    ]


def test_label_propagation_converges_without_oscillating_on_bipartite_graph(spark):
    rows = [(source, target, 1) for source, target in product("abc", "xyz")]
    edges_df = make_df(spark, "source string, target string, weight int", rows)
    labels = dict(to_sorted_tuples(propagate_labels(edges_df)))
    for nodes, neighbours in [("abc", "xyz"), ("xyz", "abc")]:
        votes = Counter(labels[node] for node in neighbours)
        assert all(votes[labels[node]] == max(votes.values()) for node in nodes)
    with pytest.raises(RuntimeError, match="not settled"):
        propagate_labels(edges_df, max_rounds=1)


def test_label_propagation_does_not_collect_labels_every_iteration(spark, tmp_path):
    next_node_expr = "id div 3 * 3 + (id + 1) % 3"
    triangles_df = spark.range(900).selectExpr(
        f"{make_long_name_sql('id')} source",
        f"{make_long_name_sql(next_node_expr)} target",
        "1 weight",
    )
    with traffic(spark, tmp_path) as metrics:
        labels_df = propagate_labels(triangles_df)
    labels = dict(to_sorted_tuples(labels_df))
    assert all(
        labels[source] == labels[target]
        for source, target, _ in to_sorted_tuples(triangles_df)
    )
    assert len(set(labels.values())) == 300
    assert metrics["collected_bytes"] < 900 * NAME_BYTES


def test_detects_scene_communities_despite_hub_artist(spark, tmp_path):
    rng = Random(3)
    scenes = [[f"{scene}{n:02}" for n in range(15)] for scene in "abc"]
    scene_artists = [artist for scene in scenes for artist in scene]
    histories = [
        ["star", rng.choice(scene_artists), *rng.sample(scene, 9)]
        for scene in scenes * 25
    ]
    data_dir = write_tables(
        tmp_path,
        played=[
            make_play_row(listener, millis, artist)
            for listener, history in enumerate([*histories, ["hermit"]])
            for millis, artist in enumerate(history)
        ],
        track_artist=[
            (artist, artist, 0) for artist in [*scene_artists, "star", "hermit"]
        ],
    )
    communities = discovery.artist_scene_communities(spark, data_dir).toArrow()
    scene_by_artist = dict(to_sorted_tuples(communities, "artist_id", "scene_id"))
    for artist_a, artist_b in combinations(scene_artists, 2):
        assert (scene_by_artist[artist_a] == scene_by_artist[artist_b]) == (
            artist_a[0] == artist_b[0]
        )
    assert ("hermit", "hermit", 1, 1, None) in to_sorted_tuples(communities)
    assert dict(to_sorted_tuples(communities, "scene_id", "scene_size")) == Counter(
        scene_by_artist.values()
    )
