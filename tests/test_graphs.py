"""Test graph algorithms against reference solutions."""

import itertools
import random
from collections import Counter

import numpy as np
import pytest

from spinledger.analytics import networks
from spinledger.operators import graphs
from spinledger.plans import catalog
from tests.support import make_input_df, make_play, collect_sorted, make_df, sql_rows


def test_connected_components_of_long_shuffled_chains_and_star_graph(spark):
    rng = random.Random(0)
    nodes = rng.sample(range(10_000), 400)
    chain_nodes = nodes[:150]
    cyclic_nodes = nodes[150:300]
    star_nodes = nodes[300:]
    edges = [
        *itertools.pairwise(chain_nodes),
        *itertools.pairwise(cyclic_nodes),
        *[tuple(rng.choices(cyclic_nodes, k=2)) for _ in range(50)],
        *[(max(star_nodes), node) for node in star_nodes],
    ]
    actual = graphs.connected_components(make_df(spark, "source target", edges))
    expected = [
        (n, min(component))
        for component in (chain_nodes, cyclic_nodes, star_nodes)
        for n in component
        if n != min(component)
    ]
    assert collect_sorted(actual) == sorted(expected)


def test_forest_roots_resolve_deep_chains_per_key(spark):
    nodes = [("deep", i, i - 1 if i else None) for i in range(70)] + [("lone", 5, None)]
    actual = graphs.find_forest_roots(
        make_df(spark, "key node up", nodes), ["key"], "node", "up"
    )
    expected = [("deep", i, 0, i) for i in range(70)] + [("lone", 5, 5, 0)]
    assert collect_sorted(actual.drop("up")) == expected


def solve_pagerank(nodes, weights):
    node_index = {node: i for i, node in enumerate(nodes)}
    transitions = np.zeros((len(nodes), len(nodes)))
    for (source, target), weight in weights.items():
        transitions[node_index[source], node_index[target]] = weight
    transitions[transitions.sum(axis=1) == 0] = 1
    transitions /= transitions.sum(axis=1, keepdims=True)
    teleport = np.full(len(nodes), 0.15 / len(nodes))
    return dict(
        zip(nodes, np.linalg.solve(np.eye(len(nodes)) - 0.85 * transitions.T, teleport))
    )


def test_pagerank_handles_rank_sink_and_dangling_and_isolated_nodes(spark):
    weights = {
        (0, 1): 1,
        (1, 0): 1,
        (4, 2): 3,
        **{(leaf, 0): 1 for leaf in range(4, 40)},
    }
    nodes = make_df(spark, "node", [(node,) for node in range(40)])
    edges = make_df(
        spark, "source target weight", [(*e, w) for e, w in weights.items()]
    )
    scores = dict(collect_sorted(graphs.pagerank(nodes, edges)))
    assert scores == pytest.approx(solve_pagerank(range(40), weights), rel=1e-3)


@pytest.mark.parametrize("folder", ["sample_dir", "awkward_dir"])
def test_flow_rank_matches_exact_pagerank_within_tolerance(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    plays = sql_rows(
        """SELECT DISTINCT listener_id, ts, master_metadata_album_artist_name AS artist
           FROM extended_plays WHERE ts IS NOT NULL AND artist IS NOT NULL ORDER BY ALL""",
        data_dir,
    )
    transitions = [
        (prev[2], curr[2])
        for prev, curr in itertools.pairwise(plays)
        if prev[0] == curr[0]
        and prev[2] != curr[2]
        and (curr[1] - prev[1]).total_seconds() <= 1800
    ]
    expected = solve_pagerank(sorted({play[2] for play in plays}), Counter(transitions))
    actual = collect_sorted(catalog.artist_flow_rank(spark, data_dir))
    assert {artist: score for artist, _, score in actual} == pytest.approx(
        expected, rel=1e-3
    )
    assert Counter({artist: n for artist, n, _ in actual}) == Counter(
        target for _, target in transitions
    )
    assert sum(score for *_, score in actual) == pytest.approx(1)


def test_scenes_stay_separate_when_one_artist_co_charts_with_all(spark):
    rng = random.Random(0)
    plays = [
        make_play(artist="loner", listener=-1),
        make_play(artist=None),
        make_play(ts=None, artist="undated"),
    ]
    for listener in range(90):
        scene_artists = [
            f"{'abc'[listener % 3]}{number}" for number in rng.sample(range(8), 5)
        ]
        plays += [
            make_play(artist=artist, listener=listener)
            for artist in [*scene_artists, "star"]
        ]
    scenes = collect_sorted(networks.detect_artist_scenes(make_input_df(spark, plays)))
    assert len(scenes) == 26
    assert ("loner", "loner", 1, 1) in scenes
    assignments = {
        (artist[0], scene) for artist, scene, *_ in scenes if artist[0] in "abc"
    }
    assert len(assignments) == len({scene for _, scene in assignments}) == 3


def test_isolated_co_charting_pairs_each_form_a_scene(spark):
    plays = [
        make_play(artist=f"{pair_id}{suffix}", listener=pair_id)
        for pair_id in range(60)
        for suffix in "ab"
    ]
    assert set(
        collect_sorted(
            networks.detect_artist_scenes(make_input_df(spark, plays)), "scene_size"
        )
    ) == {(2,)}
