"""Tests for graph operators and jobs against single-machine reference implementations."""

from collections import Counter
from itertools import pairwise, permutations, product
from random import Random

import numpy as np
import pytest

from aerotally.operators.communities import (
    optimize_modularity,
    modularity,
    modularity_communities,
)
from aerotally.operators.components import connected_components
from aerotally.operators.cooccurrence import build_baskets
from aerotally.operators.pagerank import pagerank
from aerotally.operators.shortest_paths import all_shortest_paths
from aerotally.plans.network.connections import cheapest_connections
from aerotally.plans.network.hubs import airport_hub_rank
from aerotally.plans.network.identities import traveller_identity_clusters
from aerotally.plans.network.markets import (
    build_cooccurrence_edges,
    destination_communities,
    get_device_destinations,
)
from aerotally.plans.staging.datasets import open_datasets
from aerotally.sinks.folder import materialize
from tests.support.comparing import run_query, collect_sorted_rows
from tests.support.tables import make_leg, make_order, search


def reference_pagerank(edges: list[tuple]) -> dict:
    nodes = sorted({node for edge in edges for node in edge[:2]})
    weights = np.zeros((len(nodes), len(nodes)))
    for src, dst, weight in edges:
        weights[nodes.index(src), nodes.index(dst)] = weight
    weights[weights.sum(axis=1) == 0] = 1
    transition_matrix = weights / weights.sum(axis=1, keepdims=True)
    teleport_vector = np.full(len(nodes), 0.15 / len(nodes))
    scores = np.linalg.solve(
        np.eye(len(nodes)) - 0.85 * transition_matrix.T, teleport_vector
    )
    return dict(zip(nodes, scores, strict=True))


def floyd_warshall(edges: list[tuple]) -> list[tuple]:
    nodes = {node for edge in edges for node in edge[:2]}
    shortest = {(src, dst): (cost, 1, 1) for src, dst, cost in edges}
    for via, src, dst in product(nodes, repeat=3):
        if src != dst and (src, via) in shortest and (via, dst) in shortest:
            candidate = tuple(
                map(sum, zip(shortest[src, via], shortest[via, dst], strict=True))
            )
            current = shortest.get((src, dst), candidate)
            shortest[src, dst] = (
                *min(current[:2], candidate[:2]),
                min(current[2], candidate[2]),
            )
    return sorted((*pair, *metrics) for pair, metrics in shortest.items())


def test_connected_components_of_long_shuffled_chain_star_and_clique(spark):
    nodes = Random(1).sample(range(-500, 500), 700)
    chain = nodes[:600]
    star = nodes[600:690]
    clique = nodes[690:]
    edges = [*pairwise(chain), *product(star[:1], star), *permutations(clique, 2)]

    components_df = connected_components(
        spark.createDataFrame(edges, "one long, other long")
    )
    assert collect_sorted_rows(components_df) == sorted(
        (node, min(component))
        for component in (chain, star, clique)
        for node in sorted(component)[1:]
    )


def test_devices_and_accounts_with_same_id_are_not_linked(spark, tables):
    device_accounts = [
        (1, 2),
        (2, 1),
        (3, 1),
        (3, 7),
        (4, 7),
        (5, None),
        (None, 2),
        (None, 7),
    ]
    source = tables(
        searches=[
            search(device, uid=uid, interroute="true")
            for device, uid in device_accounts
        ]
    )
    assert collect_sorted_rows(traveller_identity_clusters(spark, source)) == [
        (1, 1, 1, 1),
        (2, 2, 3, 2),
        (3, 2, 3, 2),
        (4, 2, 3, 2),
        (5, 5, 1, 0),
    ]


@pytest.mark.parametrize(
    "edges",
    [
        pytest.param(
            [("hub", str(spoke), spoke) for spoke in range(1, 30)], id="dead ends"
        ),
        pytest.param(
            [("a", "b", 1), ("b", "a", 1), ("c", "a", 9), ("d", "d", 1)], id="cycles"
        ),
    ],
)
def test_pagerank_matches_exact_solution(spark, edges):
    scores_df = pagerank(
        spark.createDataFrame(edges, "src string, dst string, weight long")
    )
    assert dict(collect_sorted_rows(scores_df)) == pytest.approx(
        reference_pagerank(edges), abs=1e-8
    )


@pytest.mark.parametrize("dataset", ["sample", "awkward"])
def test_hub_rank_matches_exact_solution(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    leg_routes = run_query(source, "FROM $international_legs SELECT dep_code, arr_code")
    leg_routes = [
        (src, dst) for src, dst in leg_routes if None not in (src, dst) and src != dst
    ]
    departures, arrivals = map(Counter, zip(*leg_routes, strict=True))
    expected_scores = reference_pagerank(
        [(*route, leg_count) for route, leg_count in Counter(leg_routes).items()]
    )

    assert collect_sorted_rows(airport_hub_rank(spark, source)) == [
        (
            airport,
            departures[airport],
            arrivals[airport],
            pytest.approx(score, abs=1e-8),
        )
        for airport, score in expected_scores.items()
    ]


def test_shortest_paths_with_tied_costs(spark):
    rng = Random(2)
    pairs = rng.sample(list(permutations(range(25), 2)), 60)
    edges = [(src, dst, rng.randint(1, 4)) for src, dst in pairs]
    paths_df = all_shortest_paths(
        spark.createDataFrame(edges, "src int, dst int, cost long")
    )
    assert collect_sorted_rows(paths_df) == floyd_warshall(edges)


@pytest.mark.parametrize("dataset", ["small_sample", "awkward"])
def test_cheapest_connections_match_floyd_warshall(spark, request, dataset):
    source = request.getfixturevalue(dataset)
    edges = run_query(
        source,
        """
        SELECT dep_code, arr_code, min(price)
        FROM $international_legs
        WHERE price > 0 AND dep_code <> arr_code
          AND dep_code IN (SELECT airportcode FROM airport_info)
          AND arr_code IN (SELECT airportcode FROM airport_info)
        GROUP BY ALL
        """,
    )
    assert collect_sorted_rows(cheapest_connections(spark, source)) == floyd_warshall(
        edges
    )


def test_detects_planted_communities_despite_noise_and_gateway_device(spark, tables):
    rng = Random(3)
    markets = [
        [f"{region}{region}{letter}" for letter in "ABCDEFGH"] for region in "PQRS"
    ]
    all_codes = [code for market in markets for code in market]
    searches = [search(0, arrcity=code) for code in [*all_codes, None, "pasted text"]]
    for device in range(1, 400):
        market = rng.choice(markets)
        destinations = [market[0], *rng.sample(market, 3), rng.choice(all_codes)]
        searches += [search(device, arrcity=code) for code in destinations]
    source = tables(
        searches=[*searches, search(None, arrcity="NUL")],
        orders=[make_order(1, user_id=999)],
        legs=[make_leg(1, arr_code="ZZZ")],
    )

    actual = collect_sorted_rows(destination_communities(spark, source).drop("devices"))
    expected = [(code, market[0], len(market)) for market in markets for code in market]
    assert actual == [*expected, ("ZZZ", "ZZZ", 1)]


def test_modularity_communities_converge(spark, sample):
    datasets = open_datasets(spark, sample)
    destinations_df = get_device_destinations(datasets.legs, datasets.searches)
    edges_df = materialize(
        build_cooccurrence_edges(
            materialize(build_baskets(destinations_df, "phoneid", "airport"))
        )
    )
    communities_df = modularity_communities(edges_df)
    assert modularity(communities_df, edges_df) > 0.12
    assert collect_sorted_rows(
        optimize_modularity(communities_df, edges_df)
    ) == collect_sorted_rows(communities_df)


def test_padded_and_lowercase_airport_codes_are_normalized(spark, tables):
    codes = ["BBB", " BBB ", "bbb", "Bay City", None]
    datasets = open_datasets(
        spark, tables(searches=[search(arrcity=code) for code in codes])
    )
    assert (
        collect_sorted_rows(get_device_destinations(datasets.legs, datasets.searches))
        == [(1, "BBB")] * 3
    )
