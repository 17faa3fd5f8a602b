"""Tests comparing address clusters, connected components and product pairs with brute force."""

from collections import Counter
from itertools import combinations
from random import Random

import pytest

from tests.compare import assert_same_rows
from tests.rows import index_by_key, make_fact, create_df, make_store
from tillhouse.models.duplicate_stores import cluster_duplicate_stores, find_match_edges
from tillhouse.operators.components import connected_components
from tillhouse.reports.baskets import compute_pair_lift
from tillhouse.tables import FACTS, STORES


def edit_distance(source: str, target: str) -> int:
    prev_costs = list(range(len(target) + 1))
    for row, source_char in enumerate(source, 1):
        costs = [row]
        for column, target_char in enumerate(target):
            substitution_cost = prev_costs[column] + (source_char != target_char)
            costs.append(
                min(substitution_cost, prev_costs[column + 1] + 1, costs[-1] + 1)
            )
        prev_costs = costs
    return prev_costs[-1]


def reference_components(nodes, edges) -> dict[int, int]:
    labels = {node: node for node in nodes}
    for edge in edges:
        low, high = sorted(labels[node] for node in edge)
        labels = {
            node: low if label == high else label for node, label in labels.items()
        }
    return labels


def generate_misspelled_addresses(rng: Random) -> list[str]:
    """Generate addresses from a small alphabet so duplicates and near-duplicates are common."""
    alphabet = "abAéÉ \N{DEPARTMENT STORE}1"
    addresses = {"11111", "111111", "11111\n", "1111", ""}
    for i in range(110):
        original = rng.choices(alphabet, k=rng.randint(0, 14))
        postal_code = rng.choice(["11111", f"{i:05}", f"{i:05}"])
        for num_edits in (0, rng.randint(1, 3), 3):
            chars = list(original)
            for _ in range(num_edits):
                position = rng.randint(0, len(chars))
                chars[position : position + rng.randint(0, 1)] = rng.choice(
                    ["", *alphabet]
                )
            addresses.add("".join(chars) + postal_code)
    return rng.sample(sorted(addresses), len(addresses))


@pytest.mark.parametrize("seed", [1, 2])
def test_address_clusters_match_brute_force(spark, seed):
    addresses = generate_misspelled_addresses(Random(seed))
    normalized = [address.replace("A", "a") for address in addresses]
    matches = (
        (a, b)
        for (a, first), (b, second) in combinations(enumerate(normalized), 2)
        if len(first) >= 5 and first[-5:].isdigit() and first[-5:] == second[-5:]
        if edit_distance(first, second) <= 2
    )
    cluster_ids = reference_components(range(len(addresses)), matches)
    sizes = Counter(cluster_ids.values())
    stores_df = create_df(
        spark, STORES, [make_store(*store_args) for store_args in enumerate(addresses)]
    )
    expected = [(key, cluster, sizes[cluster]) for key, cluster in cluster_ids.items()]
    assert_same_rows(cluster_duplicate_stores(stores_df).collect(), expected)


def test_edge_count_is_not_quadratic_when_all_addresses_match(spark):
    stores = [
        make_store(key, f"{chr(0x4E00 + key)} Main St 62701") for key in range(2000)
    ]
    assert find_match_edges(create_df(spark, STORES, stores)).count() < 20 * len(stores)


def test_connected_components_of_long_chain_and_large_star(spark):
    chain = Random(3).sample(range(300), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((999, leaf) for leaf in range(500, 700)),
        (1, 1),
        (-2, -1),
    ]
    components_df = connected_components(spark.createDataFrame(edges, "a long, b long"))
    nodes = {node for edge in edges for node in edge}
    assert index_by_key(components_df, "node", "component") == reference_components(
        nodes, edges
    )


def test_pair_lift_handles_large_baskets_duplicates_and_returns(spark):
    rng = Random(6)
    sizes = [290, 280, 270, 140, 40, *rng.choices([1, 2, 3, 5], k=150)]
    baskets = [rng.sample(range(300 if size > 5 else 12), size) for size in sizes]
    baskets += baskets[3:9]
    facts = [
        make_fact(customer_id=customer, product_key=key)
        for customer, basket in enumerate(baskets)
        for key in [*basket, basket[0]]
    ]
    facts += [
        make_fact(customer_id=customer, product_key=999, quantity=-1)
        for customer in range(200)
    ]
    support = Counter(key for basket in baskets for key in basket)
    pair_support = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    expected = [
        (
            a,
            b,
            count,
            support[a],
            support[b],
            count / support[a],
            count * len(baskets) / (support[a] * support[b]),
        )
        for (a, b), count in pair_support.items()
        if count >= 3
    ]
    assert_same_rows(
        compute_pair_lift(create_df(spark, FACTS, facts)).collect(), expected
    )
