"""Test chain resolution and connected components against plain Python implementations."""

import random
from collections import Counter
from itertools import permutations
from unittest.mock import Mock

import pytest

from postalmanac.operators import chains
from postalmanac.operators.chains import resolve_chains, find_nodes_reaching
from postalmanac.operators.components import connected_components
from postalmanac.operators.relational import create_report_df
from postalmanac.plans.localities.jobs import locality_subtree_totals
from postalmanac.statements import load_statement
from tests.support import query_duckdb, collect_row_counts, collect_rows, write_tables

EDGE_SCHEMA = "node bigint, successor bigint"


@pytest.mark.parametrize("length", [3, 4, 15, 16, 17, 3000])
def test_chain_of_any_length_resolves_to_terminal_node(spark, length):
    edges = [(n, n + 1) for n in range(length)] + [(length, None), (-1, -1)]
    resolved = resolve_chains(create_report_df(spark, edges, EDGE_SCHEMA))
    assert sorted(collect_rows(resolved.ends())) == [
        (n, length, length - n) for n in range(length)
    ]
    assert (resolved.n_endless, resolved.longest) == (1, length)


def test_cycle_nodes_exclude_paths_leading_into_cycles(spark):
    cycle_edges = [(n, (n + 1) % 64) for n in range(64)]
    tail_edges = [(n, n - 1) for n in range(64, 300)]
    resolved = resolve_chains(
        create_report_df(
            spark, [*cycle_edges, *tail_edges, (-1, -1), (-2, -1)], EDGE_SCHEMA
        )
    )
    assert sorted(collect_rows(resolved.cycle_nodes())) == [(n,) for n in range(-1, 64)]


def test_reachability_with_multiple_successors(spark):
    rng = random.Random(3)
    edges = [(n, n - 1) for n in range(1, 200)] + [
        (n, rng.randrange(200, 260)) for n in (50, 120)
    ]
    edges += [(rng.randrange(200, 260), rng.randrange(195, 265)) for _ in range(80)]
    expected = {0}
    while (
        frontier := {node for node, successor in edges if successor in expected}
        - expected
    ):
        expected |= frontier
    result_df = find_nodes_reaching(
        create_report_df(spark, edges, EDGE_SCHEMA), spark.range(1).toDF("node")
    )
    assert collect_row_counts(result_df) == Counter((node,) for node in expected)


@pytest.mark.parametrize(
    "second_parent, trap",
    [
        (lambda n: -n, []),
        (lambda n: -1 - n % 3, [(-1, -2), (-2, -3), (-3, -1)]),
        (lambda n: -1 - n % 3, list(permutations([-1, -2, -3], 2))),
    ],
    ids=["absent", "ring", "clique"],
)
def test_long_chain_with_dead_end_second_parents_converges_in_few_iterations(
    spark, monkeypatch, second_parent, trap
):
    pick_links_spy = Mock(wraps=chains._pick_links)
    monkeypatch.setattr(chains, "_pick_links", pick_links_spy)
    edges = [
        (n, parent) for n in range(1, 1000) for parent in (n - 1, second_parent(n))
    ] + trap
    result_df = find_nodes_reaching(
        create_report_df(spark, edges, EDGE_SCHEMA), spark.range(1).toDF("node")
    )
    assert collect_row_counts(result_df) == Counter((node,) for node in range(1000))
    assert pick_links_spy.call_count <= 3


def test_connected_components_with_long_path_star_and_random_edges(spark):
    rng = random.Random(5)
    path = rng.sample(range(1000), 1000)
    edges = list(zip(path, path[1:])) + [(1500, n) for n in range(1000, 2000)]
    edges += [(rng.randrange(-300, 0), rng.randrange(-300, 0)) for _ in range(200)] * 2
    component_by_node = {node: {node} for edge in edges for node in edge}
    for a, b in edges:
        merged = component_by_node[a] | component_by_node[b]
        component_by_node.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(component))
        for node, component in component_by_node.items()
        if node != min(component)
    )
    assert (
        collect_row_counts(
            connected_components(create_report_df(spark, edges, "a bigint, b bigint"))
        )
        == expected
    )


def test_subtree_totals_of_deep_trees_with_many_shared_codes(spark, tmp_path):
    rng = random.Random(8)
    parents = {n: max(0, n - rng.choice([1, 1, 2, 5])) for n in range(300)} | {
        0: None,
        250: None,
    }
    localities = [{"loc_nu": n, "loc_nu_sub": parent} for n, parent in parents.items()]
    mailboxes = [
        {
            "cpc_nu": n,
            "loc_nu": rng.randrange(300),
            "cep": str(rng.randrange(250) * (n % 4 > 0)),
        }
        for n in range(700)
    ]
    data_dir = write_tables(
        tmp_path, {"log_localidade": localities, "log_cpc": mailboxes}
    )
    expected = query_duckdb(data_dir, load_statement("locality_subtree_totals"))
    assert collect_row_counts(
        locality_subtree_totals(spark, data_dir)
    ) == collect_row_counts(expected)
