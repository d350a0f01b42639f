"""Test fuzzy name matching and connected components against brute-force results."""

import random
from itertools import product

import pytest

from sunsift.operators.components import find_component_roots
from sunsift.operators.near_names import fuzzy_match_names
from sunsift.queries.audits import site_alias_suggestions
from sunsift.sources.literals import create_literal_df
from tests.support import collect_sorted_rows


def edit_distance(a, b):
    previous = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        current = [i]
        for j, y in enumerate(b, 1):
            current.append(
                min(previous[j] + 1, current[-1] + 1, previous[j - 1] + (x != y))
            )
        previous = current
    return previous[-1]


def misspell(name, rng):
    for _ in range(rng.randrange(4)):
        pos = rng.randrange(len(name) + 1)
        name = name[:pos] + rng.choice(["", "a", "😀"]) + name[pos + rng.randrange(2) :]
    return name


@pytest.mark.parametrize(
    "known",
    [
        [
            "".join(letters)
            for size in range(5)
            for letters in product("ab😀", repeat=size)
        ],
        [f"farm {n:03}" for n in range(250)],
        [
            f"{word} solar park, " + "canopy " * 6
            for word in ("Alder", "Elder", "Birch", "Älder")
        ],
    ],
    ids=["short", "crowded", "long"],
)
def test_finds_all_pairs_within_edit_distance_two(spark, known):
    rng = random.Random(0)
    names = {misspell(rng.choice(known), rng) for _ in range(80)}
    matches_df = fuzzy_match_names(
        *(
            create_literal_df(spark, [(text,) for text in side], "text string")
            for side in (names, known)
        )
    )
    pairs = (
        (name, candidate, edit_distance(name, candidate))
        for name, candidate in product(names, known)
    )
    assert set(collect_sorted_rows(matches_df)) == {
        pair for pair in pairs if pair[2] <= 2
    }


def test_finds_connected_components_of_path_star_and_cycle_graphs(spark):
    nodes = random.Random(0).sample(range(1500), 1500)
    path = nodes[:1000]
    star = nodes[1000:1450]
    cycle = nodes[1450:]
    edges = [
        *zip(path, path[1:]),
        *((max(star), node) for node in star),
        *zip(cycle, cycle[1:] + cycle[:1]),
    ] * 2
    expected = sorted(
        (node, min(component))
        for component in (path, star, cycle)
        for node in component
        if node != min(component)
    )
    assert (
        collect_sorted_rows(
            find_component_roots(create_literal_df(spark, edges, "a int, b int"))
        )
        == expected
    )
