"""Test name resolution, and check similarity joins and graph traversals against brute-force results."""

import random

import pytest
from costmill.operators import dictionary, graph, similarity
from tests.rows import masters, log_record, table, term, collect_tuples


def distance(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right, 1):
            row.append(min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (a != b)))
    return row[-1]


def add_typos(text: str, rng: random.Random, num_edits: int) -> str:
    for _ in range(num_edits):
        pos = rng.randint(0, len(text))
        text = (
            text[:pos]
            + rng.choice(["", "a", "b", "𠮷"])
            + text[pos + rng.randint(0, 1) :]
        )
    return text


@pytest.mark.parametrize("crowd", [2, similarity.CROWD])
def test_find_close_names_matches_brute_force_across_lengths(spark, monkeypatch, crowd):
    monkeypatch.setattr(similarity, "CROWD", crowd)
    rng = random.Random(4)
    base_names = [
        "".join(rng.choices("ab𠮷", k=length))
        for length in (0, 1, 2, 3, 5, 9, 31, 32, 33, 34, 35, 70)
    ]
    names = {
        add_typos(base_name, rng, rng.randint(0, 2))
        for base_name in base_names
        for _ in range(12)
    }
    texts = {
        add_typos(base_name, rng, rng.randint(0, 3))
        for base_name in base_names
        for _ in range(6)
    } - {""}
    # Numbered names of different lengths share blocking keys, which creates hot keys in the join.
    names |= {f"part{n}" for n in (*range(1, 40), *range(100, 400), *range(1000, 1300))}
    texts |= {
        add_typos(f"part{rng.randint(1, 130)}", rng, rng.randint(1, 2))
        for _ in range(60)
    }
    matches = similarity.find_close_names(
        table(spark, "dim string, normalized string", [("d", text) for text in texts]),
        table(
            spark,
            "dim string, name string, normalized string",
            [("d", name, name) for name in names],
        ),
    )
    expected = []
    for text in texts:
        nearest = sorted(
            (distance(text, name), name)
            for name in names
            if abs(len(name) - len(text)) <= 2
        )[:3]
        expected += [
            ("d", text, rank, name, edits)
            for rank, (edits, name) in enumerate(nearest, 1)
            if edits <= 2
        ]
    assert collect_tuples(matches) == sorted(expected)


def test_long_names_with_common_prefix_avoid_cartesian_product(spark):
    rng = random.Random(9)
    names = ["x" * 14 + "".join(rng.choices("cdefghij", k=26)) for _ in range(150)]
    names += [f"{'y' * 36}{n:04}" for n in range(150)]
    texts = [add_typos(name, rng, 1) for name in names]
    pairs = similarity._close_candidate_pairs(
        table(
            spark, "dim string, normalized string", [("d", text) for text in set(texts)]
        ),
        table(
            spark,
            "dim string, candidate string, form string",
            [("d", name, name) for name in names],
        ),
        count=3,
    )
    distinct_pairs = set(
        collect_tuples(pairs.select("normalized", "candidate").distinct())
    )
    assert distinct_pairs >= set(zip(texts[:150], names)) and len(
        distinct_pairs
    ) < 20 * len(texts)


def test_find_nearest_names_returns_match_without_common_characters(spark):
    texts = table(
        spark, "dim string, normalized string", [("d", "wxyz"), ("no names", "wxyz")]
    )
    names = table(
        spark,
        "dim string, name string, normalized string",
        [("d", "ABCDEFG", "abcdefg"), ("d", "ABC", "abc")],
    )
    assert collect_tuples(similarity.find_nearest_names(texts, names)) == [
        ("d", "wxyz", "ABC", 4)
    ]


def test_connected_components_of_long_path_star_and_isolated_node(spark):
    edges = [(n, n + 1) for n in range(60)] + [(100, n) for n in range(101, 130)]
    nodes = table(
        spark, "node int", [(n,) for n in (*range(61), *range(100, 130), 200)]
    )
    nodes_by_component = {}
    for node, component in collect_tuples(
        graph.connected_components(nodes, table(spark, "node int, other int", edges)),
        "node",
        "component",
    ):
        nodes_by_component.setdefault(component, []).append(node)
    assert sorted(nodes_by_component.values()) == [
        list(range(61)),
        list(range(100, 130)),
        [200],
    ]


def test_resolve_chains_handles_payloads_dangling_links_and_cycles(spark):
    length = 300
    links = [(n, n - 1, None) for n in range(2, length + 1)] + [(1, None, "end")]
    links += [
        (-1, -2, None),
        (-2, -1, None),
        (-3, -1, None),
        (-4, -5, None),
        (-5, -99, None),
    ]
    chains = {
        row.node: row
        for row in graph.resolve_chains(
            table(spark, "node int, next int, payload string", links)
        ).collect()
    }
    assert all(
        (chains[n].next, chains[n].payload, chains[n].hops) == (None, "end", n)
        for n in range(1, length + 1)
    )
    assert [chains[n].next is not None for n in range(-5, 0)] == [
        False,
        False,
        True,
        True,
        True,
    ]
    assert all(chains[n].payload is None for n in range(-5, 0))


def test_synonyms_are_proposed_from_metric_corrections(spark):
    cost, budget = "total_cost", "budget_cost"
    searches = [
        ("ＡＤＤ", cost, budget),
        ("add", budget, budget),
        ("add", cost, cost),
        ("add", cost, "sales"),
    ]
    searches += [
        ("half", cost, budget),
        ("half", cost, cost),
        ("old", cost, budget),
        ("old", budget, cost),
    ]
    searches += [(" ", cost, budget)]
    log = [
        log_record(-1, "execute", {"metric": cost}, request=0, at="2026-01-01 00:00")
    ]
    for n, (metric_term, interpreted, executed) in enumerate(searches):
        log.append(
            log_record(
                2 * n,
                "interpret",
                {"metric": interpreted, "metric_term": metric_term},
                request=n,
            )
        )
        log.append(log_record(2 * n + 1, "execute", {"metric": executed}, request=n))
    terms = table(
        spark,
        "search_terms",
        [term("metric", cost, "OLD"), term("product", "x", "add")],
    )
    assert collect_tuples(
        dictionary.metric_synonyms(table(spark, "search_log", log + log), terms)
    ) == [
        ("add", budget, 1, 2, 3, [], "add"),
        ("half", budget, 1, 1, 2, [], "unsure"),
        ("old", budget, 1, 1, 2, [cost], "review"),
        ("old", cost, 1, 1, 2, [cost], "known"),
    ]


def test_renames_are_detected_and_counted_without_broadcast_joins(spark):
    before, after = (
        masters(spark, factories=[("F1", name), ("F2", "Kept")]).entries()
        for name in ("Old", "New")
    )
    terms = table(spark, "search_terms", [term("factory", "Old", "o")])
    changes_with_counts = dictionary.with_entry_counts(
        dictionary.name_changes(before, after), terms, terms
    )
    actual = sorted(row[1:] for row in changes_with_counts.collect())
    assert actual == [("New", "added", None, 0, 0), ("Old", "retired", "New", 1, 1)]
    assert (
        "Broadcast"
        not in changes_with_counts._jdf.queryExecution().executedPlan().toString()
    )
