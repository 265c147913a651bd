import random
import re
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from intentloop.llm.components import find_connected_components
from intentloop.llm.jaccard import index, join
from intentloop.llm.jaccard.search import merge_skip
from intentloop.llm.queries import near_duplicate_groups
from intentloop.sources.formats import create_df
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    replace_random_words,
    generate_text,
)
from tests.support import assert_matches_reference_sql


def shingles(text, width):
    words = re.findall(rb"[^\x20\x09-\x0d]+", (text or "").encode().lower())
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def brute_force_jaccard(texts, width=5, percent=75):
    """Return the shingle sets, the similar pairs with their overlap, and the component labels."""
    shingle_sets = [shingles(text, width) for text in texts]
    edges = {
        (i, j): overlap
        for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2)
        if (overlap := len(left & right))
        and 100 * overlap >= percent * len(left | right)
    }
    return shingle_sets, edges, components(len(texts), edges)


def components(n_nodes, edges):
    labels = list(range(n_nodes))
    for src, dst in edges:
        low, high = sorted((labels[src], labels[dst]))
        labels = (
            [low if label == high else label for label in labels]
            if low < high
            else labels
        )
    return labels


@pytest.fixture(scope="module")
def crowded():
    """Duplicates, borderline near-duplicates, a sliding-window chain, templates and edge cases."""
    rng = random.Random(3)
    original = generate_text(rng, 150)
    template = generate_text(rng, 40)
    chain_words = generate_text(rng, 400).split()
    texts = (
        [original.upper()] * 30
        + EDGE_CASE_TEXTS * 2
        + ["one two", "ONE\ttwo", "two one", "É", "é"]
    )
    texts += [
        replace_random_words(rng, original, rng.choice([0.005, 0.02, 0.04]))
        for _ in range(150)
    ]
    texts += [" ".join(chain_words[start : start + 60]) for start in range(0, 340, 7)]
    texts += [
        f"{template} {generate_text(rng, rng.randrange(3, 16))}" for _ in range(80)
    ]
    texts += [" ".join(rng.choices("ab", k=rng.randrange(4, 60))) for _ in range(120)]
    texts += ["q w e r t y u", "q w e r t y u i", "q w e r t y u o p"]
    rng.shuffle(texts)
    return texts


@pytest.fixture
def in_small_pieces(monkeypatch, as_on_a_cluster):
    """Lower the size limits to force frequent shingles, repeated partitioning and many blocks."""
    overrides = {
        "SAMPLE_ONE_IN": 3,
        "FREQUENT_IN_SAMPLE": 25,
        "POSTINGS_PER_TASK": 6000,
        "FAN_OUT": 3,
    }
    for name, value in overrides.items():
        monkeypatch.setattr(index, name, value)
    monkeypatch.setattr(join, "BLOCK_ENTRIES", (1500, 1500))


def assert_groups(spark, texts, **options):
    shingle_sets, _, expected = brute_force_jaccard(texts, **options)
    rows = (
        join.find_similar_groups(documents(spark, texts), **options)
        .sort("doc_id")
        .collect()
    )
    assert rows == list(zip(range(len(texts)), map(len, shingle_sets), expected))


def test_groups_match_brute_force(spark, crowded):
    long_text = generate_text(random.Random(4), 200_000)
    assert_groups(
        spark,
        [*crowded, long_text, "changed " + long_text[:-100_000], long_text[:500_000]],
    )


def test_groups_match_brute_force_with_small_partitions(
    spark, crowded, in_small_pieces
):
    assert_groups(spark, crowded)


def test_large_near_duplicate_group_has_linear_cost(spark, monkeypatch):
    # Most copies match only the original, some match nothing, and one short text matches some.
    rng = random.Random(6)
    row_counts = []
    original_per_cell = join._per_cell
    words = [f"w{n}" for n in range(104)]
    texts = [" ".join(words), " ".join(words[:80])]
    for n in range(3000):
        edit_positions = rng.sample(range(5, 100, 5), 2 if n % 3 else 4)
        texts.append(
            " ".join(f"x{n}" if i in edit_positions else w for i, w in enumerate(words))
        )

    def per_cell_spy(cells_df, *args):
        row_counts.append(cells_df.count())
        return original_per_cell(cells_df, *args)

    monkeypatch.setattr(join, "_per_cell", per_cell_spy)
    monkeypatch.setattr(join, "BLOCK_ENTRIES", (10_000, 10_000))
    groups_df = join.find_similar_groups(documents(spark, texts))
    assert groups_df.filter("component_id = 0").count() == 2002
    assert sum(row_counts) < 6 * len(texts)


def test_custom_shingle_width_and_threshold(spark, crowded):
    assert_groups(spark, crowded, width=3, percent=90)


def test_pairs_and_link_counts_match_brute_force(spark, crowded, in_small_pieces):
    shingle_sets, edges, _ = brute_force_jaccard(crowded)
    pairs_df, members_df = join.find_similar_pairs(documents(spark, crowded))
    representatives = [
        shingle_sets.index(shingle_set) if shingle_set else doc_id
        for doc_id, shingle_set in enumerate(shingle_sets)
    ]
    assert [
        row.representative for row in members_df.sort("doc_id").collect()
    ] == representatives
    expected_pairs = [
        (i, j, n)
        for (i, j), n in edges.items()
        if (representatives[i], representatives[j]) == (i, j)
    ]
    assert sorted(pairs_df.cache().drop("jaccard").collect()) == expected_pairs
    degrees = Counter(node for edge in edges for node in edge)
    link_counts = join.count_links(pairs_df, members_df).sort("doc_id").collect()
    assert link_counts == [(doc_id, degrees[doc_id]) for doc_id in range(len(crowded))]


def test_sample_groups_match_reference_sql(spark, sample):
    assert_matches_reference_sql(
        near_duplicate_groups(spark, sample), sample, "near_duplicate_groups"
    )


def test_handles_null_duplicate_and_extreme_ids(spark):
    ids = [2**63 - 1, -(2**63), 5, 5, None, None, 6, 6, 7]
    docs_df = documents(
        spark, ["a b", "a b", "a b", "a b", "a b", "z", None, "z", "z"], ids
    )
    rows_by_id = collect_by_id(join.find_similar_groups(docs_df))
    component_ids = {doc_id: row["component_id"] for doc_id, row in rows_by_id.items()}
    assert component_ids == dict.fromkeys(ids[:3], ids[1]) | {6: 6, 7: 6}
    deduplicated_df = join.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert Counter(deduplicated_df.select("doc_id", "text").collect()) == Counter(
        [(ids[1], "a b"), (6, "z"), (None, "a b"), (None, "z")]
    )


def test_handles_empty_input(spark):
    assert join.find_similar_groups(documents(spark, [])).isEmpty()


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.sets(st.integers(0, 20)), st.integers(1, 4))),
    st.integers(1, 9),
)
def test_merge_skip_matches_brute_force_counts(posting_lists, min_count):
    totals = Counter(
        value for values, weight in posting_lists for value in [*values] * weight
    )
    actual = merge_skip(
        [sorted(values) for values, _ in posting_lists],
        [w for _, w in posting_lists],
        min_count,
    )
    assert list(actual) == sorted(
        entry for entry in totals.items() if entry[1] >= min_count
    )


def test_finds_connected_components_of_long_chains(spark):
    nodes = random.Random(5).sample(range(300), 300)
    edges = [pair for i, pair in enumerate(zip(nodes, nodes[1:])) if i % 120]
    rows = [{"node": max(edge), "root": min(edge)} for edge in edges]
    roots = dict(
        find_connected_components(
            create_df(spark, rows, "node long, root long")
        ).collect()
    )
    assert [roots.get(node, node) for node in range(300)] == components(300, edges)
