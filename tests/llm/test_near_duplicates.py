"""Test SimHash grouping against brute force, and the individual steps of the pigeonhole search."""

import itertools
import random
import re

import numpy as np
import pytest
import xxhash

from tallyard.llm import queries
from tallyard.llm.bits import bit_mask
from tallyard.llm.components import reduce_edges, with_connected_components
from tallyard.llm.hamming_join import find_spanning_edges
from tallyard.llm.near_duplicates import drop_near_duplicates, near_duplicate_groups
from tallyard.llm.pigeonhole import (
    find_min_cost_allocation,
    choose_partition_count,
    plan_search,
)
from tallyard.operators.small import create_local_table
from tests.comparing import collect_sorted_rows
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    load_sample_texts,
    with_conflicting_columns,
)


def reference_simhash(text: str | None) -> int:
    lowered = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    shingles = [words[i : i + 4] for i in range(max(len(words) - 3, bool(words)))]
    hashes = np.array(
        [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles], "u8"
    )
    return bit_mask(
        bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def brute_force_links(fingerprints: list[int], radius: int) -> list[tuple[int, int]]:
    values = np.array(fingerprints)
    within_radius = (
        np.bitwise_count((values[:, None] ^ values).view(np.uint64)) <= radius
    )
    return values[np.argwhere(np.triu(within_radius))].tolist()


def components(nodes, edges) -> set[frozenset]:
    component_by_node = {node: {node} for node in nodes}
    for a, b in edges:
        if component_by_node[a] is not component_by_node[b]:
            component_by_node[a] |= component_by_node[b]
            component_by_node.update(
                dict.fromkeys(component_by_node[b], component_by_node[a])
            )
    return set(map(frozenset, component_by_node.values()))


def expected_groups(texts: dict[int, str | None]) -> list[tuple[int, int, int]]:
    hashes = {doc_id: reference_simhash(text) for doc_id, text in texts.items()}
    fingerprints, rows = list(hashes.values()), []
    for group in components(fingerprints, brute_force_links(fingerprints, 4)):
        ids = [doc_id for doc_id, value in hashes.items() if value in group]
        rows += [(doc_id, hashes[doc_id], min(ids)) for doc_id in ids]
    return sorted(rows)


def make_fingerprint_table(spark, fingerprints):
    return create_local_table(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )


def test_sample_groups_match_brute_force(spark, sample_dir):
    expected = expected_groups(load_sample_texts(sample_dir))
    assert collect_sorted_rows(queries.simhash_groups(spark, sample_dir)) == [
        (doc_id, f"{value % 2**64:016x}", group) for doc_id, value, group in expected
    ]


@pytest.mark.parametrize(
    ("radius", "partitions"), [(4, None), (4, 2), (3, 6), (7, None)]
)
def test_spanning_edges_preserve_components_in_dense_clusters_and_at_radius(
    spark, radius, partitions
):
    rng = random.Random(radius)

    def flip_bits(value: int, distance: int, bit_width: int = 64) -> int:
        return value ^ bit_mask(rng.sample(range(bit_width), distance))

    isolated = [flip_bits(0, 32) for _ in range(400)]
    clustered = [flip_bits(-1, rng.randint(0, 7), bit_width=20) for _ in range(900)]
    neighbors = [
        flip_bits(value, radius + i % 2) for i, value in enumerate(isolated + clustered)
    ]
    fingerprints = list({*isolated, *clustered, *neighbors})
    edges = collect_sorted_rows(
        find_spanning_edges(
            make_fingerprint_table(spark, fingerprints), radius, partitions
        )
    )
    all_edges = brute_force_links(fingerprints, radius)
    assert components(fingerprints, edges) == components(fingerprints, all_edges)
    assert len(edges) < len(all_edges) / 2


def test_search_plan_groups_correlated_bits_and_avoids_skewed_buckets(spark):
    rng = random.Random(1)
    correlated_bits = range(0, 64, 3)
    other_bits = [bit for bit in range(64) if bit not in correlated_bits]
    fingerprints = [
        bit_mask([*rng.sample(other_bits, 21), *correlated_bits[: 22 * (n % 2)]])
        for n in range(40_000)
    ]
    plan = plan_search(
        make_fingerprint_table(spark, fingerprints), radius=4, partitions=3
    )
    assert sorted(plan.partitions[0].bits) == list(correlated_bits)
    thresholds = plan.thresholds(np.array(fingerprints[:50]))
    assert (thresholds[0] == -1).all() and ((thresholds + 1).sum(axis=0) == 5).all()


def test_uses_wider_partitions_for_billions_of_fingerprints():
    assert [
        choose_partition_count(size, 4) for size in (0, 10**6, 10**9, 10**10)
    ] == [3, 3, 3, 2]
    for radius, size in itertools.product(range(64), (0, 10**12)):
        assert (radius + 1) / 3 <= choose_partition_count(size, radius) <= radius + 1


def test_allocation_minimizes_cost():
    costs = np.random.default_rng(1).random((3, 50, 4))
    candidates = [c for c in itertools.product(range(4), repeat=3) if sum(c) == 5]
    for i, allocation in enumerate(find_min_cost_allocation(list(costs), 5).T):
        assert tuple(allocation) == min(
            candidates, key=lambda c: costs[range(3), i, c].sum()
        )


def test_labels_chain_and_star_components_over_multiple_rounds(
    spark, monkeypatch, as_if_huge
):
    monkeypatch.setattr("tallyard.llm.components.LINKS_PER_TASK", 25)
    star_edges = [(200, leaf) for leaf in range(201, 260)]
    edges = [*itertools.pairwise(range(150)), *star_edges, (300, 300)]
    random.Random(1).shuffle(edges)
    labelled_df = with_connected_components(
        spark.range(310), "id", create_local_table(spark, edges, "a long, b long")
    )
    groups = itertools.groupby(
        collect_sorted_rows(labelled_df, "component", "id"), key=lambda row: row[0]
    )
    actual = {frozenset(node for _, node in rows) for _, rows in groups}
    assert actual == components(range(310), edges)


def test_reduce_edges_emits_multiple_batches_when_over_task_limit(monkeypatch):
    monkeypatch.setattr("tallyard.llm.components.LINKS_PER_TASK", 10)
    edges = np.random.default_rng(1).integers(0, 200, (15, 2, 8))
    batches = list(reduce_edges(edges))
    reduced = [(row["a"], row["b"]) for batch in batches for row in batch.to_pylist()]
    assert len(batches) > 2
    assert components(range(200), reduced) == components(range(200), np.hstack(edges).T)


def test_groups_edge_case_texts_and_duplicate_rows(spark):
    long_text = generate_random_text(100_000, seed=1)
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                long_text,
                f"{long_text} more",
                "A  b",
                "a b",
                "a b c d e",
            ]
        )
    )
    docs_df = documents(spark, [*texts.values(), "no id", texts[4]], [*texts, None, 4])
    expected = expected_groups(texts)
    groups_df = near_duplicate_groups(with_conflicting_columns(docs_df))
    assert collect_sorted_rows(groups_df) == sorted([*expected, expected[4]])


def test_deduplication_keeps_one_row_per_group(spark, as_if_huge):
    texts = ["same", "SAME", "same", "other", "other", None, "", "no id"]
    docs_df = with_conflicting_columns(
        documents(spark, texts, [3, 2, 3, 5, 5, 6, 7, None])
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
        (2, "SAME"),
        (5, "other"),
        (6, None),
    ]


def test_handles_empty_corpus(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []
