"""Test leak detection against a brute-force comparison of all windows with synthetic items."""

import math
import random
from collections import Counter

import pytest
import regex

from tallyard.llm import queries
from tallyard.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from tallyard.operators.small import create_local_table
from tests.comparing import assert_same_rows, get_physical_plan, collect_sorted_rows
from tests.llm import samples
from tests.llm.samples import (
    EDGE_CASE_TEXTS,
    documents,
    generate_random_text,
    with_conflicting_columns,
)

MATCH_COLUMNS = ("doc_id", "item_id", "similarity", "word_start")


def benchmark(spark, rows):
    return create_local_table(spark, rows, "item_id bigint, text string")


def shingles(text: str) -> list[str]:
    words = regex.findall(r"[\p{L}\p{M}\p{N}]+", text.upper())
    return [" ".join(words[i : i + 5]) for i in range(len(words) - 4)]


def brute_force_leaks(texts: dict[int, str], items: dict[int, str]) -> list[tuple]:
    item_bags = {item_id: Counter(shingles(text)) for item_id, text in items.items()}
    item_freq = Counter(shingle for bag in item_bags.values() for shingle in bag)
    weights = {
        shingle: math.ceil(1000 / (1 + math.log(n))) for shingle, n in item_freq.items()
    }

    def sum_weights(bag: Counter) -> int:
        return sum(count * weights.get(shingle, 1000) for shingle, count in bag.items())

    best_matches = {}
    for doc_id, text in texts.items():
        doc_shingles = shingles(text)
        starts = [i for i, shingle in enumerate(doc_shingles) if shingle in item_freq]
        shared = Counter(doc_shingles[i] for i in starts)
        for item_id, bag in item_bags.items():
            # The full text's overlap with an item is an upper bound on any window's overlap.
            for start in (
                starts
                if shared and 2 * sum_weights(shared & bag) > sum_weights(bag)
                else []
            ):
                window = Counter(doc_shingles[start : start + bag.total()])
                similarity = sum_weights(window & bag) / sum_weights(window | bag)
                if (
                    similarity >= 0.8
                    and similarity > best_matches.get((doc_id, item_id), [0])[0]
                ):
                    best_matches[doc_id, item_id] = (similarity, start)
    return [(*pair, *match) for pair, match in best_matches.items()]


@pytest.fixture(scope="module")
def edited_copies():
    """Build items with a shared prefix, and documents quoting them with a few word edits."""
    rng = random.Random(1)
    prefix = generate_random_text(12, seed=0)
    items = {
        n: f"{prefix} {generate_random_text(rng.choice([8, 30, 60, 120]), n)}"
        for n in range(1, 13)
    }
    texts = {}
    for doc_id in range(100):
        words = rng.choice(list(items.values())).split()
        edit_pos = rng.randrange(len(words))
        words[edit_pos : edit_pos + rng.randint(0, 2)] = ["changed"] * rng.randint(0, 2)
        quote = " ".join(words[rng.randint(0, 3) :])
        before = generate_random_text(doc_id % 7, 100 + doc_id)
        after = generate_random_text(doc_id % 3 * 9, 300 + doc_id)
        texts[doc_id] = f"{before} {quote} {after}"
    return texts, items


def test_sample_leaks_match_brute_force(spark, sample_dir):
    items = {
        row["item_id"]: row["text"]
        for row in samples.load_sample_rows(sample_dir, "benchmark")
    }
    expected = brute_force_leaks(samples.load_sample_texts(sample_dir), items)
    leaks_df = queries.benchmark_leaks(spark, sample_dir)
    assert_same_rows(collect_sorted_rows(leaks_df, *MATCH_COLUMNS), expected)
    assert expected and not regex.search(
        "Python|Arrow|Pandas|Cartesian|NestedLoop", get_physical_plan(leaks_df)
    )


def test_finds_edited_quotes_meeting_similarity_threshold(spark, edited_copies):
    texts, items = edited_copies
    expected = brute_force_leaks(texts, items)
    inputs = documents(spark, texts.values()), benchmark(spark, items.items())
    leaks = find_leaks(*inputs).collect()
    assert_same_rows(
        [tuple(leak[name] for name in MATCH_COLUMNS) for leak in leaks], expected
    )
    assert 40 < len(expected) < len(texts)

    # The index finds exactly the windows within the radius, regardless of the block count.
    small_radius_dfs = [
        find_leaks(*inputs, LeakSearchConfig(radius=4, blocks=blocks))
        for blocks in (2, 5)
    ]
    assert collect_sorted_rows(small_radius_dfs[0]) == collect_sorted_rows(
        small_radius_dfs[1]
    )
    assert (
        {leak for leak in leaks if leak.distance <= 4}
        <= set(collect_sorted_rows(small_radius_dfs[0]))
        != set(leaks)
    )


def test_finds_quotes_truncated_at_end_of_text(spark):
    items = {n: generate_random_text(24, seed=n) for n in range(150)}
    # Twenty words cover 16 of an item's 20 shingles, which is exactly the similarity threshold.
    texts = {n: " ".join(item.split()[:20]) for n, item in items.items()}
    leaks = find_leaks(
        documents(spark, texts.values()), benchmark(spark, items.items())
    ).collect()
    expected = brute_force_leaks(texts, items)
    assert_same_rows(
        [tuple(leak[name] for name in MATCH_COLUMNS) for leak in leaks], expected
    )
    assert len(expected) == len(items) and max(leak.distance for leak in leaks) > 14


def test_handles_edge_cases_in_documents_and_benchmark(spark, as_if_huge):
    item = generate_random_text(20, seed=1) + " Stra\u00dfe"
    repetitive_text = "la " * 30
    wordless_items = [(4, None), (5, "?")]
    items = [
        (1, item),
        (1, item),
        (2, item.upper()),
        (None, "to be"),
        (6, repetitive_text),
        *wordless_items,
    ]
    reformatted_item = item.upper().replace(" ", ",\n")
    contaminated = [
        reformatted_item,
        f"{generate_random_text(50_000, seed=2)} {item} {item}",
        "To be!",
        repetitive_text,
    ]
    texts = [
        *contaminated,
        contaminated[0],
        "clean",
        item,
        "la " * 20,
        "be to",
        *EDGE_CASE_TEXTS,
    ]
    docs_df = documents(spark, texts, [0, 1, 2, 3, 0, 0, None, *range(7, len(texts))])
    inputs = with_conflicting_columns(docs_df), benchmark(spark, items).selectExpr(
        "*", "1 AS words"
    )
    assert collect_sorted_rows(find_leaks(*inputs), *MATCH_COLUMNS) == [
        (0, 1, 1.0, 0),
        (0, 2, 1.0, 0),
        (1, 1, 1.0, 50_000),
        (1, 2, 1.0, 50_000),
        (2, None, 1.0, 0),
        (3, 6, 1.0, 0),
    ]
    clean_df = drop_contaminated(*inputs)
    assert clean_df.columns == inputs[0].columns
    assert collect_sorted_rows(clean_df, "doc_id") == [
        (doc_id,) for doc_id in range(7, len(texts))
    ]


def test_handles_empty_tables(spark):
    assert (
        find_leaks(documents(spark, []), benchmark(spark, [(1, "a b")])).collect() == []
    )
    assert (
        drop_contaminated(documents(spark, ["a b"]), benchmark(spark, [])).count() == 1
    )
