import random
import re
import tracemalloc

from hypothesis import given, settings
from hypothesis import strategies as st

from sensorcast.llm import decontamination
from sensorcast.llm.decontamination import (
    find_benchmark_matches,
    drop_contaminated,
    flag_contaminated,
    greedy_tiles,
)
from sensorcast.llm.queries import benchmark_leaks, read_table
from tests.llm.corpus import documents, random_words, random_text
from tests.support import make_df, collect_sorted_tuples

ITEMS_SCHEMA = "item_id bigint, text string"


def greedy_longest_matches(item: list, doc: list, min_match: int) -> list[tuple]:
    item, doc, tiles = list(item), list(doc), []

    def match_length(item_pos: int, doc_pos: int) -> int:
        pairs = [*zip(item[item_pos:], doc[doc_pos:]), (None, None)]
        return next(
            n
            for n, (item_word, doc_word) in enumerate(pairs)
            if item_word is None or item_word != doc_word
        )

    while True:
        matches = [
            (i, j, match_length(i, j))
            for i in range(len(item))
            for j in range(len(doc))
        ]
        i, j, max_length = max(matches, key=lambda match: match[2], default=(0, 0, 0))
        if max_length < min_match:
            return tiles
        item[i : i + max_length] = doc[j : j + max_length] = [None] * max_length
        tiles.append((i, j, max_length))


@settings(deadline=None, max_examples=500)
@given(
    st.lists(st.integers(0, 2), max_size=20),
    st.lists(st.integers(0, 2), max_size=30),
    st.integers(1, 4),
)
def test_rolling_hash_tiling_matches_brute_force(item, doc, min_match):
    assert greedy_tiles(item, doc, min_match) == greedy_longest_matches(
        item, doc, min_match
    )


def test_hash_collisions_do_not_affect_tiling(monkeypatch):
    monkeypatch.setattr(decontamination, "_MODULUS", 7)
    rng = random.Random(0)
    for _ in range(300):
        item = rng.choices(range(3), k=20)
        doc = rng.choices([0, 1, 2] * 4 + [None], k=30)
        assert greedy_tiles(item, doc, 2) == greedy_longest_matches(item, doc, 2)


def test_seed_matching_finds_all_pairs_across_blocks(spark):
    rng = random.Random(0)
    items, docs = (
        [rng.choices("abcd", k=rng.randint(0, max_len)) for _ in range(n)]
        for n, max_len in ((20, 16), (30, 40))
    )
    tilings = {
        (d, i): greedy_longest_matches(item, doc, 3)
        for d, doc in enumerate(docs)
        for i, item in enumerate(items)
    }
    coverage = {
        pair: sum(n for *_, n in tiles) / len(items[pair[1]])
        for pair, tiles in tilings.items()
        if tiles
    }
    expected = [
        (*pair, ratio, sorted(tilings[pair]))
        for pair, ratio in coverage.items()
        if ratio >= 0.6
    ]
    benchmark = make_df(spark, list(enumerate(map(" ".join, items))), ITEMS_SCHEMA)
    actual = find_benchmark_matches(
        documents(spark, map(" ".join, docs)), benchmark, 3, 0.6, block_bytes=250
    )
    assert len(expected) > 20 and sorted(actual.collect()) == expected


def test_flags_sample_documents_containing_benchmark_items(spark, sample_dir):
    def load_normalized_texts(table: str) -> dict:
        rows = read_table(spark, sample_dir, table).collect()
        return {
            row[0]: " ".join(re.findall(r"[^\W_]+", row.text.lower())) for row in rows
        }

    items = load_normalized_texts("benchmark").values()
    expected = [
        (doc_id,)
        for doc_id, text in sorted(load_normalized_texts("documents").items())
        if any(item in text for item in items)
    ]
    assert (
        expected
        and collect_sorted_tuples(
            benchmark_leaks(spark, sample_dir).filter("contaminated"), "doc_id"
        )
        == expected
    )


def test_handles_reordered_passages_edge_cases_and_ties(spark):
    rng = random.Random(1)
    words = random_words(rng, 19) + ["été"]
    reordered = f"“{' '.join(words[12:]).upper()}” {random_text(rng, 100_000)} {', '.join(words[:12])}."
    texts = [
        (1, reordered),
        (2, " ".join(words[:10])),
        (3, " ".join(words[:9] * 3)),
        (4, None),
        (5, ""),
        (6, "a b"),
    ]
    docs = documents(
        spark, [*texts, texts[1], (None, reordered)], clashing=["item_id", "coverage"]
    )
    item = " ".join(words)
    benchmark = make_df(
        spark,
        [(9, item), (8, item), (8, item), (None, None), (1, ""), (2, "a b")],
        ITEMS_SCHEMA,
    )
    clean = [(doc_id, False, 0, None, 0.0) for doc_id in (3, 4, 5, 6)]
    assert collect_sorted_tuples(flag_contaminated(docs, benchmark)) == [
        (1, True, 2, 8, 1.0),
        (2, True, 2, 8, 0.5),
        *clean,
    ]
    assert collect_sorted_tuples(drop_contaminated(docs, benchmark)) == [
        (*row, "item_id", "coverage") for row in texts[2:]
    ]
    assert flag_contaminated(documents(spark, []), benchmark).collect() == []
    assert drop_contaminated(docs, make_df(spark, [], ITEMS_SCHEMA)).count() == 6


def test_tiling_repetitive_text_uses_linear_memory():
    item, doc = [0] * 600, ([0] * 10 + [1]) * 600
    tracemalloc.start()
    try:
        tiles = greedy_tiles(item, doc, 4)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    assert tiles == [(10 * n, 11 * n, 10) for n in range(60)]
    assert peak_bytes < 200 * (len(item) + len(doc))
