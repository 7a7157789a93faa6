import random

import pytest

from sensorcast import runtime
from sensorcast.llm.minhash import (
    LshForestConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from sensorcast.llm.queries import document_duplicates, read_table
from tests.llm.corpus import (
    documents,
    random_words,
    split_words,
    random_text,
    brute_force_components,
)
from tests.support import collect_sorted_tuples


def brute_force_clusters(
    texts: dict, width: int, threshold_percent: int
) -> list[tuple]:
    words_by_id = {doc_id: split_words(text) for doc_id, text in texts.items()}
    shingles = {
        doc_id: {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
        for doc_id, words in words_by_id.items()
    }
    roots = brute_force_components(
        shingles,
        lambda a, b: shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b]),
    )
    return sorted(
        (doc_id, len(shingles[doc_id]), root, doc_id == root)
        for doc_id, root in roots.items()
    )


def variant(rng: random.Random, words: list[str], n_changes: int) -> list[str]:
    replacements = dict(
        zip(rng.sample(range(len(words)), n_changes), random_words(rng, n_changes))
    )
    return [replacements.get(i, word) for i, word in enumerate(words)]


def build_near_duplicate_corpus() -> list[str]:
    """Build a corpus covering several near-duplicate patterns.

    Includes an original and its variants, variants near the similarity threshold without their original,
    a chain of successive edits, exact duplicates, and documents that share a passage.
    """
    rng = random.Random(0)
    original, borderline_base, chain_words, shared_passage = (
        random_words(rng, 100) for _ in range(4)
    )
    texts = [original, *(variant(rng, original, 2) for _ in range(60))]
    texts += [
        variant(rng, borderline_base[:12], 5) + variant(rng, borderline_base[12:], 1)
        for _ in range(120)
    ]
    texts += [chain_words := variant(rng, chain_words, 2) for _ in range(20)]
    texts += [chain_words] * 30 + [
        shared_passage + random_words(rng, rng.randint(5, 60)) for _ in range(80)
    ]
    rng.shuffle(texts)
    return [" ".join(words) for words in texts]


@pytest.mark.parametrize(
    "forest, broadcast_bytes",
    [
        (LshForestConfig(), 1 << 20),
        (LshForestConfig(neighbours=1, region_size=2, block_documents=32), 0),
    ],
)
def test_dense_clusters_match_brute_force(spark, monkeypatch, forest, broadcast_bytes):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    texts = build_near_duplicate_corpus()
    result_df = find_near_duplicates(
        documents(spark, texts), width=3, threshold=0.85, forest=forest
    )
    assert collect_sorted_tuples(result_df) == brute_force_clusters(
        dict(enumerate(texts)), 3, 85
    )


def test_finds_all_isolated_pairs_at_similarity_threshold(spark):
    rng = random.Random(2)
    texts = [
        " ".join(words[:n])
        for words in (random_words(rng, 102) for _ in range(500))
        for n in (102, 87, 73)
    ]
    expected = [(doc_id, doc_id - (doc_id % 3 == 1)) for doc_id in range(len(texts))]
    assert (
        collect_sorted_tuples(
            find_near_duplicates(documents(spark, texts), 3, 0.85),
            "doc_id",
            "component_id",
        )
        == expected
    )


def test_sample_duplicates_match_brute_force(spark, small_sample_dir):
    texts = dict(
        collect_sorted_tuples(
            read_table(spark, small_sample_dir, "documents"), "doc_id", "text"
        )
    )
    assert collect_sorted_tuples(
        document_duplicates(spark, small_sample_dir)
    ) == brute_force_clusters(texts, 3, 85)


def test_handles_edge_case_rows_and_ties(spark):
    long_text = random_text(random.Random(1), 150_000)
    texts = dict(
        enumerate(
            [
                None,
                "",
                " \n",
                "One two",
                "one\tTWO",
                "two one",
                "É",
                "é",
                long_text,
                f"{long_text} end",
            ]
        )
    )
    texts |= {
        20: "a b c d e f g h",
        21: "a b c d e f g h i",
        22: "a b c d e f g",
        -5: "x " * 9,
        30: "x " * 5,
    }
    docs_df = documents(
        spark,
        [*texts.items(), (None, "one two"), (3, "One two")],
        clashing=["kept", "root", "id"],
    )
    expected = brute_force_clusters(texts, 5, 80)
    assert (21, 5, 20, False) in expected and (22, 3, 22, True) in expected
    assert collect_sorted_tuples(find_near_duplicates(docs_df)) == expected
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_sorted_tuples(deduped_df, "doc_id", "kept") == [
        (row[0], "kept") for row in expected if row[3]
    ]


def test_handles_empty_input(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
