import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest

from sensorcast.llm import language_model
from sensorcast.llm.bloom_counts import build_filter, probe_filter
from sensorcast.llm.language_model import (
    _HEAPS_EXPONENT,
    _HEAPS_FACTOR,
    score_documents,
    train_model,
)
from sensorcast.llm.queries import document_scores, read_table
from tests.llm.corpus import collect_by_id, documents, random_words, split_words
from tests.support import (
    assert_rows,
    assert_same_rows,
    collect_dicts,
    collect_sorted_tuples,
)


def generate_markov_texts(seed: int, n_texts: int) -> list[str]:
    """Generate texts from a Markov chain in which each word has three possible successors."""
    words = random_words(random.Random(0), 40)
    rng = random.Random(seed)
    walks = (np.cumsum(rng.choices((1, 5, 11), k=60)) % 40 for _ in range(n_texts))
    return [" ".join(words[i] for i in walk) for walk in walks]


def test_bloom_filter_estimates_counts_within_factor_of_two_with_low_error_rate():
    fingerprints = np.random.default_rng(0).permutation(200_000).astype(np.uint32)
    counts = np.minimum(np.random.default_rng(1).zipf(1.5, 100_000), 10**12)
    bloom_filter = build_filter(fingerprints[:100_000], counts)
    ratios = probe_filter(bloom_filter, fingerprints[:100_000]) / counts
    assert ratios.min() >= 0.75 and np.mean(ratios > 1.5) < 0.02
    assert np.mean(probe_filter(bloom_filter, fingerprints[100_000:]) > 0) < 0.02


def test_deduplicate_keys_distinguishes_low_order_bits():
    keys = np.array([[2**63 + 1, 2**63 + 2, 2**63 + 1], [0, 2**40, 2**40]], np.uint64)
    deduped_keys, inverse_indices = language_model._deduplicate_keys(keys)
    assert (deduped_keys[inverse_indices] == keys).all() and (
        deduped_keys >> 32
    ).tolist() == [0, 2**8, 2**31, 2**31, 2**31]


def test_sample_base_scores_are_exact(spark, small_sample_dir):
    texts = collect_sorted_tuples(
        read_table(spark, small_sample_dir, "documents"), "doc_id", "text"
    )
    docs = [
        (doc_id, zlib.crc32(str(doc_id).encode()) % 7 == 2, [*split_words(text), None])
        for doc_id, text in texts
    ]
    counts = Counter(
        token for _, held_out, tokens in docs if not held_out for token in tokens
    )
    smoothed_total = counts.total() + len(counts) + 1

    def build_expected_row(doc_id, held_out, tokens):
        base_score = sum(
            math.log10((counts[token] + 1) / smoothed_total) for token in tokens
        )
        return (
            doc_id,
            held_out,
            len(tokens),
            sum(token in counts for token in tokens),
            counts.total(),
            base_score,
        )

    assert_rows(
        document_scores(spark, small_sample_dir).drop("score", "perplexity"),
        [build_expected_row(*doc) for doc in docs],
    )


def test_scores_approximate_exact_count_model_and_penalize_shuffled_text(spark):
    def extract_ngrams(text: str) -> list[list[tuple]]:
        tokens = [None, *text.split(), None]
        return [
            [tuple(tokens[end - n : end]) for n in (1, 2, 3) if n <= end]
            for end in range(2, len(tokens) + 1)
        ]

    def compute_exact_score(text: str) -> float:
        score = 0.0
        for unigram, *higher_order_ngrams in extract_ngrams(text):
            probability = (counts[unigram] + 1) / (model.n_tokens + model.n_words + 1)
            for ngram in higher_order_ngrams:
                n_successors = (
                    _HEAPS_FACTOR * max(counts[ngram[:-1]], 1) ** _HEAPS_EXPONENT
                )
                probability = (counts[ngram] + n_successors * probability) / (
                    counts[ngram[:-1]] + n_successors
                )
            score += math.log10(probability)
        return score

    train_texts = generate_markov_texts(1, 400)
    test_texts = generate_markov_texts(2, 10)
    shuffled_texts = [
        " ".join(random.Random(3).sample(text.split(), 60)) for text in test_texts
    ]
    counts = Counter(
        ngram
        for text in train_texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    model = train_model(documents(spark, train_texts), text_bytes_per_shard=20_000)
    rows = collect_by_id(
        score_documents(documents(spark, test_texts + shuffled_texts), model)
    )
    assert [rows[i].score for i in range(20)] == pytest.approx(
        list(map(compute_exact_score, test_texts + shuffled_texts)), rel=0.08
    )
    assert all(
        rows[i].score > rows[i].base_score + 20
        and rows[i].score > rows[i + 10].score + 20
        for i in range(10)
    )


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1 << 20])
def test_trigram_seen_once_scores_higher_than_unseen_trigram(
    spark, max_broadcast_bytes
):
    # All four texts have the same unigram and bigram frequencies, so only trigrams distinguish them.
    seen = ["a x b", "c x d"]
    unseen = ["a x d", "c x b"]
    model = train_model(documents(spark, seen))
    rows = collect_by_id(
        score_documents(documents(spark, seen + unseen), model, max_broadcast_bytes)
    )
    assert min(rows[0].score, rows[1].score) > max(rows[2].score, rows[3].score)


def test_broadcast_and_shuffle_scores_match_on_edge_case_rows(spark):
    long_text = " ".join(generate_markov_texts(4, 2000))
    texts = [
        (1, None),
        (2, ""),
        (None, "A b"),
        (3, "a b"),
        (3, "a b"),
        (4, long_text),
        (5, "never seen"),
    ]
    docs_df = documents(spark, texts, clashing=["score", "digest", "keys"])
    model = train_model(
        docs_df.filter("doc_id IS DISTINCT FROM 5"), text_bytes_per_shard=1000
    )
    rows = collect_dicts(score_documents(docs_df, model).orderBy("doc_id"))
    expected = [(3, 3), (1, 1), (1, 1), (3, 3), (3, 3), (120_001, 120_001), (3, 1)]
    assert [(row["n_tokens"], row["n_known"]) for row in rows] == expected
    assert_same_rows(
        collect_dicts(score_documents(docs_df, model, max_broadcast_bytes=0)), rows
    )


def test_broadcast_and_shuffle_scores_match_across_multiple_batches(
    spark, small_sample_dir, monkeypatch
):
    monkeypatch.setattr(language_model, "_BATCH_BYTES", 10_000)
    docs_df = read_table(spark, small_sample_dir, "documents")
    model = train_model(
        docs_df.filter("doc_id % 3 != 0"), order=4, text_bytes_per_shard=30_000
    )
    assert collect_sorted_tuples(
        score_documents(docs_df, model, max_broadcast_bytes=0)
    ) == collect_sorted_tuples(score_documents(docs_df, model))


@pytest.mark.parametrize("max_broadcast_bytes", [-1, 1 << 20])
def test_handles_empty_input(spark, max_broadcast_bytes):
    model = train_model(documents(spark, []))
    assert (
        score_documents(documents(spark, []), model, max_broadcast_bytes).collect()
        == []
    )
    assert collect_sorted_tuples(
        score_documents(documents(spark, ["a"]), model, max_broadcast_bytes)
    ) == [(0, 2, 0, 0.0, 0.0, 1.0)]
