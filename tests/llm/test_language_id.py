import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from sensorcast.llm import language_id
from sensorcast.llm.language_id import (
    HypervectorSpace,
    identify_languages,
    filter_by_language,
    learn_prototypes,
)
from sensorcast.llm.queries import document_languages, read_table
from tests.llm.corpus import documents, random_text
from tests.support import make_df, collect_sorted_tuples

LABELLED_SCHEMA = "lang string, text string"
GREEK_SYLLABLES = "κα λη με ρα σο πο τι νε".split()


def test_profile_is_sum_of_bound_letter_vectors(monkeypatch):
    def encode_letter(char: str, shift_bytes: int) -> np.ndarray:
        bits = HypervectorSpace(ngram=1, dimensions=128).bind(
            np.array([[0 if char == " " else ord(char)]])
        )
        return np.roll(1 - 2 * np.unpackbits(bits).astype(int), 8 * shift_bytes)

    def compute_reference_profile(text: str) -> np.ndarray:
        normalized = re.sub(r"[\W\d]+", " ", f" {text.lower()} ")
        trigrams = zip(normalized, normalized[1:], normalized[2:])
        return sum(
            (
                encode_letter(a, 2) * encode_letter(b, 1) * encode_letter(c, 0)
                for a, b, c in trigrams
            ),
            np.zeros(128),
        )

    monkeypatch.setattr(language_id, "_LETTERS_AT_ONCE", 7)
    texts = ["Été, 12  καλημέρα!", "", "a", "... 4", "banana banana"]
    actual = HypervectorSpace(dimensions=128).profiles(
        pa.array(texts), np.arange(len(texts))
    )
    assert np.array_equal(actual, [compute_reference_profile(text) for text in texts])


@pytest.mark.parametrize("ngram", [1, 2, 3, 5])
def test_group_profile_sums_text_profiles_without_cross_text_ngrams(ngram):
    space = HypervectorSpace(ngram, dimensions=64)
    texts = ["", "one text", "a", "", "another one", "?", "last of them"]
    groups = np.array([0, 1, 0, 2, 1, 0, 0])
    text_profiles = np.array(
        [space.profiles(pa.array([text]), np.zeros(1, int))[0] for text in texts]
    )
    assert np.array_equal(
        space.profiles(pa.array(texts), groups),
        [text_profiles[groups == i].sum(axis=0) for i in range(3)],
    )


def test_peak_memory_is_bounded_for_large_alphabet():
    code_points = np.random.default_rng(0).integers(0x4E00, 0x9F00, (1000, 100))
    texts = pa.array(["".join(map(chr, row)) for row in code_points])
    tracemalloc.start()
    try:
        HypervectorSpace(dimensions=64).profiles(texts, np.arange(len(texts)))
        assert tracemalloc.get_traced_memory()[1] < 50 << 20
    finally:
        tracemalloc.stop()


def test_predicts_language_of_held_out_documents(spark, sample_dir):
    rows = (
        document_languages(spark, sample_dir)
        .join(read_table(spark, sample_dir, "documents"), "doc_id")
        .collect()
    )
    held_out_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert 0.2 < len(held_out_correct) / len(rows) < 0.3
    assert np.mean(held_out_correct) > 0.97
    assert all(0 <= row.score <= 1 for row in rows)


def test_handles_edge_case_rows_and_ties(spark):
    rng = random.Random(0)
    latin = random_text(rng, 500)
    greek = random_text(rng, 500, GREEK_SYLLABLES)
    examples = [
        ("xb", latin),
        ("xa", latin),
        ("el", greek),
        (None, greek),
        ("none", "123"),
        ("none", None),
    ]
    prototypes = learn_prototypes(make_df(spark, examples, LABELLED_SCHEMA))
    assert prototypes.languages == ("el", "xa", "xb")
    texts = [
        (1, random_text(rng, 100_000)),
        (2, None),
        (3, ""),
        (4, "1 + 2"),
        (None, greek),
        (5, greek),
        (5, greek),
    ]
    docs_df = documents(spark, texts, clashing=["score", "lang_pred", "row"])
    expected = [
        (None, "el"),
        (1, "xa"),
        (2, "und"),
        (3, "und"),
        (4, "und"),
        (5, "el"),
        (5, "el"),
    ]
    assert (
        collect_sorted_tuples(
            identify_languages(docs_df, prototypes), "doc_id", "lang_pred"
        )
        == expected
    )
    unknown_script_df = documents(
        spark, [(6, "это совсем другой язык")], clashing=["score", "lang_pred", "row"]
    )
    filtered_df = filter_by_language(
        docs_df.union(unknown_script_df), prototypes, min_score=0.1
    )
    assert collect_sorted_tuples(filtered_df, "doc_id", "score") == [
        (None, "score"),
        (1, "score"),
        (5, "score"),
        (5, "score"),
    ]
    assert identify_languages(documents(spark, []), prototypes).collect() == []


def test_empty_training_set_predicts_undetermined_language(spark):
    prototypes = learn_prototypes(make_df(spark, [], LABELLED_SCHEMA))
    assert collect_sorted_tuples(
        identify_languages(documents(spark, ["words"]), prototypes)
    ) == [(0, "und", 0.0)]
