import random
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import sentencepiece
import tokenizers

from sensorcast.llm import tokens
from sensorcast.llm.queries import read_table, token_counts
from sensorcast.llm.tokens import Encoder, count_tokens
from tests.llm.corpus import documents, random_text, tokenizer_path
from tests.support import collect_sorted_tuples

EDGE_CASE_CHARS = [*"aeZ1 ,.'s\n\t\r\x00\x1c\x85\xa0\u0301\u2003\u2581\u3000é你ΣΑ😀"]
EDGE_CASE_CHARS += [" ", " ", "the", "<s>", "<|endoftext|>", "'ll"]


def load_reference_encoder(name: str):
    if name.endswith(".model"):
        return sentencepiece.SentencePieceProcessor(
            model_file=tokenizer_path(name)
        ).encode
    tokenizer = tokenizers.Tokenizer.from_file(tokenizer_path(name))
    return lambda text: tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_chunked_encoding_matches_whole_text_encoding(name, monkeypatch):
    monkeypatch.setattr(tokens, "_MEMO_BYTES", 100_000)
    rng = random.Random(0)
    reference_encode = load_reference_encoder(name)
    encoder = Encoder(Path(name).suffix, Path(tokenizer_path(name)).read_bytes())
    assert len(encoder._cut(pa.array(["one two three"]))[0]) == 3
    for _ in range(20):
        texts = [
            "".join(rng.choices(EDGE_CASE_CHARS, k=rng.randint(0, 25)))
            for _ in range(400)
        ]
        ids, offsets = encoder.ids(pa.array(texts))
        assert [token_ids.tolist() for token_ids in np.split(ids, offsets[1:-1])] == [
            reference_encode(text) for text in texts
        ]


def test_text_is_not_split_when_tokens_span_word_boundaries():
    vocabulary = {"e": 0, " ": 1, "e ": 2, "f": 3, "f ": 4}
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(vocabulary, [("e", " "), ("f", " ")])
    )
    assert Encoder(".json", tokenizer.to_str().encode()).ids(pa.array(["e e e"]))[
        0
    ].tolist() == [2, 2, 0]


def test_sample_token_counts_match_reference_encoder(spark, small_sample_dir):
    reference_encode = load_reference_encoder("piece_bpe_32k.model")
    docs = collect_sorted_tuples(
        read_table(spark, small_sample_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            len(text.encode()),
            n_tokens := len(reference_encode(text)),
            n_tokens > 4096,
        )
        for doc_id, text in docs
    ]
    assert collect_sorted_tuples(token_counts(spark, small_sample_dir)) == expected


def test_handles_edge_case_rows(spark):
    reference_encode = load_reference_encoder("piece_bpe_32k.model")
    long_text = random_text(random.Random(1), 60_000)
    texts = [
        (None, "é"),
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "x" * 20_000),
        (5, "a b"),
        (5, "a b"),
    ]
    model_path = tokenizer_path("piece_bpe_32k.model")
    counts_df = count_tokens(
        documents(spark, texts, clashing=["n_tokens"]), model_path, batch_bytes=1000
    )
    assert collect_sorted_tuples(counts_df) == [
        (doc_id, len((text or "").encode()), len(reference_encode(text or "")))
        for doc_id, text in texts
    ]
    assert count_tokens(documents(spark, []), model_path).collect() == []


@pytest.mark.parametrize(
    "name", ["piece_bpe_32k.model", "word_bpe_49k.json", "byte_bpe_50k.json"]
)
def test_long_text_without_spaces_is_split_on_newlines(name):
    text = "".join(f"第{i}行の天気は晴れです。\n" for i in range(2000))
    encoder = Encoder(Path(name).suffix, Path(tokenizer_path(name)).read_bytes())
    assert max(map(len, encoder._cut(pa.array([text]))[0].to_pylist())) < 20
    assert encoder.ids(pa.array([text]))[0].tolist() == load_reference_encoder(name)(
        text
    )


def test_text_is_still_split_on_spaces_when_tokens_span_newlines():
    tokenizer = tokenizers.Tokenizer(
        tokenizers.models.BPE(
            {"e": 0, " ": 1, ".": 2, "\n": 3, ".\n": 4}, [(".", "\n")]
        )
    )
    encoder = Encoder(".json", tokenizer.to_str().encode())
    texts = pa.array(["e.\ne e"])
    assert encoder._cut(texts)[0].to_pylist() == ["e.\ne", " e"]
    assert encoder.ids(texts)[0].tolist() == [0, 4, 0, 1, 0]
