import math
import random
import struct
import zlib
from itertools import combinations

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorcast.llm.packing import (
    assemble_sequences,
    pack_documents,
    pack_pieces,
    plan_sequences,
)
from sensorcast.llm.queries import packed_pieces
from tests.llm.corpus import collect_by_id, documents, random_text, tokenizer_path
from tests.llm.test_tokens import load_reference_encoder
from tests.support import make_df


def pack_sequences_naive(lengths: list[int], capacity: int) -> list[list[int]]:
    remaining = sorted(lengths, reverse=True)
    sequences = []
    while remaining:
        sequence = []
        for length in list(remaining):
            if sum(sequence) + length <= capacity:
                sequence.append(length)
                remaining.remove(length)
        swap_capacity = capacity - sum(sequence[:-1])
        swap_candidates = [
            pair
            for pair in combinations(remaining, 2)
            if sequence[-1] < sum(pair) <= swap_capacity
        ]
        if swap_candidates and len(sequence) > 1:
            remaining.append(sequence.pop())
            for length in max(swap_candidates, key=lambda pair: (sum(pair), min(pair))):
                sequence.append(length)
                remaining.remove(length)
            remaining.sort(reverse=True)
        sequences.append(sorted(sequence))
    return sequences


def pack_sequences_from_plan(lengths: list[int], capacity: int) -> list[list[int]]:
    plan = plan_sequences(np.bincount(np.array(lengths, int), minlength=capacity + 1))
    return [
        np.repeat(np.arange(capacity + 1), counts).tolist()
        for counts, repeats in plan
        for _ in range(repeats)
    ]


@settings(deadline=None, max_examples=300)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 12), max_size=8))
def test_plan_matches_naive_best_two_fit(length_counts):
    lengths = [length for length, count in length_counts.items() for _ in range(count)]
    assert pack_sequences_from_plan(lengths, 30) == pack_sequences_naive(lengths, 30)


def test_pair_swap_uses_fewer_sequences_than_greedy_packing():
    assert pack_sequences_from_plan([4, 4, 3, 3, 3, 3], 10) == [[3, 3, 4], [3, 3, 4]]


def test_all_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(0)
    reference_encode = load_reference_encoder("word_bpe_49k.json")
    texts = list(
        enumerate(
            [
                None,
                "",
                "a " * 63,
                "a " * 64,
                random_text(rng, 3000),
                *["one text"] * 150,
            ]
        )
    )
    texts += [
        (None, "no id"),
        (900, "twice"),
        (900, "twice"),
        *((1000 + n, random_text(rng, n)) for n in range(40)),
    ]
    docs_df = documents(spark, texts, clashing=["length", "offset", "rank"])
    packed_df = pack_documents(
        docs_df, tokenizer_path("word_bpe_49k.json"), capacity=64
    )
    pieces = packed_df.collect()
    sequences = collect_by_id(assemble_sequences(packed_df), "sequence_id")
    encoded = [(doc_id, [*reference_encode(text or ""), 0]) for doc_id, text in texts]
    expected = [
        (doc_id, start // 64, start, ids[start : start + 64])
        for doc_id, ids in encoded
        for start in range(0, len(ids), 64)
    ]
    actual = [
        (*piece[:3], sequences[piece.sequence_id].ids[piece.offset :][: piece.length])
        for piece in pieces
    ]
    assert sorted(actual, key=repr) == sorted(expected, key=repr)
    assert all(
        piece.ids_crc32 == zlib.crc32(struct.pack(f"<{piece.length}I", *piece.ids))
        for piece in pieces
    )
    lengths = [
        sorted(np.diff([*row.offsets, len(row.ids)]))
        for row in map(sequences.get, range(len(sequences)))
    ]
    assert lengths == pack_sequences_naive([piece.length for piece in pieces], 64)


def test_sample_sequence_count_is_within_one_of_lower_bound(spark, sample_dir):
    pieces = packed_pieces(spark, sample_dir).collect()
    lower_bound = math.ceil(sum(piece.length for piece in pieces) / 2048)
    assert len({piece.sequence_id for piece in pieces}) <= lower_bound + 1


def test_handles_empty_input_and_rejects_oversized_pieces(spark):
    assert (
        pack_documents(
            documents(spark, []), tokenizer_path("word_bpe_49k.json")
        ).collect()
        == []
    )
    with pytest.raises(ValueError, match="between 1 and 8"):
        pack_pieces(
            make_df(
                spark,
                [(1, 0, 9, 0)],
                "doc_id bigint, piece int, length bigint, ids_crc32 bigint",
            ),
            8,
        )
