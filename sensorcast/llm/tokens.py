"""Count tokens with batch encoding, splitting texts only at boundaries that preserve their tokenization."""

import os
from collections.abc import Callable
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession

from sensorcast.llm.arrays import sizes_to_offsets, slices_by_size, segment_sums
from sensorcast.llm.frames import map_texts
from sensorcast.llm.words import byte_membership_mask, utf8_bytes
from sensorcast.runtime import fits_broadcast, release_memory

ENCODING_BATCH_BYTES = 4 << 20

_CALL_BYTES = 128 << 10
_MEMO_BYTES = 48 << 20
_LETTERS = b"abcdefghijklmnopqrstuvwxyz"
_PROBES = (
    "It's one, two... and e.g. 3.5 of the\nend.\n\n  Next\tline ",
    " a  b ,c 你好 été, a.) b,'s in the",
    "x.com .",
)


class Encoder:
    """A ``tokenizers`` (.json) or ``sentencepiece`` (.model) tokenizer that adds no special tokens.

    Texts are split into fragments at boundaries that no token spans: before a space or newline that ends a word,
    and for ``tokenizers`` also between a letter and a comma or period. This keeps the library's inputs short, and
    each distinct fragment is encoded once and cached. Text without a boundary is not split. If the vocabulary or
    the probe texts show that splitting would change the tokens, it falls back to spaces only, then to no splitting.
    """

    def __init__(self, suffix: str, content: bytes):
        self._restores_space = suffix == ".model"
        self._encode, unsafe_chars = (
            _load_sentencepiece if self._restores_space else _load_tokenizers
        )(content)
        expected_ids = sum(self._encode(list(_PROBES)), [])
        for delimiters in (" \n" if self._restores_space else " \n,.", " ", ""):
            self._cut_before = set(delimiters.encode()) - set(map(ord, unsafe_chars))
            self._forget()
            if self.ids(pa.array(_PROBES))[0].tolist() == expected_ids:
                break

    def counts(self, texts: pa.Array) -> np.ndarray:
        return self._count(*self._look_up(texts))

    def ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the start offset of each text."""
        cache_indices, offsets = self._look_up(texts)
        return self._ids.take(cache_indices).flatten().to_numpy(), sizes_to_offsets(
            self._count(cache_indices, offsets)
        )

    def _count(self, cache_indices: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        return segment_sums(
            self._ids.value_lengths().to_numpy()[cache_indices].astype(np.int64),
            offsets,
        )

    def _forget(self) -> None:
        self._fragments, self._ids = pa.array([], pa.string()), pa.array(
            [], pa.list_(pa.int32())
        )

    def _boundaries(self, data: np.ndarray) -> np.ndarray:
        # Multi-byte whitespace and the sentencepiece space marker start with C2, E1 or E2, or are E3 80 80.
        can_end_word = data > 0x20
        can_end_word[1:] &= data[:-1] != 0xC2
        can_end_word[2:] &= (
            (data[:-2] < 0xE1)
            | (data[:-2] > 0xE3)
            | (data[:-2] == 0xE3) & (data[2:] != 0x80)
        )
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[1:-1] = can_end_word[:-1] & byte_membership_mask(
            data[1:], bytes(self._cut_before & set(b" \n"))
        )
        if punctuation := bytes(self._cut_before & set(b",.")):
            is_boundary[1:-1] |= byte_membership_mask(
                data[:-1], _LETTERS
            ) & byte_membership_mask(data[1:], punctuation)
        return is_boundary

    def _encode_fragments(self, fragments: list[str]) -> list[list[int]]:
        """Encode fragments. The space ``sentencepiece`` prepends replaces a fragment's leading space or is dropped."""
        if not self._restores_space:
            return self._encode(fragments)
        encoded = self._encode([fragment.removeprefix(" ") for fragment in fragments])
        return [
            ids if fragment[0] == " " else ids[1:]
            for fragment, ids in zip(fragments, encoded)
        ]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        if self._restores_space:
            texts = pc.utf8_replace_slice(texts, 0, 0, " ")
        data, offsets = utf8_bytes(texts)
        is_boundary = self._boundaries(data)
        is_boundary[offsets[1:] - 1] = False
        is_boundary[offsets] = True
        starts = np.flatnonzero(is_boundary).astype(np.int32)
        fragments = pa.StringArray.from_buffers(
            len(starts) - 1, pa.py_buffer(starts), pa.py_buffer(data)
        )
        return fragments, np.searchsorted(starts, offsets.astype(np.int32))

    def _look_up(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each fragment's cache index and each text's first fragment offset, encoding any cache misses."""
        if self._fragments.nbytes + self._ids.nbytes > _MEMO_BYTES:
            self._forget()
        release_memory()
        fragments, offsets = self._cut(texts)
        dict_encoded = fragments.dictionary_encode()
        matches = pc.index_in(self._fragments, value_set=dict_encoded.dictionary)
        cache_indices = np.full(len(dict_encoded.dictionary), -1)
        cache_indices[matches.drop_null().to_numpy()] = np.flatnonzero(
            matches.is_valid().to_numpy(zero_copy_only=False)
        )
        uncached = dict_encoded.dictionary.filter(cache_indices < 0)
        cache_indices[cache_indices < 0] = len(self._fragments) + np.arange(
            len(uncached)
        )
        batches = slices_by_size(pc.binary_length(uncached).to_numpy(), _CALL_BYTES)
        new_ids = [
            pa.array(
                self._encode_fragments(uncached[batch].to_pylist()), self._ids.type
            )
            for batch in batches
        ]
        self._fragments, self._ids = pa.concat_arrays(
            [self._fragments, uncached]
        ), pa.concat_arrays([self._ids, *new_ids])
        return cache_indices[dict_encoded.indices.to_numpy()], offsets


def _load_sentencepiece(content: bytes) -> tuple[Callable, set[str]]:
    """Return a batch encoder and the characters that are unsafe to split before because they occur mid-token."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_proto=content)
    pieces = model.id_to_piece(list(range(len(model))))
    unsafe_chars = {
        char
        for piece in pieces
        if piece.strip("▁")
        for char in piece[1:].replace("▁", " ")
    }
    return lambda texts: model.encode(texts, num_threads=1), unsafe_chars


def _load_tokenizers(content: bytes) -> tuple[Callable, set[str]]:
    """Return a batch encoder and the characters that are unsafe to split before because an added token spans them."""
    import tokenizers

    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    model = tokenizers.Tokenizer.from_buffer(content)
    model.no_truncation()
    model.no_padding()
    added_tokens = model.get_added_tokens_decoder().values()
    unsafe_chars = {
        char
        for token in added_tokens
        for char in token.content[1:] + " \n" * token.rstrip
    }

    def encode(texts: list[str]) -> list[list[int]]:
        return [
            encoding.ids
            for encoding in model.encode_batch_fast(texts, add_special_tokens=False)
        ]

    return encode, unsafe_chars


def broadcast_encoder(
    spark: SparkSession, tokenizer_file: str
) -> Callable[[], Encoder]:
    """Broadcast a local tokenizer file and return a getter for a per-worker encoder that is reused across tasks."""
    path = Path(tokenizer_file)
    if path.suffix not in (".json", ".model") or not fits_broadcast(
        path.stat().st_size
    ):
        raise ValueError(
            f"{path} is not a .json or .model tokenizer that is small enough to broadcast."
        )
    broadcast = spark.sparkContext.broadcast({"file": (path.suffix, path.read_bytes())})

    def get_encoder() -> Encoder:
        if "encoder" not in broadcast.value:
            broadcast.value["encoder"] = Encoder(*broadcast.value["file"])
        return broadcast.value["encoder"]

    return get_encoder


def count_tokens(
    docs: DataFrame, tokenizer_file: str, batch_bytes: int = ENCODING_BATCH_BYTES
) -> DataFrame:
    """Return ``(doc_id, n_bytes, n_tokens)`` for every row: the full text's length in UTF-8 bytes and in tokens.

    Counts match the tokenizer library's, without BOS/EOS tokens, truncation or padding. Batches are sized by
    ``batch_bytes`` rather than row count, only lengths are returned from Python, and no shuffle is needed.
    Both counts are 0 for null or empty texts. Null and duplicate ids are passed through; other columns are ignored.
    """
    get_encoder = broadcast_encoder(docs.sparkSession, tokenizer_file)

    def count_batch(texts: pa.Array) -> list:
        return [pc.binary_length(texts).cast(pa.int64()), get_encoder().counts(texts)]

    return map_texts(
        docs, count_batch, "n_bytes bigint, n_tokens bigint", max_bytes=batch_bytes
    )
