"""Detect credentials in text using regex rules and sliding-window entropy."""

import re
import string
from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from sensorcast.llm.arrays import segment_indices, sizes_to_offsets
from sensorcast.llm.frames import map_texts
from sensorcast.llm.words import byte_membership_mask, runs, utf8_bytes


class Rule(NamedTuple):
    """A regex rule for a known credential format. The pattern must behave identically in ``re`` and RE2.

    The reported span is the full match. Capture group ``group`` is the masked secret and must meet ``min_length``.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


class CharacterClass(NamedTuple):
    """An ASCII alphabet whose strings are flagged if any ``window`` reaches ``min_bits`` of entropy per character."""

    kind: str
    alphabet: str
    window: int
    min_bits: float


RULES = (
    Rule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_length=6,
    ),
    Rule("access", r"AKIA[A-Z0-9]{16,}"),
    Rule("hex", r"[0-9a-f]{24,}"),
)

# Order matters: a string flagged by several classes is reported with the kind of the first.
CHARACTER_CLASSES = (
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 24, 4.0
    ),
    CharacterClass("entropy_base32", string.ascii_uppercase + string.digits, 20, 3.5),
    CharacterClass("entropy_hex", string.hexdigits, 20, 3.0),
    CharacterClass("entropy_base36", string.ascii_lowercase + string.digits, 20, 3.5),
    CharacterClass(
        "entropy_base64", string.ascii_letters + string.digits + "+/_-", 20, 3.7
    ),
)

# Known false positives. A high-entropy string is ignored if any of these patterns matches within it.
ALLOW_LIST = (
    r"^(?:[A-Z]?[a-z]{2,}+|[A-Z]{2,}(?![a-z])|[A-Za-z](?![A-Za-z0-9])|[0-9]++(?![A-Za-z])|[+/_-])++$",  # words, paths
    r"^(?:(?:[A-Z][a-z]?(?=[A-Z][a-z]{3}))?[A-Z]?(?=[a-z]*[aeiouy])[a-z]{2,}+|[/_-])++$",  # names like ReadAsText
    r"^[0-9a-fA-F]{8}(?:-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",  # UUIDs
    r"^sha(?:1|256|384|512)-",  # integrity digests
    r"(?i)example|placeholder|changeme|redacted|abcdefgh|01234567|12345678",  # placeholders and alphabets
)

_SPAN_TYPE = pa.list_(
    pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)
_FIXED_POINT = 1 << 32


def window_entropies(symbols: np.ndarray, window: int) -> np.ndarray:
    """Return the Shannon entropy in bits of the window ending at each index, valid from index ``window - 1``.

    The entropy is ``log2(window) - S / window``, where ``S`` sums ``c * log2(c)`` over the symbol counts. Each step
    changes two counts by one, so ``S`` is a cumulative sum of two table lookups. Fixed-point integers avoid drift.
    """
    counts = np.arange(window + 1)
    increments = np.diff(
        np.rint(counts * np.log2(np.maximum(counts, 1)) * _FIXED_POINT).astype(np.int64)
    )
    entry_counts, exit_counts = np.zeros((2, len(symbols)), np.int16)
    for lag in range(1, window):
        is_equal = symbols[lag:] == symbols[:-lag]
        entry_counts[lag:] += is_equal
        exit_counts[:-lag] += is_equal
    deltas = increments[entry_counts]
    deltas[window:] -= increments[exit_counts[:-window]]
    return np.log2(window) - np.cumsum(deltas) / (window * _FIXED_POINT)


def _find_high_entropy_strings(
    data: np.ndarray, offsets: np.ndarray, char_class: CharacterClass
) -> Iterator[tuple[int, int, str]]:
    """Yield the row, code point offset and text of each maximal run of the class with a high-entropy window."""
    starts, ends = runs(
        byte_membership_mask(data, char_class.alphabet.encode("ascii")), offsets
    )
    long_enough = ends - starts >= char_class.window
    starts = starts[long_enough]
    ends = ends[long_enough]
    run_idx, byte_idx = segment_indices(ends - starts)
    entropies = window_entropies(data[starts[run_idx] + byte_idx], char_class.window)
    max_entropies = np.maximum.reduceat(
        np.where(byte_idx >= char_class.window - 1, entropies, 0),
        sizes_to_offsets(ends - starts)[:-1],
    )
    row, byte_offset, code_point_offset = -1, 0, 0
    for start, end in zip(
        starts[max_entropies >= char_class.min_bits],
        ends[max_entropies >= char_class.min_bits],
    ):
        if start >= offsets[row + 1]:
            row = np.searchsorted(offsets, start, "right") - 1
            byte_offset, code_point_offset = offsets[row], 0
        code_point_offset += np.count_nonzero(data[byte_offset:start] & 0xC0 != 0x80)
        byte_offset = start
        yield row, int(code_point_offset), data[start:end].tobytes().decode()


def _find_rule_matches(texts: pa.Array, rule: Rule) -> Iterator[tuple[int, re.Match]]:
    """Yield ``(row, match)`` for each match. RE2 prefilters the texts so that ``re`` only scans matching rows."""
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, rule.pattern)
    ).to_pylist():
        for match in re.finditer(rule.pattern, texts[row].as_py(), re.ASCII):
            start, end = match.span(rule.group)
            if end - start >= rule.min_length:
                yield row, match


def _drop_covered_spans(known: list[tuple], random: list[tuple]) -> list[tuple]:
    """Return the high-entropy spans in ``random`` that are not contained in another secret's span."""
    sorted_spans = sorted(
        enumerate(known + random), key=lambda entry: (entry[1][1], -entry[1][2])
    )
    uncovered_spans, max_end = [], 0
    for index, span in sorted_spans:
        if index >= len(known) and span[2] > max_end:
            uncovered_spans.append(span)
        max_end = max(max_end, span[2])
    return uncovered_spans


def _merge_spans_by_start(known: list[tuple], added: list[tuple]) -> list[tuple]:
    return sorted(known + added, key=lambda span: span[1])


def _redact(text: str, spans: list[tuple], mask: str) -> str:
    parts, cursor = [], 0
    for _, start, end in spans:
        if start >= cursor:
            parts += (text[cursor:start], mask)
        cursor = max(cursor, end)
    return "".join(parts) + text[cursor:]


def scan_secrets(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    classes: Sequence[CharacterClass] = CHARACTER_CLASSES,
    allow_list: Sequence[str] = ALLOW_LIST,
    mask: str | None = None,
) -> DataFrame:
    """Return ``(doc_id, spans)`` for every row, plus the redacted ``text`` if a ``mask`` is given.

    A span is ``(kind, start, end)`` in code points, with an exclusive end. Each rule reports its full leftmost
    non-overlapping matches, so an assignment's span starts at its key, while the mask replaces only its value.
    High-entropy strings are also reported unless they are contained in another secret or match the allow list.
    Spans are sorted by start, with ties broken by rule order. The scan runs in linear time and needs no shuffle.
    Null or empty texts have no spans. Null and duplicate ids are passed through, and other columns are ignored.
    """
    allow_patterns = [re.compile(pattern) for pattern in allow_list]

    def scan_batch(texts: pa.Array) -> list:
        match_spans, secret_spans, entropy_spans = (
            [[] for _ in texts] for _ in range(3)
        )
        for rule in rules:
            for row, match in _find_rule_matches(texts, rule):
                match_spans[row].append((rule.kind, *match.span()))
                secret_spans[row].append((rule.kind, *match.span(rule.group)))
        data, offsets = utf8_bytes(texts)
        for char_class in classes:
            for row, start, candidate in _find_high_entropy_strings(
                data, offsets, char_class
            ):
                if not any(pattern.search(candidate) for pattern in allow_patterns):
                    entropy_spans[row].append(
                        (char_class.kind, start, start + len(candidate))
                    )
        uncovered_spans = list(map(_drop_covered_spans, secret_spans, entropy_spans))
        spans = list(map(_merge_spans_by_start, match_spans, uncovered_spans))
        if mask is None:
            return [pa.array(spans, _SPAN_TYPE)]
        redacted = [
            _redact(text, row_spans, mask)
            for text, row_spans in zip(
                texts.to_pylist(),
                map(_merge_spans_by_start, secret_spans, uncovered_spans),
            )
        ]
        return [pa.array(spans, _SPAN_TYPE), pa.array(redacted, pa.string())]

    schema = "spans array<struct<kind:string,start:bigint,end:bigint>>"
    return map_texts(
        docs, scan_batch, schema if mask is None else f"{schema}, text string"
    )
