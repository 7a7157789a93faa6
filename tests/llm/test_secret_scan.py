"""Tests for secret detection and redaction. All credentials in this file are fake."""

import hashlib
import math
import random
import re
import string
from collections import Counter

import numpy as np
import pytest

from sensorcast.llm.queries import secret_spans
from sensorcast.llm.secret_scan import scan_secrets, window_entropies
from tests.llm.corpus import collect_by_id, documents, random_text

RANDOM_KEY = "q7Zp2LxV9aK4mWs8Rt1YbN6cHd3Ue0Jg"


def find_known_secrets(text: str) -> list[str]:
    assignment_pattern = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", f"(?ai){assignment_pattern}", 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    matches = [
        (match.start(), rank, f"{kind}:{match.start()}:{match.end()}")
        for rank, (kind, pattern, group, min_length) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_rolling_entropy_matches_per_window_calculation():
    symbols = np.random.default_rng(0).integers(0, 9, 500).astype(np.uint8)
    window_counts = (
        Counter(symbols[end - 20 : end]).values() for end in range(20, 501)
    )
    expected = [
        -sum(n / 20 * math.log2(n / 20) for n in counts) for counts in window_counts
    ]
    assert window_entropies(symbols, 20)[19:] == pytest.approx(expected, abs=1e-8)


def test_known_secret_formats_match_reference_regexes(spark, tmp_path):
    rng = random.Random(1)
    parts = [
        "PassWord",
        "token",
        "api_key",
        "to\u212aen",
        "=",
        ": ",
        '"',
        " ",
        "é😀",
        "\n",
        "AKIA",
        "Z9" * 4,
        "0f" * 6,
    ]
    texts = [
        None,
        "",
        "token:token:abcdefg",
        *("".join(rng.choices(parts, k=120)) for _ in range(200)),
    ]
    documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")
    rows = collect_by_id(secret_spans(spark, str(tmp_path)))
    for doc_id, text in enumerate(texts):
        expected, row = find_known_secrets(text or ""), rows[doc_id]
        assert (
            row.base_sha256 == hashlib.sha256(",".join(expected).encode()).hexdigest()
        )
        assert [
            span for span in row.spans.split(",") if span and "entropy" not in span
        ] == expected
        assert row[1:4] == tuple(
            sum(span.startswith(kind) for span in expected)
            for kind in ("assign", "access", "hex")
        )
    assert all(
        any(row[column] for row in rows.values())
        for column in ("n_assign", "n_access", "n_hex")
    )


def test_assignment_span_includes_label_but_only_value_is_masked(spark):
    texts = ['é "Api_Key" : "abc123" x', f"{'0f' * 12}api_key=abc123", "password=short"]
    rows = collect_by_id(scan_secrets(documents(spark, texts), mask="*"))
    assert (rows[0].spans, rows[0].text) == ([("assign", 3, 21)], 'é "Api_Key" : "*" x')
    assert rows[1].spans == [("hex", 0, 25), ("assign", 24, 38)]
    assert (rows[2].spans, rows[2].text) == ([], "password=short")


def test_entropy_scan_detects_unlabelled_keys_and_skips_allowlisted_strings(spark):
    allowlisted = [
        "QuickBrownFoxJumpsOverLazyDog",
        "FlatMapGroupsInPandas",
        "NoSuchElementException",
        "src/main/java/org/widgets/FuzzyBox",
        "9b1deb4d-3b7d-4bad-9bdd-2b0d7b3dcb6d",
        f"sha512-{RANDOM_KEY}",
        f"{RANDOM_KEY}EXAMPLE",
        "x1y2" * 20,
    ]
    padded_key = "x" * 300 + RANDOM_KEY + "x" * 300
    docs_df = documents(
        spark, [f"clé 😀 {RANDOM_KEY} é {RANDOM_KEY}.", padded_key, *allowlisted]
    )
    rows = collect_by_id(scan_secrets(docs_df))
    assert rows[0].spans == [("entropy_base64", 6, 38), ("entropy_base64", 41, 73)]
    assert rows[1].spans == [("entropy_base64", 0, len(padded_key))]
    assert not any(rows[doc_id].spans for doc_id in range(2, len(rows)))
    assert collect_by_id(scan_secrets(docs_df, allow_list=()))[2].spans


@pytest.mark.parametrize(
    "letters",
    [
        string.ascii_lowercase,
        string.ascii_uppercase,
        string.ascii_letters,
        string.ascii_letters + "+/",
        "abcdef",
    ],
    ids=["lower", "upper", "mixed", "base64", "hex"],
)
def test_entropy_scan_detects_random_keys_of_each_alphabet_and_length(spark, letters):
    rng = random.Random(3)
    lengths = (20, 21, 23, 24, 32, 40)
    n_keys = 1000
    keys = [
        "".join(rng.choices(letters + string.digits, k=length))
        for length in lengths
        for _ in range(n_keys)
    ]
    rows = collect_by_id(
        scan_secrets(documents(spark, [f"use {key} here" for key in keys]), mask="*")
    )
    masked_counts = Counter(
        len(key) for doc_id, key in enumerate(keys) if rows[doc_id].text == "use * here"
    )
    assert all(
        masked_counts[length] / n_keys >= (0.95 if length < 24 else 0.98)
        for length in lengths
    ), masked_counts


def test_redaction_handles_edge_case_rows(spark):
    filler = random_text(random.Random(2), 200_000)
    texts = [
        (1, f"{filler} token={'0a' * 12} end"),
        (2, None),
        (None, ""),
        (3, RANDOM_KEY),
        (3, RANDOM_KEY),
    ]
    rows = (
        scan_secrets(documents(spark, texts, clashing=["spans"]), mask="*")
        .orderBy("doc_id")
        .collect()
    )
    expected = [
        (None, 0, ""),
        (1, 2, f"{filler} token=* end"),
        (2, 0, ""),
        (3, 1, "*"),
        (3, 1, "*"),
    ]
    assert [(row.doc_id, len(row.spans), row.text) for row in rows] == expected
    assert scan_secrets(documents(spark, [])).collect() == []
