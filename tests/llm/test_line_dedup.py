import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from sensorcast import runtime
from sensorcast.llm import edit_join
from sensorcast.llm.edit_join import _balanced_segment_bounds, within_edit_distance
from sensorcast.llm.line_dedup import dedup_lines, drop_duplicate_lines
from tests.llm.corpus import (
    collect_by_id,
    documents,
    random_text,
    brute_force_components,
)
from tests.support import collect_sorted_tuples


def levenshtein(left: str, right: str) -> int:
    row = list(range(len(right) + 1))
    for left_char in left:
        prev_row, row = row, [row[0] + 1]
        for i, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[i] + (left_char != right_char),
                    prev_row[i + 1] + 1,
                    row[i] + 1,
                )
            )
    return row[-1]


def apply_random_edits(rng: random.Random, line: str, n_edits: int) -> str:
    for _ in range(n_edits):
        pos = rng.randrange(len(line) + 1)
        line = (
            line[:pos]
            + rng.choice(["", "x", "é", "😀"])
            + line[pos + rng.randint(0, 1) :]
        )
    return line


@settings(deadline=None, max_examples=2000)
@given(st.text("abé", max_size=12), st.text("abé", max_size=12), st.integers(0, 5))
def test_banded_edit_distance_matches_full_levenshtein(left, right, max_edits):
    assert within_edit_distance(left, right, max_edits) == (
        levenshtein(left, right) <= max_edits
    )


def test_segment_bounds_fall_in_variable_part_of_templated_lines():
    rng = random.Random(0)
    lines = [f"{'x' * 50}{rng.randrange(10**9):09d}{'y' * 20}" for _ in range(64)]
    start, first_split, second_split, end = _balanced_segment_bounds(lines, 3)
    assert (start, end) == (0, 79) and 50 < first_split < second_split < 59


@pytest.mark.parametrize(
    "max_edits, block_lines, broadcast_bytes", [(2, 1024, 1 << 20), (3, 8, 0)]
)
def test_dedup_lines_matches_brute_force(
    spark, monkeypatch, max_edits, block_lines, broadcast_bytes
):
    monkeypatch.setattr(runtime, "MAX_BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(max_edits)
    all_lines = [
        apply_random_edits(rng, line, rng.randint(0, 4))
        for line in [random_text(rng, rng.randint(1, 4)) for _ in range(25)] * 6
    ]
    all_lines += [
        apply_random_edits(
            rng, f"posted in thread {rng.randrange(10**6)}", rng.randint(0, 1)
        )
        for _ in range(90)
    ]
    all_lines += ["", " ", "Menu", " Menu\r", "Menus"] * 8
    rng.shuffle(all_lines)
    docs = [all_lines[start : start + 7] for start in range(0, len(all_lines), 7)]
    lines_by_key = {
        (doc_id, i): line.strip()
        for doc_id, doc_lines in enumerate(docs)
        for i, line in enumerate(doc_lines)
        if line.strip()
    }

    def is_duplicate(left_key, right_key) -> bool:
        shorter, longer = sorted(
            (lines_by_key[left_key], lines_by_key[right_key]), key=len
        )
        is_candidate = len(shorter) >= 12 and len(longer) - len(shorter) <= max_edits
        return shorter == longer or (
            is_candidate and levenshtein(shorter, longer) <= max_edits
        )

    first_occurrences = brute_force_components(lines_by_key, is_duplicate)
    actual = collect_by_id(
        dedup_lines(documents(spark, map("\n".join, docs)), max_edits, 12, block_lines)
    )
    for doc_id, doc_lines in enumerate(docs):
        removed = [
            i
            for i in range(len(doc_lines))
            if first_occurrences.get((doc_id, i), (doc_id, i)) != (doc_id, i)
        ]
        text = "\n".join(line for i, line in enumerate(doc_lines) if i not in removed)
        assert actual[doc_id] == (
            doc_id,
            text,
            len(removed),
            removed,
            [first_occurrences[doc_id, i][0] for i in removed],
        )


def test_deduplicates_dense_template_cluster_without_all_pairs_comparison(
    spark, monkeypatch
):
    tile_inputs = []
    original_map_tiles = edit_join.map_tiles
    monkeypatch.setattr(
        edit_join,
        "map_tiles",
        lambda df, *args: tile_inputs.append(df) or original_map_tiles(df, *args),
    )
    text_expr = "format_string('You are visitor number %04d of this very fine page', id) AS text"
    result_df = dedup_lines(
        spark.range(10_000).selectExpr("id AS doc_id", text_expr), block_lines=64
    )
    assert collect_sorted_tuples(result_df.filter("n_removed = 0"), "doc_id") == [(0,)]
    assert tile_inputs[0].filter("is_left").count() < 100


def test_handles_edge_case_rows_and_preserves_extra_columns(spark):
    long_text = random_text(random.Random(3), 50_000)
    texts = [
        (1, None),
        (2, ""),
        (None, "a"),
        (3, "a\na"),
        (3, "a\na"),
        (4, long_text),
        (5, f"x{long_text}x\nb"),
        (6, "a\n"),
    ]
    docs_df = documents(
        spark, [*texts, (7, "c\n" * 50_000)], clashing=["row", "line", "n_removed"]
    )
    deduped_df = drop_duplicate_lines(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [(1, None), (2, ""), (3, "a"), (4, long_text), (5, "b"), (7, "c\n")]
    assert collect_sorted_tuples(deduped_df) == [
        (*row, "row", "line", "n_removed") for row in expected
    ]


def test_handles_empty_input(spark):
    assert dedup_lines(documents(spark, [])).collect() == []
