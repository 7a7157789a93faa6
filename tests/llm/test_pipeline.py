import random

import pytest

import corpus_pipeline
from tests.llm.corpus import random_words, random_text
from tests.support import make_df, collect_sorted_tuples

DOCUMENTS_SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row string"


def write_test_snapshot(
    spark, data_dir, texts: list[tuple], benchmark_items: list[str]
) -> str:
    rows = [
        (
            doc_id,
            text,
            None if doc_id == 2 else "xx",
            None,
            text and len(text) or None,
            "s",
            "r",
        )
        for doc_id, text in texts
    ]
    make_df(spark, rows, DOCUMENTS_SCHEMA).write.parquet(
        f"{data_dir}/documents.parquet"
    )
    make_df(
        spark, list(enumerate(benchmark_items)), "item_id bigint, text string"
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_expected_documents(spark, tmp_path, monkeypatch):
    rng = random.Random(0)
    footer = random_text(rng, 12)
    benchmark_item = random_text(rng, 30)
    article = random_words(rng, 300)
    first_text = f"{random_text(rng, 80)}\n{footer}"
    second_text = random_text(rng, 80)
    texts = [
        (1, first_text),
        (1, first_text),
        (2, f"{second_text}\n{footer}!"),
        (3, first_text),
        (None, random_text(rng, 50)),
    ]
    texts += [
        (4, " ".join(article)),
        (5, " ".join(article[3:])),
        (6, f"{random_text(rng, 50)} {benchmark_item}"),
    ]
    texts += [(7, None), (8, ""), (9, "12345 !!!"), (10, random_text(rng, 30_000))]
    monkeypatch.setattr(
        corpus_pipeline, "scratch_path", lambda *_: f"{tmp_path}/stages"
    )
    pieces_df = corpus_pipeline.run(
        spark, write_test_snapshot(spark, tmp_path, texts, [benchmark_item])
    )
    stage_dfs = [
        spark.read.parquet(f"{tmp_path}/stages/{name}")
        for name, _ in corpus_pipeline.STAGES[:-1]
    ]
    assert all(
        df.schema == make_df(spark, [], DOCUMENTS_SCHEMA).schema for df in stage_dfs
    )
    expected = [
        [None, 1, 1, 2, 3, 4, 5, 6, 10],
        [1, 2, 4, 5, 6, 10],
        [1, 2, 4, 6, 10],
        [1, 2, 4, 10],
    ]
    assert [
        [doc_id for (doc_id,) in collect_sorted_tuples(df, "doc_id")]
        for df in stage_dfs
    ] == expected
    assert collect_sorted_tuples(
        stage_dfs[-1].filter("doc_id = 2"), "text", "n_chars"
    ) == [(second_text, len(second_text))]
    assert collect_sorted_tuples(pieces_df.filter("piece = 0"), "doc_id") == [
        (1,),
        (2,),
        (4,),
        (10,),
    ]


def test_language_filter_keeps_short_known_language_texts_and_drops_unknown_languages(
    spark,
):
    # All texts are synthetic; the last one is gibberish written in the known language's alphabet.
    rng = random.Random(0)
    known_lang_texts = [
        random_text(rng, 5000),
        "A.",
        "Ol.",
        *(random_text(rng, n_words) for n_words in (1, 2, 3, 5) for _ in range(50)),
    ]
    unknown_lang_texts = [
        "да",
        "это совсем другой язык",
        "另一种语言",
        random_text(rng, 300, "жу ща цы фэ".split()),
    ]
    unknown_lang_texts += [random_text(rng, 300, "bd kl mn rk".split())]
    rows = [(text, "xx") for text in known_lang_texts] + [
        (text, None) for text in unknown_lang_texts
    ]
    filtered_df = corpus_pipeline.identify_language(
        spark, make_df(spark, rows, "text string, lang string"), ""
    )
    assert sorted(row.text for row in filtered_df.collect()) == sorted(known_lang_texts)


@pytest.mark.parametrize("stage", dict(corpus_pipeline.STAGES).values())
def test_stage_handles_empty_input(spark, tmp_path, stage):
    data_dir = write_test_snapshot(spark, tmp_path, [], [])
    assert (
        stage(
            spark, spark.read.parquet(f"{data_dir}/documents.parquet"), data_dir
        ).collect()
        == []
    )
