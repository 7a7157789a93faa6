"""Queries that run each corpus operator with production settings on a snapshot of ``<name>.parquet`` tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    crc32,
    lit,
    sha2,
    size,
    transform,
)

from sensorcast.llm.decontamination import flag_contaminated
from sensorcast.llm.embedding_dedup import find_near_duplicate_vectors
from sensorcast.llm.html_text import extract_text
from sensorcast.llm.language_id import identify_languages, learn_prototypes
from sensorcast.llm.language_model import score_documents, train_model
from sensorcast.llm.line_dedup import dedup_lines
from sensorcast.llm.minhash import find_near_duplicates
from sensorcast.llm.packing import pack_documents
from sensorcast.llm.secret_scan import RULES, scan_secrets
from sensorcast.llm.tokens import count_tokens

PACKING_TOKENIZER = "word_bpe_49k.json"
COUNTING_TOKENIZER = "piece_bpe_32k.model"
SEQUENCE_TOKENS = 2048
CONTEXT_TOKENS = 4096


def tokenizer_path(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a Parquet table, repartitioning it if it has fewer partitions than the default parallelism."""
    df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    parallelism = spark.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism) if df.rdd.getNumPartitions() < parallelism else df
    )


def held_out(n_folds: int) -> Column:
    """Return a boolean column marking the one fold out of ``n_folds`` that is held out from training."""
    return (
        (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(2).alias("held_out")
    )


def secret_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of those with a known format."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return array_join(
            transform(spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])),
            ",",
        )

    kinds = [rule.kind for rule in RULES]
    return scan_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *(size(filter_spans(kind)).cast("long").alias(f"n_{kind}") for kind in kinds),
        sha2(format_spans(filter_spans(*kinds)), 256).alias("base_sha256"),
        format_spans(col("spans")).alias("spans"),
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using prototypes trained on three quarters of the documents."""
    docs = read_table(spark, data_dir, "documents")
    prototypes = learn_prototypes(docs.filter(~held_out(4)))
    return identify_languages(docs, prototypes).select(
        "doc_id", held_out(4), "lang_pred", "score"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the training sequence and offset assigned to each document piece."""
    docs = read_table(spark, data_dir, "documents")
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, keep_ids=False
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each web page, preserving its layout."""
    return extract_text(read_table(spark, data_dir, "pages"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, either exactly or within an edit distance of two."""
    return dedup_lines(read_table(spark, data_dir, "documents"))


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard similarity of at least 0.85 over three-word shingles."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log probability under a trigram model trained on six sevenths of the documents."""
    docs = read_table(spark, data_dir, "documents")
    model = train_model(docs.filter(~held_out(7)))
    train_tokens = lit(model.n_tokens).cast("long").alias("train_tokens")
    return score_documents(docs, model).select(
        "doc_id",
        held_out(7),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "perplexity",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents that exceed the context window."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(COUNTING_TOKENIZER)
    )
    return counts.withColumn("over_limit", col("n_tokens") > CONTEXT_TOKENS)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate vectors within each label at a cosine similarity of at least 0.98."""
    return find_near_duplicate_vectors(
        read_table(spark, data_dir, "embeddings"), threshold=0.98
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain at least half of a benchmark item, in any order."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


QUERIES = (
    secret_spans,
    document_languages,
    packed_pieces,
    page_texts,
    deduplicated_lines,
    document_duplicates,
    document_scores,
    token_counts,
    embedding_duplicates,
    benchmark_leaks,
)
