"""Turn raw documents into packed training sequences: language filtering, deduplication, decontamination, packing.

Each stage is a function of ``(spark, docs, sf_dir)``, where ``sf_dir`` holds the tables as ``<name>.parquet``. Every
stage except the last returns the retained documents with the input columns. Empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from sensorcast.llm.decontamination import drop_contaminated
from sensorcast.llm.language_id import (
    filter_by_language,
    learn_alphabet,
    learn_prototypes,
)
from sensorcast.llm.line_dedup import drop_duplicate_lines
from sensorcast.llm.minhash import drop_near_duplicates
from sensorcast.llm.packing import pack_documents
from sensorcast.llm.queries import (
    PACKING_TOKENIZER,
    SEQUENCE_TOKENS,
    read_table,
    tokenizer_path,
)
from sensorcast.runtime import scratch_path


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Learn language prototypes from the rows labeled with ``lang``, and drop texts that match none of them.

    A text is kept if it scores above the noise floor, or if it is too short to do so and uses the learned alphabet.
    Texts that are null or contain no letters are dropped, and all rows are dropped if none has a ``lang``. Each row
    is evaluated on its text alone, even if its id or language is null or its id is duplicated.
    """
    prototypes = learn_prototypes(docs)
    return filter_by_language(
        docs, prototypes, prototypes.space.noise_floor, learn_alphabet(docs)
    )


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate and near-duplicate lines, keeping the first occurrence, and recompute ``n_chars``.

    Documents with no remaining lines are dropped, but null and empty texts are kept. Rows with a null id are
    dropped, and the rest are deduplicated by id.
    """
    deduped_df = drop_duplicate_lines(docs)
    return (
        deduped_df.withColumn("n_chars", length("text").cast("long"))
        if "n_chars" in docs.columns
        else deduped_df
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster (five-word shingle similarity >= 0.8).

    Null and empty texts are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs, width=5, threshold=0.8)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain at least half of any item in the ``benchmark`` table.

    Null and empty texts are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a 2,048-token sequence. A null text yields only the end token."""
    return pack_documents(
        docs, tokenizer_path(PACKING_TOKENIZER), SEQUENCE_TOKENS, keep_ids=False
    )


STAGES = [
    ("language_id", identify_language),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output in the shared scratch directory."""
    docs = read_table(spark, sf_dir, "documents")
    scratch_dir = scratch_path(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
