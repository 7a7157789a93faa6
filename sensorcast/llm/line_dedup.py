"""Corpus-wide deduplication of exact and near-duplicate lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    get,
    length,
    lit,
    md5,
    posexplode_outer,
    sequence,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
)

from sensorcast.llm.edit_join import BLOCK_LINES, cluster_similar_lines
from sensorcast.llm.frames import deduplicate_by_id, sanitize_text
from sensorcast.runtime import materialize_with_stats


def _explode_lines(docs: DataFrame) -> DataFrame:
    lines = docs.select(
        "doc_id",
        posexplode_outer(split(sanitize_text(), "\n")).alias("line_no", "line"),
    )
    return lines.withColumn("line", btrim("line", lit(" \t\r"))).filter("line != ''")


def find_duplicate_lines(
    docs: DataFrame, max_edits: int, min_chars: int, block_lines: int = BLOCK_LINES
) -> DataFrame:
    """Return ``(doc_id, line_no, first_doc_id, first_line_no)`` for every line except the first in its cluster.

    Document ids must be unique. Each task pre-aggregates to the first occurrence per cluster, so a very frequent
    line does not cause skew.
    """
    lines = _explode_lines(docs)
    digest = unhex(md5("line")).alias("digest")
    clustered_lines = cluster_similar_lines(
        lines.filter(length("line") >= min_chars), max_edits, block_lines
    )
    digest_clusters = materialize_with_stats(clustered_lines.select(digest, "family"))
    occurrences = lines.select("doc_id", "line_no", digest).join(
        digest_clusters.lookup, "digest", "left"
    )
    cluster_key = col("family").cast("string").cast("binary")
    occurrences = materialize_with_stats(
        occurrences.select(
            "doc_id", "line_no", coalesce(cluster_key, "digest").alias("class")
        )
    ).rows
    cluster_stats = occurrences.groupBy("class").agg(
        F.min(struct("doc_id", "line_no")).alias("first"), count("*").alias("n")
    )
    first_occurrences = materialize_with_stats(
        cluster_stats.filter("n > 1")
        .select("class", "first.*")
        .toDF("class", "first_doc_id", "first_line_no")
    )
    return (
        occurrences.join(first_occurrences.lookup, "class")
        .filter("doc_id != first_doc_id OR line_no != first_line_no")
        .drop("class")
    )


def _rewrite_documents(
    docs: DataFrame, max_edits: int, min_chars: int, block_lines: int
) -> DataFrame:
    """Return each document as a ``row`` struct, with its deduplicated ``text`` and details of the removed lines."""
    docs = deduplicate_by_id(docs)
    duplicates = find_duplicate_lines(docs, max_edits, min_chars, block_lines)
    duplicates_by_doc = duplicates.groupBy("doc_id").agg(
        sort_array(collect_list(struct("line_no", "first_doc_id")))
    )
    removals = materialize_with_stats(
        duplicates_by_doc.toDF("doc_id", "all").select(
            "doc_id", "all.line_no", "all.first_doc_id"
        )
    )
    joined = docs.select("doc_id", struct("*").alias("row")).join(
        removals.lookup, "doc_id", "left"
    )
    text = col("row.text").cast("string")
    with_lines = joined.withColumn(
        "lines", when(col("line_no").isNotNull(), split(text, "\n"))
    )
    kept_line_nos = array_except(sequence(lit(0), array_size("lines") - 1), "line_no")
    return with_lines.select(
        "doc_id",
        "row",
        coalesce(
            array_join(
                transform(kept_line_nos, lambda line_no: get("lines", line_no)), "\n"
            ),
            text,
        ).alias("text"),
        zeroifnull(array_size("line_no")).cast("long").alias("n_removed"),
        coalesce("line_no", array()).alias("removed_lines"),
        coalesce("first_doc_id", array()).alias("kept_in"),
    )


def dedup_lines(
    docs: DataFrame,
    max_edits: int = 2,
    min_chars: int = 30,
    block_lines: int = BLOCK_LINES,
) -> DataFrame:
    """Remove duplicate lines across the corpus and return ``(doc_id, text, n_removed, removed_lines, kept_in)``.

    Texts are split on line feeds, and whole lines are compared after trimming spaces, tabs and carriage returns.
    Two lines match if they are equal, or if both have at least ``min_chars`` characters and their Levenshtein
    distance is at most ``max_edits``. Matches form clusters (connected components), and only the first line of each
    by ``(doc_id, line number)`` is kept. ``removed_lines`` lists the zero-based numbers of the removed lines, and
    ``kept_in`` lists, for each of them, the document that holds the retained line.

    Blank lines are always kept, and null or empty texts are unchanged. Rows with a null id are dropped, rows are
    deduplicated by id, and other columns are ignored.
    """
    return _rewrite_documents(
        docs.select("doc_id", "text"), max_edits, min_chars, block_lines
    ).drop("row")


def drop_duplicate_lines(
    docs: DataFrame, max_edits: int = 2, min_chars: int = 30
) -> DataFrame:
    """Deduplicate as in ``dedup_lines``, keeping all columns and dropping documents that become blank."""
    rewritten = _rewrite_documents(docs, max_edits, min_chars, BLOCK_LINES)
    # The explode blocks predicate pushdown, which would make Spark compute each text twice.
    with_barrier = rewritten.select(
        "row", "n_removed", explode(array("text")).alias("text")
    )
    remaining = with_barrier.filter(
        (col("n_removed") == 0) | col("text").rlike(r"[^ \t\r\n]")
    )
    return remaining.select(
        col("row").withField("text", col("text")).alias("row")
    ).select("row.*")
