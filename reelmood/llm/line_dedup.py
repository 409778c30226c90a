"""Line-level deduplication: remove boilerplate lines that appear in many documents."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from reelmood.functions.arrays import bind
from reelmood.llm.shuffles import save_table, text_or_empty, with_group_totals

WHITE_SPACE = " \t\n\v\f\r"


def remove_common_lines(
    documents: DataFrame, min_documents: int = 10, min_length: int = 1
) -> DataFrame:
    """Remove every occurrence of lines that appear in at least ``min_documents`` documents.

    Texts are split on line feeds. Lines are compared after trimming ASCII whitespace and
    lowercasing A-Z; lines shorter than ``min_length`` characters after trimming are always kept.

    Returns ``doc_id, n_lines, n_dropped``, the remaining lines in order as ``text``, and the input
    row nested in the struct ``document`` to avoid column name collisions.

    A null or empty text is one empty line. Each input row produces one output row. Rows with the
    same id, including null, count as one document, and a line counts once per document. Long texts
    are not truncated, and empty input returns no rows.
    """
    rows = documents.select(
        F.struct("*").alias("document"),
        "doc_id",
        F.struct("doc_id", F.xxhash64(text_or_empty()).alias("hash")).alias("version"),
    )
    lines = F.split(text_or_empty("document.text"), "\n")
    exploded = rows.select("version", F.posexplode(lines).alias("position", "line"))
    trimmed = exploded.withColumn("line", F.btrim("line", F.lit(WHITE_SPACE)))
    hashed = trimmed.filter(F.length("line") >= min_length).withColumn(
        "line", _hash_line(F.col("line"))
    )

    # Wrap the id in a struct so that null counts as a distinct value.
    doc_frequency = F.count_distinct(F.struct("version.doc_id")), F.sum
    counted = with_group_totals(
        save_table(hashed), "line", "version.doc_id", found_in=doc_frequency
    )
    common_lines = counted.filter(F.col("found_in") >= min_documents)
    dropped_positions = common_lines.groupBy("version").agg(
        F.collect_set("position").alias("dropped")
    )

    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: all_lines[position]), "\n"
        )

    is_unchanged = F.col("dropped").isNull()
    return rows.join(dropped_positions, "version", "left").select(
        "doc_id",
        F.size(lines).cast("long").alias("n_lines"),
        F.zeroifnull(F.array_size("dropped")).cast("long").alias("n_dropped"),
        F.when(is_unchanged, text_or_empty("document.text"))
        .otherwise(bind(lines, join_remaining_lines))
        .alias("text"),
        "document",
    )


def _hash_line(line: Column) -> Column:
    """Return a 128-bit hash of the line with A-Z lowercased; the faster ``lower`` needs ASCII."""
    is_ascii = F.octet_length(line) == F.length(line)
    translated = F.translate(line, string.ascii_uppercase, string.ascii_lowercase)
    lowercased = F.when(is_ascii, F.lower(line)).otherwise(translated)
    return F.substring(F.unhex(F.sha1(lowercased)), 1, 16)
