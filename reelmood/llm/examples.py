"""Size-limited sampling of labelled documents for classifier training."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from reelmood.llm.shuffles import select_texts_with_id, dedup_priority

MAX_EXAMPLES = 20_000


def sample_labelled_examples(
    documents_df: DataFrame,
    labels_df: DataFrame,
    label_col: str,
    max_examples: int = MAX_EXAMPLES,
) -> DataFrame:
    """Return ``doc_id, text, label`` for up to ``max_examples`` documents, sampled by ID hash.

    Values of ``label_col`` other than 0 and 1 are ignored, and IDs with conflicting labels are
    dropped. Documents are deduplicated by ID, keeping the longest text.
    """
    label = F.col(label_col).cast("int")
    valid_df = labels_df.filter(label.isin(0, 1) & F.col("doc_id").isNotNull())
    consensus_df = valid_df.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.when(F.min(label) == F.max(label), F.min(label)).alias("label")
    )
    texts_df = select_texts_with_id(documents_df)
    matched_df = consensus_df.dropna().join(
        texts_df.select("doc_id"), "doc_id", "left_semi"
    )
    sampled_df = matched_df.orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_examples)
    examples_df = texts_df.join(F.broadcast(sampled_df), "doc_id")
    longest_text = F.max_by("text", dedup_priority(F.col("text"))).alias("text")
    return (
        examples_df.groupBy("doc_id", "label")
        .agg(longest_text)
        .select("doc_id", "text", "label")
    )
