"""Pipeline that turns raw documents into packed training sequences.

Each stage takes a SparkSession, the previous stage's output, and the table directory. All stages
except the last preserve their input columns. Every stage processes long texts without truncation
and returns no rows for empty input. See the operators in ``reelmood.llm`` for how nulls, ties and
duplicate rows are handled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reelmood.llm.decontamination import find_contamination
from reelmood.llm.jaccard_join import drop_near_duplicates
from reelmood.llm.line_dedup import remove_common_lines
from reelmood.llm.packing import pack_documents
from reelmood.llm.quality_rules import apply_quality_rules, learn_quality_rules
from reelmood.llm.queries import read_table
from reelmood.llm.shuffles import save_table


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop null texts and documents failing the base checks or rules learned from ``labels``."""
    rules = learn_quality_rules(docs, read_table(spark, sf_dir, "labels"))
    return apply_quality_rules(docs, rules).filter("kept").select("document.*")


def strip_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines and recompute ``n_chars``, keeping rows whose text becomes empty."""
    document = F.col("document").withField("text", F.col("text"))
    if "n_chars" in docs.columns:
        n_chars = F.length("text").cast(docs.schema["n_chars"].dataType)
        document = document.withField("n_chars", n_chars)
    return (
        remove_common_lines(docs)
        .select(document.alias("document"))
        .select("document.*")
    )


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop exact and near duplicates, keeping the lowest id per group and rows with a null id."""
    return drop_near_duplicates(docs)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    flagged_df = find_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    return flagged_df.filter(~F.col("contaminated")).select("document.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents with a non-null id, returning segments with token ids and their checksum."""
    return pack_documents(docs).withColumn("ids_crc32", F.crc32("ids"))


STAGES = [
    ("quality_rules", keep_good_quality),
    ("line_dedup", strip_common_lines),
    ("near_duplicates", keep_one_of_similar),
    ("decontamination", drop_contaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each stage's output as Parquet."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = save_table(stage(spark, docs, sf_dir))
    return docs
