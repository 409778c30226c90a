"""Word lookups against tables of unknown size.

Tables within the broadcast limit are broadcast to avoid shuffling the corpus. Larger tables are
joined on a salted key, because word frequencies are heavily skewed: a few words make up a large
share of any text.
"""

from __future__ import annotations

import math

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, StringType, StructField

from reelmood.functions.arrays import explode_rows
from reelmood.functions.batches import lookup_sorted_positions, unflatten_like
from reelmood.runtime import share, stage

BROADCAST_LIMIT_SETTING = "spark.reelmood.broadcastBytes"
DEFAULT_BROADCAST_LIMIT = 128 << 20
ROW_OVERHEAD_BYTES = 32
MIN_SALTS = 64
# Fraction of the broadcast limit available to the most frequent words of a large table.
COMMON_WORDS_SHARE = 0.125
RARE_WORD_BYTES_PER_TASK = 32 << 20
ROWS_PER_BLOCK = 4_096

ROW_KEY = "_row"


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes."""
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def fits_broadcast(table: DataFrame) -> bool:
    """Scan ``table`` and return whether its estimated size is within the broadcast limit."""
    row_bytes = sum(
        map(_bytes_of, table.schema.fields), F.lit(ROW_OVERHEAD_BYTES).cast("long")
    )
    return (table.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_limit(
        table.sparkSession
    )


def join_lookup(
    df: DataFrame, table: DataFrame, key: str, spread_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df``, which may be skewed on ``key``, to a lookup table with few rows per key.

    If the table exceeds the broadcast limit, the join key is salted with a hash of ``spread_by``,
    and each lookup row is replicated only for the salts that occur with its key.
    """
    if fits_broadcast(table):
        return df.join(F.broadcast(table), key, how)
    n_salts = max(
        int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), MIN_SALTS
    )
    salted_df = df.withColumn("_salt", F.pmod(F.xxhash64(spread_by), F.lit(n_salts)))
    salted_lookup_df = (
        salted_df.select(key, "_salt").distinct().join(table.hint("merge"), key)
    )
    return salted_df.join(salted_lookup_df.hint("merge"), [key, "_salt"], how).drop(
        "_salt"
    )


def join_by_row_position(
    parquet_df: DataFrame, table: DataFrame, keys: list[str]
) -> DataFrame | None:
    """Inner join wide rows, read directly from Parquet, to a narrow table with unique ``keys``.

    Only the join keys of the wide rows are shuffled. The table's other columns must be non-null
    integers that fit in a tinyint; they are packed into arrays in file order and broadcast.
    Returns None if those arrays exceed the broadcast limit.
    """
    row_index = F.col("_metadata.row_index")
    value_cols = [name for name in table.columns if name not in keys]
    block_id = F.struct(
        "_metadata.file_path", F.floor(row_index / ROWS_PER_BLOCK).alias("number")
    )
    indexed_df = parquet_df.select(
        "*", block_id.alias("_block"), (row_index % ROWS_PER_BLOCK).alias("_place")
    )
    values_df = indexed_df.select(*keys, "_block", "_place").join(
        table.hint("merge"), keys, "left"
    )
    sorted_rows = F.array_sort(F.collect_list(F.struct("_place", *value_cols))).alias(
        "_rows"
    )
    blocks_df = values_df.groupBy("_block").agg(
        sorted_rows, F.count(value_cols[0]).alias("_found")
    )
    arrays = (
        F.col("_rows")[name].cast("array<tinyint>").alias(name) for name in value_cols
    )
    blocks_df = stage(blocks_df.filter(F.col("_found") > 0).select("_block", *arrays))
    if blocks_df.count() * ROWS_PER_BLOCK * len(value_cols) > get_broadcast_limit(
        parquet_df.sparkSession
    ):
        return None
    row_values = {
        name: F.get(name, "_place").cast(table.schema[name].dataType)
        for name in value_cols
    }
    joined_df = indexed_df.join(F.broadcast(blocks_df), "_block").withColumns(
        row_values
    )
    return joined_df.drop("_block", "_place").filter(F.col(value_cols[0]).isNotNull())


def with_row_key(df: DataFrame) -> DataFrame:
    """Stage ``df`` with a unique ``ROW_KEY`` so exploded values can be joined back to their row."""
    return stage(df.withColumn(ROW_KEY, F.monotonically_increasing_id()))


def lookup_tokens(
    df: DataFrame,
    tokens: str,
    table: DataFrame,
    output: str,
    keep_unlisted: bool = False,
) -> DataFrame:
    """Add an ``output`` array with each token's value in ``table``, whose words must be unique.

    Unmatched tokens map to null, or are left unchanged if ``keep_unlisted`` is set.
    """
    table = table.toDF("word", "value")
    result_type = ArrayType(table.schema["value"].dataType)
    if not fits_broadcast(table):
        keyed_df = with_row_key(df)
        joined_df = keyed_df.join(
            _lookup_values_by_row(keyed_df, tokens, table, keep_unlisted),
            ROW_KEY,
            "left",
        )
        values = F.coalesce("_values", F.array().cast(result_type))
        return joined_df.withColumn(output, values).drop(ROW_KEY, "_values")
    sorted_table = table.dropna(subset="word").toArrow().sort_by("word")
    words, values = (column.combine_chunks() for column in sorted_table.columns)
    if pc.any(pc.equal(words[:-1], words[1:])).as_py():
        raise ValueError("the words of a lookup table must be unique")
    broadcast_lookup = share(df.sparkSession, (words, values))

    @F.arrow_udf(result_type)
    def look_up(token_lists: pa.Array) -> pa.Array:
        lookup_words, lookup_values = broadcast_lookup.value
        positions = lookup_sorted_positions(lookup_words, token_lists.flatten())
        matches = lookup_values.take(pa.array(positions, mask=positions < 0))
        return unflatten_like(
            pc.coalesce(matches, token_lists.flatten()) if keep_unlisted else matches,
            token_lists,
        )

    return df.withColumn(output, look_up(tokens))


def sum_by_row(words: DataFrame, table: DataFrame) -> DataFrame:
    """Look up each ``word`` and sum the values per row, returning ``ROW_KEY, total``.

    ``table`` can be any size and holds unique words, their values (between -10,000 and 10,000) and
    their frequencies. The most frequent words are broadcast, so only occurrences of rare words are
    shuffled, and only once. A shuffle hash join avoids a sort that would spill to disk: each task
    holds a bounded partition of the rare words in a hash table.
    """
    table = table.toDF("word", "value", "uses")
    row_bytes = _bytes_of(table.schema["word"]) + 8 + ROW_OVERHEAD_BYTES
    # The global window stays small: one row per frequency, and n of those need n^2 / 2 tokens.
    sizes_df = table.groupBy("uses").agg(F.sum(row_bytes).alias("bytes"))
    cumulative_df = sizes_df.withColumn(
        "bytes", F.sum("bytes").over(Window.orderBy(F.desc("uses")))
    )
    broadcast_budget = get_broadcast_limit(table.sparkSession) * COMMON_WORDS_SHARE
    over_budget_df = cumulative_df.filter(F.col("bytes") > broadcast_budget)
    max_rare_freq, n_bytes = over_budget_df.agg(
        F.max("uses"), F.zeroifnull(F.max("bytes"))
    ).first()
    parallelism = table.sparkSession.sparkContext.defaultParallelism
    n_partitions = max(math.ceil(n_bytes / RARE_WORD_BYTES_PER_TASK), parallelism)
    is_rare = F.lit(False) if max_rare_freq is None else F.col("uses") <= max_rare_freq

    # Decimal sums are order-independent, so identical rows get identical totals.
    value = F.col("value").cast("decimal(18, 14)")
    common_df, rare_df = (
        table.filter(condition).select("word", value)
        for condition in (~is_rare, is_rare)
    )
    matched_df = words.join(F.broadcast(common_df), "word")
    if max_rare_freq is not None:
        unmatched_df = words.join(
            F.broadcast(common_df), "word", "left_anti"
        ).repartition(n_partitions, "word")
        partitioned_rare_df = rare_df.repartition(n_partitions, "word").hint(
            "shuffle_hash"
        )
        matched_df = matched_df.unionByName(
            unmatched_df.join(partitioned_rare_df, "word")
        )
    total = F.sum("value").cast("double")
    return matched_df.groupBy(ROW_KEY).agg(total.alias("total"))


def _lookup_values_by_row(
    keyed_df: DataFrame, tokens: str, table: DataFrame, keep_unlisted: bool
) -> DataFrame:
    words_df = explode_rows(keyed_df, F.col(tokens), "word", ROW_KEY)
    value = F.coalesce("value", "word") if keep_unlisted else F.col("value")
    ordered_values = F.sort_array(
        F.collect_list(F.struct("position", value.alias("value")))
    )["value"]
    joined_df = join_lookup(words_df, table, "word", spread_by=ROW_KEY, how="left")
    return joined_df.groupBy(ROW_KEY).agg(ordered_values.alias("_values"))


def _bytes_of(field: StructField) -> Column:
    if isinstance(field.dataType, (StringType, BinaryType)):
        return F.zeroifnull(F.octet_length(field.name))
    if isinstance(field.dataType, ArrayType):
        return F.zeroifnull(F.array_size(field.name)) * 8
    return F.lit(8)
