"""Jaccard similarity self-join on word shingles, without materializing all matching pairs.

1. Exact duplicates are collapsed to one representative text.
2. An LSH forest generates candidate edges, whose connected components form the clusters.
3. Each member is compared with its cluster's pivot (the text with the lowest id). Members close
   enough to the pivot form the core: a similarity lower bound guarantees that any two of them match.
4. Shingles exclusive to one member give an upper bound: texts with many of them, such as pages
   generated from one template, cannot match each other.
5. Pairs that neither bound resolves are verified exactly, in tiles of bounded size. Each text is
   shuffled as a delta from the pivot. In a wide cluster, such as a long chain of revisions, a text
   is replicated only to the tiles that may contain a match for it.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from reelmood.functions.batches import matrix_to_lists
from reelmood.llm.components import connected_components
from reelmood.llm.lsh_forest import LshForest
from reelmood.llm.part_filter import find_candidate_parts
from reelmood.llm.pivot_differences import (
    compute_pivot_differences,
    reconstruct_shingle_sets,
)
from reelmood.llm.private_shingles import count_exclusive_shingles
from reelmood.llm.shuffles import (
    Saver,
    select_texts_with_id,
    dedup_priority,
    salted_join,
    save_table,
    make_table_saver,
    text_or_empty,
    with_group_totals,
)
from reelmood.llm.units import WordUnits, iter_batch_slices
from reelmood.runtime import ship_library

SKETCH_SLICE_BYTES = 256 << 10
# A tile compares two parts of a cluster. Each part holds about this many texts, fewer if long.
TEXTS_PER_PART = 1_024
SHORT_TEXT_BYTES = 2_048
# Up to this many tiles per text, full replication is cheaper than filtering. Results are identical.
UNFILTERED_TILES = 32


def jaccard_join(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Group near-duplicates and return ``doc_id, class_id, n_links`` for every document.

    Two documents are linked if their word shingle sets meet the Jaccard threshold of ``forest``.
    ``n_links`` is the number of other documents linked to a document, and ``class_id`` is the
    lowest id in its connected component. There are no false positives, and each link is found with
    a probability of at least the forest's recall.

    Words are split on ASCII whitespace and not normalized. Texts with identical word sequences are
    always linked, and a text shorter than one shingle has no other links; a null text has no words.
    Rows with a null id are dropped, and duplicate ids are resolved to the longest text. Other
    columns are ignored. Long texts are not truncated. Empty input returns no rows.
    """
    return _assign_duplicate_classes(documents, forest, part_texts, count_links=True)


def drop_near_duplicates(
    documents: DataFrame,
    forest: LshForest = LshForest(),
    part_texts: int = TEXTS_PER_PART,
) -> DataFrame:
    """Keep the lowest-id document in each :func:`jaccard_join` class, with all its columns.

    At most one row is kept per id. Rows with a null id belong to no class and are all kept.
    """
    classes = _assign_duplicate_classes(
        documents, forest, part_texts, count_links=False
    )
    representative_ids = classes.filter("doc_id = class_id").select("doc_id")
    rows = documents.select("doc_id", F.struct("*").alias("document"))
    order = dedup_priority(text_or_empty("document.text")).desc()
    rank = F.row_number().over(Window.partitionBy("doc_id").orderBy(order))
    deduplicated = (
        rows.join(representative_ids, "doc_id", "left_semi")
        .withColumn("rank", rank)
        .filter("rank = 1")
    )
    return deduplicated.select("document.*").union(
        documents.filter(F.col("doc_id").isNull())
    )


def _assign_duplicate_classes(
    documents: DataFrame, forest: LshForest, part_texts: int, count_links: bool
) -> DataFrame:
    """Assign class ids. Without ``count_links``, any text that matches the pivot is in the core."""
    ship_library(documents.sparkSession)
    save = make_table_saver(documents)
    texts = select_texts_with_id(documents).withColumn(
        "version", dedup_priority(F.col("text"))
    )
    aggregates = {"original": (F.min("doc_id"), F.min), "copies": (F.count("*"), F.sum)}
    sketches = save(
        with_group_totals(
            save(_sketch_documents(texts, forest)), "digest", "doc_id", **aggregates
        )
    )
    representatives = sketches.filter("doc_id = original")

    candidates = forest.candidate_edges(representatives, save)
    components = connected_components(candidates, save).toDF("doc_id", "cluster")
    clusters = components.union(components.select("cluster", "cluster").distinct())
    clustered = representatives.select("doc_id", "version", "copies").join(
        clusters, "doc_id"
    )
    members = clustered.join(texts, ["doc_id", "version"]).dropDuplicates(
        ["doc_id", "version"]
    )
    members = save(_with_core_membership(save(members), forest, count_links))
    members = _with_exclusive_shingle_counts(members, forest, part_texts, save)
    edges = save(_find_similarity_edges(members, forest, part_texts))

    classes = connected_components(edges.drop("links"), save).toDF(
        "original", "class_id"
    )
    link_counts = edges.groupBy(F.col("doc_id").alias("original")).agg(
        F.sum("links").alias("links")
    )
    linked = link_counts.join(classes, "original", "left")
    all_documents = sketches.select("doc_id", "original", "copies")
    result = salted_join(all_documents, linked, "original", "doc_id", "left").select(
        "doc_id",
        F.coalesce("class_id", "original").alias("class_id"),
        (F.zeroifnull("links") + F.col("copies") - 1).alias("n_links"),
    )
    return result if count_links else result.drop("n_links")


def _sketch_documents(texts: DataFrame, forest: LshForest) -> DataFrame:
    """Return one row per id with its ``version``, word ``digest``, LSH paths and probe depth."""

    def sketch_slice(values: pa.Array) -> pa.StructArray:
        words = WordUnits(values)
        normalized_texts = words.passages(
            words.bounds[:-1], words.bounds[1:]
        ).to_pylist()
        digests = pa.array(map(xxhash.xxh3_128_digest, normalized_texts), pa.binary())
        sketched_rows, paths, depths = forest.paths(words)
        row_indices = np.arange(len(values))
        sketch_indices = pa.array(
            np.searchsorted(sketched_rows, row_indices),
            mask=~np.isin(row_indices, sketched_rows),
        )
        columns = [
            digests,
            matrix_to_lists(paths).take(sketch_indices),
            pa.array(depths).take(sketch_indices),
        ]
        return pa.StructArray.from_arrays(columns, ["digest", "paths", "probe_depth"])

    @F.arrow_udf("digest binary, paths array<long>, probe_depth long")
    def sketch(values: pa.Array) -> pa.Array:
        slices = iter_batch_slices(values, SKETCH_SLICE_BYTES)
        return pa.concat_arrays(
            [sketch_slice(values[row_slice]) for row_slice in slices]
        )

    sketches = texts.select("doc_id", "version", sketch("text").alias("sketch"))
    aggregates = F.max("version").alias("version"), F.max_by("sketch", "version").alias(
        "sketch"
    )
    return (
        sketches.groupBy("doc_id")
        .agg(*aggregates)
        .select("doc_id", "version", "sketch.*")
    )


def _with_core_membership(
    members: DataFrame, forest: LshForest, count_links: bool
) -> DataFrame:
    """Add ``in_core``, the distinct shingle count ``shingles``, and the delta from the pivot.

    If two texts are missing m and m' of the pivot's n shingles and add e and e', their similarity
    is at least (n - m - m') / (n + e + e'). It meets t if m + t e <= (1 - t) n / 2 holds for both.
    """
    threshold = forest.threshold

    def compare_slice(texts: pa.Array, pivots: pa.Array) -> pa.StructArray:
        deltas = compute_pivot_differences(texts, pivots, forest.shingle_words)
        n_shared = deltas.shared
        pivot_sizes = deltas.pivot_sizes
        n_missing = pivot_sizes - n_shared
        n_added = deltas.sizes - n_shared
        if count_links:
            min_similarity = (pivot_sizes - 2 * n_missing) / (pivot_sizes + 2 * n_added)
        else:
            min_similarity = n_shared / (pivot_sizes + n_added)
        columns = [min_similarity >= threshold, deltas.sizes, deltas.held, deltas.added]
        return pa.StructArray.from_arrays(
            columns, ["in_core", "shingles", "held", "added"]
        )

    @F.arrow_udf("in_core boolean, shingles long, held array<int>, added array<binary>")
    def compare_to_pivot(texts: pa.Array, pivots: pa.Array) -> pa.Array:
        slices = iter_batch_slices(texts)
        return pa.concat_arrays(
            [compare_slice(texts[row_slice], pivots[row_slice]) for row_slice in slices]
        )

    pivots = members.filter("doc_id = cluster").select(
        "cluster", F.col("text").alias("pivot")
    )
    with_pivots = salted_join(members, pivots, "cluster", "doc_id")
    compared = with_pivots.withColumn("compared", compare_to_pivot("text", "pivot"))
    return compared.select(*members.columns, "compared.*")


def _with_exclusive_shingle_counts(
    members: DataFrame, forest: LshForest, part_texts: int, save: Saver
) -> DataFrame:
    """Add ``private``, a lower bound on the number of shingles exclusive to a text in its cluster.

    It is left at 0 if the non-core texts fit in one part, because verifying their tiles is cheaper.
    """
    cluster_loads = (
        members.filter("NOT in_core")
        .groupBy("cluster")
        .agg(F.sum(_text_cost()).alias("load"))
    )
    large_clusters = cluster_loads.filter(
        F.col("load") > part_texts * SHORT_TEXT_BYTES
    ).select("cluster")
    if large_clusters.isEmpty():
        return members.withColumn("private", F.lit(0))
    texts = salted_join(members, large_clusters, "cluster", "doc_id")
    counts = save(count_exclusive_shingles(texts, forest.shingle_words))
    return members.join(counts, "doc_id", "left").fillna({"private": 0})


def _text_cost() -> Column:
    return F.greatest(F.col("version.bytes"), F.lit(SHORT_TEXT_BYTES))


def _find_similarity_edges(
    members: DataFrame, forest: LshForest, part_texts: int
) -> DataFrame:
    """Return ``doc_id, partner, links``: edges spanning each class, with partial link counts.

    A text with n shingles, p of them exclusive, has a similarity of at most (n - p) / n to any
    other text, and at most (n - p) / (n + p) to one with as many exclusive shingles. If the first
    bound is below the threshold, the text is pruned. If the second is, its kind is ``aloof``: no
    two such texts can match. The remaining non-core texts have the kind ``rim``.
    """
    in_core = F.col("in_core")
    n_shingles = F.col("shingles")
    n_exclusive = F.col("private")
    may_link = in_core | ((n_shingles - n_exclusive) / n_shingles >= forest.threshold)
    is_outlier = ~in_core & (
        (n_shingles - n_exclusive) / (n_shingles + n_exclusive) < forest.threshold
    )

    def sum_if(condition: Column, value: Column) -> tuple:
        return F.sum(F.when(condition, value).otherwise(0)), F.sum

    with_totals = with_group_totals(
        members.filter(may_link),
        "cluster",
        "doc_id",
        core_copies=sum_if(in_core, F.col("copies")),
        core_load=sum_if(in_core, _text_cost()),
        rim_load=sum_if(~in_core & ~is_outlier, _text_cost()),
        aloof_load=sum_if(is_outlier, _text_cost()),
    )
    core_edges = with_totals.filter(in_core).selectExpr(
        "doc_id", "cluster", "core_copies - copies"
    )

    # Parts are numbered by kind: "aloof", "rim", "core". Only "rim" needs same-kind comparisons.
    part_bytes = part_texts * SHORT_TEXT_BYTES
    load_columns = "aloof_load", "rim_load", "core_load"
    outlier_parts, border_parts, core_parts = (
        F.ceil(F.col(name) / part_bytes) for name in load_columns
    )
    id_hash = F.xxhash64("doc_id")
    part = (
        F.when(is_outlier, F.pmod(id_hash, outlier_parts))
        .when(in_core, outlier_parts + border_parts + F.pmod(id_hash, core_parts))
        .otherwise(outlier_parts + F.pmod(id_hash, border_parts))
    )
    end_part = outlier_parts + border_parts + F.when(in_core, 0).otherwise(core_parts)
    candidate_parts = F.sequence(
        F.when(is_outlier, outlier_parts).otherwise(0), end_part - 1
    )
    kind = F.when(is_outlier, "aloof").when(in_core, "core").otherwise("rim")
    candidate_kinds = F.array_append(
        F.array_remove(F.lit(["aloof", "core"]), kind), "rim"
    )
    total_parts = outlier_parts + border_parts + core_parts
    is_wide = (
        total_parts**2 - outlier_parts**2 - core_parts**2
        > UNFILTERED_TILES * total_parts
    )
    partitioned = with_totals.filter("aloof_load + rim_load > 0").withColumns(
        {
            "part": part,
            "others": candidate_parts,
            "kind": kind,
            "meets": candidate_kinds,
            "is_wide": is_wide,
        }
    )
    return _verify_tiles(_replicate_to_tiles(partitioned, forest), forest).union(
        core_edges
    )


def _replicate_to_tiles(members: DataFrame, forest: LshForest) -> DataFrame:
    """Replicate each text once per candidate part, with ``low`` and ``high`` as the tile key."""
    columns = "cluster", "doc_id", "copies", "held", "added", "part"
    replicated = members.filter("NOT is_wide").select(
        *columns, F.explode("others").alias("other")
    )
    wide_members = members.filter("is_wide")
    if not wide_members.isEmpty():
        wide_members = save_table(wide_members.drop("others"))
        candidate_parts = find_candidate_parts(
            wide_members, forest.shingle_words, forest.threshold
        )
        replicated = replicated.union(
            wide_members.join(candidate_parts, "doc_id").select(*columns, "other")
        )
    return replicated.selectExpr(
        "*", "least(part, other) AS low", "greatest(part, other) AS high"
    )


def _verify_tiles(tiles: DataFrame, forest: LshForest) -> DataFrame:
    def verify(tile: pa.Table) -> pa.Table:
        return _verify_tile(tile.sort_by("doc_id"), forest)

    schema = "doc_id long, partner long, links long"
    return tiles.groupBy("cluster", "low", "high").applyInArrow(verify, schema)


def _verify_tile(tile: pa.Table, forest: LshForest) -> pa.Table:
    doc_ids, copies, parts = (
        tile[name].to_numpy() for name in ("doc_id", "copies", "part")
    )
    low = tile["low"][0].as_py()
    high = tile["high"][0].as_py()
    retained, added = (tile[name].combine_chunks() for name in ("held", "added"))
    shingle_sets = reconstruct_shingle_sets(retained, added, forest.shingle_words)
    is_link = shingle_sets.similarities(parts == low, parts == high) >= forest.threshold
    rows, columns = np.nonzero(np.triu(is_link, 1) if low == high else is_link)
    left = np.flatnonzero(parts == low)[rows]
    right = np.flatnonzero(parts == high)[columns]
    link_counts = np.zeros(len(tile), np.int64)
    roots = np.arange(len(tile))
    np.add.at(link_counts, left, copies[right])
    np.add.at(link_counts, right, copies[left])
    while (unmerged := roots[left] != roots[right]).any():
        edge_roots = roots[left[unmerged]], roots[right[unmerged]]
        np.minimum.at(roots, np.maximum(*edge_roots), np.minimum(*edge_roots))
        while (roots != roots[roots]).any():
            roots = roots[roots]
    edges = pa.table(
        {"doc_id": doc_ids, "partner": doc_ids[roots], "links": link_counts}
    )
    return edges.filter(link_counts > 0)
