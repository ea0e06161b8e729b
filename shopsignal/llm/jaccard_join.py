"""Exact Jaccard self-join on word shingles, using signature trees over blocks of documents.

1. Deduplicate documents with identical shingle sets.
2. Prune sets that share too few shingles with the rest of the corpus to have any match.
3. Sort each remaining set's shingles by ascending frequency for prefix filtering. Matching sets
   must share a prefix shingle, so boilerplate, which sorts last, does not generate candidates.
4. Partition the sets into blocks of bounded size, co-locating similar sets. Use
   :mod:`.signature_trees` to self-join each block and join each block pair that could add a link.

Shingles are compared by their 64-bit hashes. No links are lost to sampling or candidate limits.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    sum_by_segment,
    concat_ranges,
    flatten_list_array,
    with_computed_columns,
)
from shopsignal.llm.lookups import join_with_bitmap_filter
from shopsignal.llm.shared_keys import count_shared_keys
from shopsignal.llm.signature_trees import join_sets
from shopsignal.llm.words import GOLDEN_GAMMA, mix64, spaced_words, hash_words
from shopsignal.operators.graphs.components import components_by_min_node
from shopsignal.operators.joins import skew_aware_lookup_join
from shopsignal.storage import Workspace, materialize

# A set is identified by two 64-bit sums over its shingle hashes.
_DIGEST_COLUMNS = ["high", "low"]


@dataclass(frozen=True)
class JoinSettings:
    """Settings for linking documents with shingle Jaccard similarity of at least ``percent`` / 100.

    A block holds about ``block_sets`` sets or ``block_shingles`` shingles, whichever limit is
    reached first. These limits bound task memory and do not affect the result.
    """

    shingle_words: int = 5
    percent: int = 75
    block_sets: int = 512
    block_shingles: int = 400_000

    def __post_init__(self):
        if min(vars(self).values()) < 1 or self.percent > 100:
            raise ValueError(
                f"settings must be positive, and the percentage at most 100: {self}"
            )


def jaccard_components(
    documents_df: DataFrame,
    settings: JoinSettings = JoinSettings(),
    count_links: bool = False,
) -> DataFrame:
    """Return each ``doc_id`` with ``n_shingles`` and ``component_id``, its component's minimum id.

    Text is split on ASCII whitespace and only A-Z are lowercased. A text shorter than a shingle
    produces one shingle. ``count_links`` adds ``n_links``, the number of directly linked documents.
    Counting links is quadratic in the size of a near-duplicate cluster; finding components is not.

    Null, empty and blank texts have no shingles and never link. The similarity threshold is
    inclusive. Rows with the same id are assumed to be the same document and are deduplicated, and
    rows with a null id are dropped. Other columns are ignored.
    """
    texts = documents_df.select(
        F.col("doc_id").cast("bigint").alias("id"), "text"
    ).dropna(subset="id")
    with Workspace(documents_df.sparkSession, "jaccard-join") as workspace:
        metadata_df = workspace.table(_compute_set_metadata(texts, settings))
        distinct_df = workspace.table(
            metadata_df.filter("size > 0")
            .groupBy(*_DIGEST_COLUMNS, "size")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
        )
        candidates_df = workspace.table(
            _find_candidate_sets(distinct_df, texts, settings)
        )
        sets_df = workspace.table(
            _sort_shingles_by_frequency(
                workspace.table(_explode_shingles(candidates_df, texts, settings)),
                settings,
            )
        )
        blocks = workspace.table(
            _assign_blocks(workspace.table(_with_anchors(sets_df)), settings)
        )

        intra_block_df = workspace.table(
            _join_blocks(blocks, None, settings, count_links)
        )
        groups_df = (
            intra_block_df
            if count_links
            else _merge_split_groups(blocks, intra_block_df, settings, workspace)
        )
        pruning_groups_df = (
            blocks.select("id", F.col("block").alias("group"))
            if count_links
            else groups_df
        )
        assignments_df = workspace.table(
            _assign_host_blocks(
                _find_candidate_block_pairs(blocks, pruning_groups_df), blocks, settings
            )
        )
        tiles = workspace.table(_assign_tiles(assignments_df))
        cross_block_df = workspace.table(
            _join_blocks(blocks, tiles, settings, count_links)
        )

        set_results_df = distinct_df.join(
            _resolve_components(groups_df, cross_block_df), "id", "left"
        )
        if count_links:
            link_counts_df = (
                intra_block_df.union(cross_block_df)
                .groupBy("id")
                .agg(F.sum("partners").alias("partners"))
            )
            set_results_df = set_results_df.join(link_counts_df, "id", "left")
        return materialize(
            _map_to_documents(metadata_df, set_results_df), "jaccard-components"
        )


def drop_near_duplicates(
    documents_df: DataFrame, settings: JoinSettings = JoinSettings()
) -> DataFrame:
    """Drop documents that are transitively linked to a smaller id, preserving all columns."""
    duplicates_df = jaccard_components(documents_df, settings).filter(
        "doc_id <> component_id"
    )
    return documents_df.join(
        duplicates_df, documents_df["doc_id"] == duplicates_df["doc_id"], "left_anti"
    )


def compute_shingle_sets(
    texts: pa.Array, shingle_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the offsets and the sorted, distinct shingle hashes of each text."""
    word_offsets, words = spaced_words(pc.ascii_lower(texts))
    word_counts = np.diff(word_offsets)

    # Short texts are padded with empty words to the length of one shingle.
    padded_offsets = lengths_to_offsets(np.maximum(word_counts, shingle_words))
    padded_hashes = np.zeros(padded_offsets[-1] + shingle_words, np.uint64)
    padded_hashes[concat_ranges(padded_offsets[:-1], word_counts)] = hash_words(words)
    hashes = np.zeros(padded_offsets[-1], np.uint64)
    for i in range(shingle_words):
        hashes = hashes * GOLDEN_GAMMA + padded_hashes[i:][: len(hashes)]
    hashes = mix64(hashes)

    shingle_counts = np.where(
        word_counts > 0, np.diff(padded_offsets) - shingle_words + 1, 0
    )
    offsets = lengths_to_offsets(shingle_counts)
    shingles = hashes[concat_ranges(padded_offsets[:-1], shingle_counts)]
    for text_shingles in np.split(shingles, offsets[1:-1]):
        text_shingles.sort()
    is_first_occurrence = np.ones(len(shingles) + 1, bool)
    is_first_occurrence[1:-1] = shingles[1:] != shingles[:-1]
    is_first_occurrence[offsets] = True
    return (
        lengths_to_offsets(is_first_occurrence)[offsets],
        shingles[is_first_occurrence[:-1]],
    )


def _compute_set_metadata(texts: DataFrame, settings: JoinSettings) -> DataFrame:
    def compute_metadata(batch: pa.Array) -> list:
        offsets, shingles = compute_shingle_sets(batch, settings.shingle_words)
        digests = (
            sum_by_segment(values, offsets).view(np.int64)
            for values in (shingles, mix64(shingles))
        )
        return [np.diff(offsets), *digests]

    metadata_schema = "size bigint, high bigint, low bigint"
    metadata_df = with_computed_columns(
        texts, "text", metadata_schema, lambda: compute_metadata
    )
    return metadata_df.drop("text").dropDuplicates(["id"])


def _find_candidate_sets(
    distinct_df: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return the distinct sets that share enough shingles with other sets to possibly match.

    A set's slack is the maximum number of its shingles that a matching set can lack. Each set emits
    its ``2 * slack + 1`` smallest hashes. Two matching sets then both emit at least their
    ``s + 1`` smallest common hashes, where ``s`` is the smaller slack.
    """
    slack_percent = 100 - settings.percent

    def get_smallest_hashes(batch: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        offsets, shingles = compute_shingle_sets(batch, settings.shingle_words)
        sizes = np.diff(offsets)
        prefix_lengths = np.minimum(sizes, 2 * (sizes * slack_percent // 100) + 1)
        return lengths_to_offsets(prefix_lengths), mix64(
            shingles[concat_ranges(offsets[:-1], prefix_lengths)]
        )

    estimated_key_count = (
        (distinct_df.agg(F.sum("size")).first()[0] or 0)
        * min(100, 2 * slack_percent + 1)
        // 100
    )
    representatives_df = texts.join(distinct_df, "id", "left_semi").toDF("id", "source")
    min_match_size = f"(size * {settings.percent} + 99) DIV 100"
    return (
        distinct_df.join(
            count_shared_keys(
                representatives_df, get_smallest_hashes, estimated_key_count
            ),
            "id",
        )
        .filter(f"shared > ({min_match_size}) * {slack_percent} DIV 100")
        .select("id", "size", "copies")
    )


def _explode_shingles(
    candidates_df: DataFrame, texts: DataFrame, settings: JoinSettings
) -> DataFrame:
    def compute_shingles(batch: pa.Array) -> list:
        offsets, shingles = compute_shingle_sets(batch, settings.shingle_words)
        return [to_list_array(offsets, shingles.view(np.int64))]

    candidate_texts_df = join_with_bitmap_filter(
        texts, candidates_df, "id"
    ).dropDuplicates(["id"])
    shingled_df = with_computed_columns(
        candidate_texts_df, "text", "shingles array<bigint>", lambda: compute_shingles
    )
    return shingled_df.select(
        *candidates_df.columns, F.explode("shingles").alias("shingle")
    )


def _sort_shingles_by_frequency(
    postings_df: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Return each set's shared ``shingles``, rarest first, and the ``prefix`` used for filtering."""
    frequencies_df = postings_df.groupBy("shingle").count().filter("count > 1")
    sorted_shingles = F.sort_array(F.collect_list(F.struct("count", "shingle")))[
        "shingle"
    ]
    min_overlap = F.expr(f"(size * {settings.percent} + 99) DIV 100")
    return (
        skew_aware_lookup_join(postings_df, frequencies_df, ["shingle"], "inner")
        .repartition("id")
        .groupBy("id", "size", "copies")
        .agg(sorted_shingles.alias("shingles"))
        .filter(F.size("shingles") >= min_overlap)
        .withColumn(
            "prefix", F.slice("shingles", 1, F.size("shingles") - min_overlap + 1)
        )
    )


def _with_anchors(sets_df: DataFrame) -> DataFrame:
    """Add the blocking key ``anchor``: the minimum id among sets with an overlapping prefix.

    Near-duplicates usually have the same anchor.
    """
    postings_df = sets_df.select("id", F.explode("prefix").alias("shingle"))
    min_ids_df = postings_df.groupBy("shingle").agg(F.min("id").alias("anchor"))
    anchor_candidates_df = skew_aware_lookup_join(
        postings_df, min_ids_df, ["shingle"], "inner"
    )
    return sets_df.join(
        anchor_candidates_df.groupBy("id").agg(F.min("anchor").alias("anchor")), "id"
    )


def _assign_blocks(sets_df: DataFrame, settings: JoinSettings) -> DataFrame:
    """Add ``block``, salting each anchor into as many ``parts`` as the block size limits require."""
    salt_counts_df = sets_df.groupBy("anchor").agg(
        F.ceil(_block_fill_ratio(settings)).alias("parts")
    )
    salted_df = skew_aware_lookup_join(
        sets_df, salt_counts_df.filter("parts > 1"), ["anchor"]
    ).fillna({"parts": 1})
    return salted_df.withColumn(
        "block", F.xxhash64("anchor", F.pmod(F.xxhash64("id"), "parts"))
    )


def _block_fill_ratio(settings: JoinSettings) -> Column:
    return F.greatest(
        F.count("*") / settings.block_sets, F.sum("size") / settings.block_shingles
    )


def _join_blocks(
    blocks: DataFrame,
    tiles: DataFrame | None,
    settings: JoinSettings,
    count_links: bool,
) -> DataFrame:
    """Join each tile's ``host`` block to its other blocks, or self-join blocks if ``tiles`` is None.

    Return one row per set and tile, with the minimum id of its ``group`` in that tile and its link
    count, ``partners``.
    """
    if tiles is None:
        tiled_df = blocks.withColumns({"host": F.col("block"), "tile": F.lit(0)})
    else:
        tiled_df = blocks.join(tiles, "block")
    is_right = (F.col("block") != F.col("host")).alias("is_right")
    return (
        tiled_df.select("host", "tile", is_right, "id", "size", "copies", "shingles")
        .groupBy("host", "tile")
        .applyInArrow(
            lambda tile: _join_tile(tile, settings.percent, count_links),
            "id bigint, group bigint, partners bigint",
        )
    )


def _join_tile(tile: pa.Table, percent: int, count_links: bool) -> pa.Table:
    tile = tile.sort_by([("is_right", "ascending"), ("size", "ascending")])
    ids, sizes, copies = (tile[name].to_numpy() for name in ("id", "size", "copies"))
    left_count = len(ids) - int(tile["is_right"].to_numpy().sum())
    offsets, shingles = flatten_list_array(tile["shingles"].combine_chunks())
    weights = copies if count_links else None
    join_result = join_sets(offsets, shingles, sizes, left_count, percent, weights)
    min_ids = ids.copy()
    np.minimum.at(min_ids, join_result.group, ids)
    return pa.table(
        {
            "id": ids,
            "group": min_ids[join_result.group],
            "partners": join_result.partners,
        }
    )


def _merge_split_groups(
    blocks: DataFrame,
    groups_df: DataFrame,
    settings: JoinSettings,
    workspace: Workspace,
) -> DataFrame:
    """Merge groups across the blocks of a skewed anchor by joining one representative per group.

    Repeat while each iteration at least halves the sets in salted blocks. A large near-duplicate
    cluster is then known to be connected, so its blocks do not need to be joined pairwise.
    """
    salted_df = blocks.filter("parts > 1")
    while num_sets := salted_df.count():
        representatives_df = salted_df.join(
            groups_df.filter("id = group"), "id", "left_semi"
        )
        representatives_df = workspace.table(
            _assign_blocks(representatives_df.drop("parts", "block"), settings)
        )
        merged_df = _join_blocks(representatives_df, None, settings, False).select(
            "id", "group"
        )
        remapped_df = groups_df.join(merged_df.toDF("group", "merged"), "group", "left")
        groups_df = workspace.table(
            remapped_df.select("id", F.coalesce("merged", "group").alias("group"))
        )
        salted_df = representatives_df.filter("parts > 1")
        if 2 * salted_df.count() > num_sets:
            break
    return groups_df


def _find_candidate_block_pairs(blocks: DataFrame, groups_df: DataFrame) -> DataFrame:
    """Return the block pairs in which sets from different groups share a prefix shingle.

    For each shingle, a block's ``group`` is null unless all its sets with that prefix shingle are
    in the same group. Blocks in the most frequent group cannot add new links to each other, so that
    shingle never pairs them.
    """
    single_group = F.when(F.min("group") == F.max("group"), F.min("group"))
    postings_df = (
        blocks.join(groups_df, "id")
        .withColumn("shingle", F.explode("prefix"))
        .groupBy("shingle", "block")
        .agg(single_group.alias("group"))
    )
    counts_by_shingle = (
        postings_df.groupBy("shingle", "group").count().groupBy("shingle")
    )
    shingle_stats_df = counts_by_shingle.agg(
        F.max(F.struct(F.isnotnull("group"), "count", "group"))["group"].alias(
            "commonest"
        ),
        F.sum("count").alias("blocks"),
    )
    minority_df = skew_aware_lookup_join(
        postings_df, shingle_stats_df.filter("blocks > 1"), ["shingle"], "inner"
    )
    minority_df = minority_df.filter("group IS NULL OR group <> commonest").select(
        postings_df.columns
    )
    return (
        skew_aware_lookup_join(
            postings_df,
            minority_df.toDF("shingle", "minor_block", "minor_group"),
            ["shingle"],
            "inner",
        )
        .filter("block <> minor_block AND (group = minor_group) IS NOT TRUE")
        .select(F.least("block", "minor_block"), F.greatest("block", "minor_block"))
        .toDF("one", "other")
        .distinct()
    )


def _assign_host_blocks(
    pairs_df: DataFrame, blocks: DataFrame, settings: JoinSettings
) -> DataFrame:
    """Make the block with the higher fill ratio each pair's ``host``, and the other its ``block``."""
    fill_ratios_df = blocks.groupBy("block").agg(
        F.struct(_block_fill_ratio(settings).alias("fill"), "block")
    )
    for side in pairs_df.columns:
        pairs_df = skew_aware_lookup_join(
            pairs_df, fill_ratios_df.toDF(side, f"of_{side}"), [side], "inner"
        )
    larger = F.greatest("of_one", "of_other")
    smaller = F.least("of_one", "of_other")
    return pairs_df.select(larger["block"], smaller["block"], smaller["fill"]).toDF(
        "host", "block", "fill"
    )


def _assign_tiles(assignments_df: DataFrame) -> DataFrame:
    """Bucket the blocks paired with each host, with about one full block of data per ``tile``.

    This replicates the host once per tile instead of once per paired block.
    """
    tile_counts_df = assignments_df.groupBy("host").agg(
        F.ceil(F.sum("fill")).alias("tiles")
    )
    tile_id = F.pmod(F.xxhash64("block"), "tiles").alias("tile")
    exploded_blocks = F.explode(F.array("host", "block")).alias("block")
    return (
        skew_aware_lookup_join(assignments_df, tile_counts_df, ["host"], "inner")
        .select("host", tile_id, exploded_blocks)
        .distinct()
    )


def _resolve_components(groups_df: DataFrame, cross_block_df: DataFrame) -> DataFrame:
    """Return each set's connected ``component`` by merging groups along cross-block links."""
    groups_df = groups_df.select("id", "group")
    edges_df = (
        cross_block_df.filter("id <> group")
        .join(groups_df.toDF("id", "source"), "id")
        .join(groups_df.toDF("group", "target"), "group")
    )
    merged_df = groups_df.join(
        components_by_min_node(edges_df).toDF("group", "merged"), "group", "left"
    )
    return merged_df.select("id", F.coalesce("merged", "group").alias("component"))


def _map_to_documents(metadata_df: DataFrame, set_results_df: DataFrame) -> DataFrame:
    joined_df = metadata_df.join(
        set_results_df.withColumnRenamed("id", "first"),
        [*_DIGEST_COLUMNS, "size"],
        "left",
    )
    columns = [
        F.col("id").alias("doc_id"),
        F.col("size").alias("n_shingles"),
        F.coalesce("component", "first", "id").alias("component_id"),
    ]
    if "partners" in set_results_df.columns:
        columns.append(
            F.expr("coalesce(copies - 1, 0) + coalesce(partners, 0) AS n_links")
        )
    return joined_df.select(columns)
