"""Near-duplicate detection for embeddings using sorted random-projection LSH.

In each pass, a vector's signature is the concatenated sign bits of its random projections. Similar
vectors agree on most bits, so sorting by signature places them near each other. Each vector is
compared with a bounded window of the following rows, and the verified pairs from all passes are
merged into connected components. See Charikar, "Similarity estimation techniques from rounding
algorithms", 2002.

The passes shuffle int8-quantized vectors along with their quantization error. By the triangle
inequality, this is enough to classify all pairs except those very near the threshold, so only those
pairs need their full-precision vectors fetched.

In dense regions, similar vectors saturate the windows and pairs can be missed. Each pass therefore
estimates, per vector, the probability that a neighbour fell outside its window. Vectors whose miss
probability is still too high get more passes, or an all-pairs comparison if it shuffles fewer rows.

A large duplicate cluster does not fit in a window, so a final step counts the links within each
component exactly. Vectors close to their component's centroid link without pairwise comparison.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import batched, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shopsignal.llm.batches import (
    Kernel,
    to_list_array,
    offsets_to_segment_ids,
    sum_by_segment,
    flatten_list_array,
    with_computed_columns,
)
from shopsignal.llm.forests import union_groups
from shopsignal.llm.lookups import join_with_bitmap_filter
from shopsignal.operators.graphs.components import components_by_min_node
from shopsignal.operators.joins import skew_aware_lookup_join, union_by_name
from shopsignal.operators.timeline import Timeline, sum_before
from shopsignal.storage import Workspace, materialize

SIGNATURE_BITS = 62

# Number of rows in a chunk whose windows are compared in one matrix multiplication.
STRIP_ROWS = 64

# Number of coordinates per block in the all-pairs comparison. A task holds two such blocks.
CROWD_BLOCK_VALUES = 2**19

# Prevents floating-point error from classifying a vector just outside the core as inside it.
CORE_MARGIN = 1e-9

# Added to the quantization error to allow for floating-point error.
ROUNDING_MARGIN = 1e-6

# A vector is identified by two 64-bit hashes of its label and coordinates.
_DIGEST_COLUMNS = ["high", "low"]

_WINDOW_MATCH_SCHEMA = (
    "chunk bigint, rank bigint, pass int, id bigint, partner bigint, in_doubt boolean"
)

_NORMAL_POINTS = np.linspace(0, 8, 801)
_NORMAL_CDF = np.array(
    [math.erfc(-point / math.sqrt(2)) / 2 for point in _NORMAL_POINTS]
)


@dataclass(frozen=True)
class EmbeddingDedupSettings:
    """Settings for linking vectors whose cosine similarity is at least ``threshold``.

    Each vector is compared with the next ``window`` rows in signature order. Enough passes are run
    to miss a pair at the threshold with probability at most about ``miss_chance``, regardless of
    local density. More similar pairs are missed far less often. ``block_rows`` bounds the vectors
    per task during LSH passes and link counting, and ``passes_per_sort`` bounds disk usage. Neither
    affects the result.
    """

    threshold: float = 0.98
    window: int = 128
    miss_chance: float = 1e-4
    block_rows: int = 512
    passes_per_sort: int = 4
    seed: int = 0

    def __post_init__(self):
        is_valid = 0 < self.threshold < 1 and 0 < self.miss_chance < 1
        if not is_valid or not 1 <= self.window <= self.block_rows:
            raise ValueError(
                f"chances must be between 0 and 1, and a window fit a block: {self}"
            )
        if self.passes_per_sort < 1:
            raise ValueError(f"a sort must hold at least one pass: {self}")

    def passes(self, rows: int) -> int:
        """Return the passes required for ``rows`` uniformly distributed, comparable vectors."""
        prefix_bits = 1 + math.log2(max(1, rows / self.window))
        collision_prob = (1 - math.acos(self.threshold) / math.pi) ** prefix_bits
        return math.ceil(math.log(self.miss_chance) / math.log1p(-collision_prob))


def dedup_embeddings(
    embeddings_df: DataFrame,
    settings: EmbeddingDedupSettings = EmbeddingDedupSettings(),
) -> DataFrame:
    """Return one row per ``vec_id`` with ``n_links``, ``component_id`` and a ``kept`` flag.

    Two ``embedding`` values link if they have the same ``label`` and dimension, and their cosine
    similarity in double precision is at least the threshold. Each component is identified by its
    minimum id, which is the row marked as kept.

    Rows with a null label never link, nor do vectors that are null, empty, all zero or contain a
    null or non-finite value. Identical vectors with different ids link. Rows are deduplicated by
    id, and rows with a null id are dropped. Other columns are ignored.
    """
    with Workspace(embeddings_df.sparkSession, "embedding-dedup") as workspace:
        digests_df, distinct_df = _group_exact_duplicates(embeddings_df, workspace)
        edges_df, dense_df = _run_lsh_passes(distinct_df, settings, workspace)
        components_df = components_by_min_node(edges_df)
        if dense_edge_dfs := _find_dense_region_edges(
            dense_df, components_df, settings, workspace
        ):
            components_df = components_by_min_node(
                union_by_name(edges_df, *dense_edge_dfs)
            )
        linked_df = distinct_df.join(
            components_df.withColumnRenamed("node", "id"), "id"
        )
        normalized_df = with_computed_columns(
            linked_df, "vector", "unit array<double>", lambda: _normalize_kernel
        )
        neighbour_counts_df = _count_neighbours(
            workspace.table(normalized_df.drop("vector")), settings, workspace
        )
        with_counts_df = distinct_df.join(neighbour_counts_df, "id", "left")

        component_id = F.coalesce("component", "id", "vec_id")
        result_df = digests_df.join(with_counts_df, _DIGEST_COLUMNS, "left").select(
            "vec_id",
            F.expr("coalesce(reach, copies, 1) - 1").alias("n_links"),
            component_id.alias("component_id"),
            (component_id == F.col("vec_id")).alias("kept"),
        )
        return materialize(result_df, "embedding-components")


def _group_exact_duplicates(
    embeddings_df: DataFrame, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the digest of every ``vec_id``, and one row per distinct valid vector and label.

    Each distinct row has its minimum ``id``, its number of ``copies``, its ``vector`` and its
    ``space``, a blocking key made of the dimension and label.
    """
    is_float32 = embeddings_df.select("embedding").dtypes[0][1] == "array<float>"
    typed_df = embeddings_df.select(
        F.col("vec_id").cast("bigint"),
        F.col("label").cast("string"),
        F.col("embedding")
        .cast("array<float>" if is_float32 else "array<double>")
        .alias("vector"),
    )
    is_finite = F.forall("vector", lambda value: F.abs(value) < math.inf)
    is_valid = is_finite & F.exists("vector", lambda value: value != 0)
    space = F.when(is_valid, F.concat(F.array_size("vector"), F.lit(":"), "label"))
    hash_namespace = F.coalesce("space", F.col("vec_id").cast("string"))
    hashed_df = workspace.table(
        typed_df.dropna(subset="vec_id")
        .dropDuplicates(["vec_id"])
        .select("vec_id", "vector", space.alias("space"))
        .withColumns(
            {
                name: F.xxhash64(F.lit(name), hash_namespace, "vector")
                for name in _DIGEST_COLUMNS
            }
        )
    )
    digests_df = workspace.table(hashed_df.select("vec_id", *_DIGEST_COLUMNS))
    distinct_df = workspace.table(
        hashed_df.filter(F.isnotnull("space"))
        .groupBy(_DIGEST_COLUMNS)
        .agg(
            F.min("vec_id").alias("id"),
            F.count("*").alias("copies"),
            *(F.first(name).alias(name) for name in ("space", "vector")),
        )
    )
    workspace.release(hashed_df)
    return digests_df, distinct_df


def _l2_normalize(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale finite, non-zero vectors to unit length and return their offsets and flat values."""
    offsets, values = flatten_list_array(vectors)
    scaled = _scale_by_max_abs(values.astype(np.float64), offsets)
    return (
        offsets,
        scaled
        / np.sqrt(sum_by_segment(scaled**2, offsets))[offsets_to_segment_ids(offsets)],
    )


def _scale_by_max_abs(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    return (
        values
        / np.maximum.reduceat(np.abs(values), offsets[:-1])[
            offsets_to_segment_ids(offsets)
        ]
    )


def _to_unit_matrix(vectors: pa.Array) -> np.ndarray:
    return _l2_normalize(vectors)[1].reshape(len(vectors), -1)


def _normalize_kernel(vectors: pa.Array) -> list:
    return [to_list_array(*_l2_normalize(vectors))]


def _quantize_to_bytes(vectors: pa.Array) -> list:
    """Return int8-quantized vectors and their L2 quantization errors after normalization."""
    offsets, normalized = _l2_normalize(vectors)
    quantized = to_list_array(
        offsets, np.rint(_scale_by_max_abs(normalized, offsets) * 127).astype(np.int8)
    )
    errors = np.sqrt(
        sum_by_segment((normalized - _l2_normalize(quantized)[1]) ** 2, offsets)
    )
    return [quantized, np.float32(errors + ROUNDING_MARGIN)]


def _run_lsh_passes(
    distinct_df: DataFrame, settings: EmbeddingDedupSettings, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return the edges found by LSH and the vectors that still need an all-pairs comparison.

    A vector is excluded from later passes once its estimated miss probability meets the target.
    That covers every pair it belongs to, so the remaining vectors are only compared to each other.
    """
    target_log_miss = math.log(settings.miss_chance)
    completed_passes = 0
    active_df = distinct_df.withColumn("log_miss", F.lit(0.0))
    edge_dfs = []
    dense_id_dfs = []
    while (max_size := _max_space_size(active_df)) or not completed_passes:
        passes = range(completed_passes, completed_passes + settings.passes(max_size))
        edges_df, log_miss_df = _find_window_edges(
            active_df.drop("log_miss"), passes, settings, workspace
        )
        edge_dfs.append(edges_df)
        completed_passes = passes.stop

        total_log_miss_df = _sum_log_miss_probs(
            union_by_name(active_df.select("id", "log_miss"), log_miss_df)
        )
        pending_df = total_log_miss_df.filter(F.col("log_miss") > target_log_miss).join(
            distinct_df.select("id", "space", _block_fraction().alias("share")), "id"
        )
        pending_df = workspace.table(pending_df)
        # An all-pairs comparison shuffles each row once per block; LSH shuffles it once per pass.
        log_miss_per_pass = F.avg("log_miss") / completed_passes
        strategy_df = pending_df.groupBy("space").agg(
            (F.sum("share") * log_miss_per_pass < target_log_miss).alias("passes_pay")
        )
        with_strategy_df = skew_aware_lookup_join(
            pending_df, strategy_df, ["space"], "inner"
        )
        active_df = distinct_df.join(
            with_strategy_df.filter("passes_pay").select("id", "log_miss"), "id"
        )
        dense_id_dfs.append(with_strategy_df.filter("NOT passes_pay").select("id"))
    return union_by_name(*edge_dfs), distinct_df.join(
        union_by_name(*dense_id_dfs), "id"
    )


def _max_space_size(distinct_df: DataFrame) -> int:
    return distinct_df.groupBy("space").count().agg(F.max("count")).first()[0] or 0


def _block_fraction() -> Column:
    return F.array_size("vector") / CROWD_BLOCK_VALUES


def _sum_log_miss_probs(log_miss_df: DataFrame) -> DataFrame:
    return log_miss_df.groupBy("id").agg(F.sum("log_miss").alias("log_miss"))


def _find_window_edges(
    distinct_df: DataFrame,
    pass_numbers: range,
    settings: EmbeddingDedupSettings,
    workspace: Workspace,
) -> tuple[DataFrame, DataFrame]:
    """Run the given passes and return edges spanning the window matches, and ``log_miss`` terms."""
    exact_df = distinct_df.select("id", "space", "vector", F.lit(0.0).alias("error"))
    quantized_schema = "vector array<tinyint>, error float"
    quantized_df = workspace.table(
        with_computed_columns(
            exact_df, "vector", quantized_schema, lambda: _quantize_to_bytes
        )
    )

    def group_by_chunk(rows: DataFrame, *extra_columns: str):
        return rows.select(
            "chunk", "rank", "pass", *exact_df.columns, *extra_columns
        ).groupBy("chunk")

    def compare_chunk(chunk: pa.Table) -> pa.Table:
        return _compare_windows(chunk.sort_by("rank"), settings)

    def compare_chunk_with_log_miss(chunk: pa.Table) -> pa.Table:
        chunk = chunk.sort_by("rank")
        log_miss = pa.array(_estimate_log_miss_probs(chunk, settings), pa.float32())
        return _compare_windows(chunk, settings).append_column("log_miss", log_miss)

    edge_dfs, log_miss_dfs = [], []
    for passes in batched(pass_numbers, settings.passes_per_sort):
        with Workspace(distinct_df.sparkSession, "projection-passes") as sort_workspace:
            chunks = group_by_chunk(
                _sort_into_chunks(
                    distinct_df, quantized_df, passes, settings, sort_workspace
                ),
                "signature",
            )
            results_df = chunks.applyInArrow(
                compare_chunk_with_log_miss, f"{_WINDOW_MATCH_SCHEMA}, log_miss float"
            )
            results_df = sort_workspace.table(results_df)
            matches_df = results_df.drop("log_miss")
            ambiguous_chunks = group_by_chunk(
                join_with_bitmap_filter(exact_df, matches_df.filter("in_doubt"), "id")
            )
            verified_df = ambiguous_chunks.applyInArrow(
                compare_chunk, _WINDOW_MATCH_SCHEMA
            )
            edges_df = (
                union_by_name(matches_df, verified_df)
                .filter("id <> partner")
                .select("id", "partner")
            )
            edge_dfs.append(
                workspace.table(edges_df.toDF("source", "target").distinct())
            )
            # A row near a chunk boundary has its window split across two chunks.
            per_pass_df = results_df.groupBy("id", "pass").agg(
                F.max("log_miss").alias("log_miss")
            )
            log_miss_dfs.append(workspace.table(_sum_log_miss_probs(per_pass_df)))
    workspace.release(quantized_df)
    return union_by_name(*edge_dfs), union_by_name(*log_miss_dfs)


def _sort_into_chunks(
    distinct_df: DataFrame,
    quantized_df: DataFrame,
    passes: Sequence[int],
    settings: EmbeddingDedupSettings,
    workspace: Workspace,
) -> DataFrame:
    """Return the quantized vectors once per pass, with their global sort ``rank`` and ``chunk``.

    Each chunk overlaps the next by one window, so chunk boundaries do not affect the comparisons.
    """
    kernel_factory = partial(_make_signature_kernel, passes, settings.seed)
    signatures_df = workspace.table(
        with_computed_columns(
            distinct_df, "vector", "signatures array<bigint>", kernel_factory
        )
        .select(
            "id",
            F.xxhash64("space").alias("space_hash"),
            F.posexplode("signatures").alias("pass", "signature"),
        )
        .withColumn("pass", F.lit(list(passes))[F.col("pass")])
    )
    timeline = Timeline.of(signatures_df, [], ["pass", "space_hash", "signature", "id"])
    primary_chunk, overlap_chunk = (
        f"(rank - {offset}) DIV {settings.block_rows}"
        for offset in (0, settings.window)
    )
    ranked_df = timeline.scan(rank=sum_before(F.lit(1))).rows.join(quantized_df, "id")
    return ranked_df.withColumn(
        "chunk", F.expr(f"explode(sequence({overlap_chunk}, {primary_chunk}))")
    )


def _make_signature_kernel(passes: Sequence[int], seed: int) -> Kernel:
    bit_weights = 2 ** np.arange(SIGNATURE_BITS)[::-1]

    def compute_signatures(vectors: pa.Array) -> list:
        dims = pc.list_value_length(vectors).to_numpy()
        signatures = np.zeros((len(vectors), len(passes)), np.int64)
        for dim in np.unique(dims):
            unit_vectors = _to_unit_matrix(vectors.filter(dims == dim))
            for i, pass_number in enumerate(passes):
                hyperplanes = _random_hyperplanes(seed, pass_number, dim)
                signatures[dims == dim, i] = (
                    unit_vectors @ hyperplanes > 0
                ) @ bit_weights
        return [
            to_list_array(np.arange(len(vectors) + 1) * len(passes), signatures.ravel())
        ]

    return compute_signatures


def _random_hyperplanes(seed: int, number: int, dim: int) -> np.ndarray:
    return np.random.default_rng([seed, number]).normal(size=(dim, SIGNATURE_BITS))


def _iter_sorted_runs(chunk: pa.Table) -> Iterator[tuple[int, int, np.ndarray]]:
    """Yield the bounds and unit vectors of each run of sorted rows with the same pass and space."""
    passes, spaces = (chunk[name].to_numpy() for name in ("pass", "space"))
    is_boundary = (spaces[1:] != spaces[:-1]) | (passes[1:] != passes[:-1])
    for start, end in pairwise([0, *(np.flatnonzero(is_boundary) + 1), len(chunk)]):
        yield start, end, _to_unit_matrix(chunk["vector"][start:end].combine_chunks())


def _estimate_log_miss_probs(
    chunk: pa.Table, settings: EmbeddingDedupSettings
) -> np.ndarray:
    """Estimate each sorted row's log probability of missing a neighbour at the threshold.

    A neighbour is inside the window if it shares a longer signature prefix with the row than the
    rows one window away do. Its projection is modelled as the row's projection, scaled down, plus
    Gaussian noise, which gives the probability that each bit matches.
    """
    signatures = chunk["signature"].to_numpy()
    window = settings.window
    cotangent = 1 / math.tan(math.acos(settings.threshold))
    bit_weights = 2 ** np.arange(SIGNATURE_BITS)
    collision_probs = np.zeros(len(chunk))
    for start, end, unit_vectors in _iter_sorted_runs(chunk):
        run_signatures = signatures[start:end]
        required_bits = np.zeros(end - start, int)
        suffix_bits = np.searchsorted(
            bit_weights, run_signatures[window:] ^ run_signatures[:-window], "right"
        )
        prefix_bits = SIGNATURE_BITS - suffix_bits + 1
        required_bits[window:] = prefix_bits
        required_bits[:-window] = np.maximum(required_bits[:-window], prefix_bits)

        hyperplanes = _random_hyperplanes(
            settings.seed, chunk["pass"][start].as_py(), unit_vectors.shape[1]
        )
        z_scores = (
            np.abs(unit_vectors @ hyperplanes[:, : required_bits.max()]) * cotangent
        )
        bit_match_probs = np.interp(z_scores, _NORMAL_POINTS, _NORMAL_CDF)
        in_prefix = np.arange(bit_match_probs.shape[1]) < required_bits[:, None]
        collision_probs[start:end] = bit_match_probs.prod(axis=1, where=in_prefix) * (
            required_bits <= SIGNATURE_BITS
        )
    return np.log(np.maximum(1 - collision_probs, np.finfo(float).tiny))


def _compare_windows(chunk: pa.Table, settings: EmbeddingDedupSettings) -> pa.Table:
    """Group sorted rows by confirmed matches and return each row's representative as ``partner``.

    An unmatched row is its own partner. A row is flagged ``in_doubt`` if quantization ``error``
    makes a match with a row in another group ambiguous.
    """
    group_ids = np.arange(len(chunk))
    ambiguous_batches = []
    for left_rows, right_rows, is_confirmed in _iter_candidate_pairs(chunk, settings):
        rows, starts = np.unique(left_rows[is_confirmed], return_index=True)
        for row, neighbours in zip(
            rows, np.split(right_rows[is_confirmed], starts[1:])
        ):
            union_groups(group_ids, row, neighbours)
        ambiguous_batches.append(np.stack([left_rows, right_rows])[:, ~is_confirmed])

    pairs = np.hstack(ambiguous_batches)
    is_ambiguous = np.zeros(len(chunk), bool)
    is_ambiguous[pairs[:, group_ids[pairs[0]] != group_ids[pairs[1]]]] = True
    ids = chunk["id"].to_numpy()
    key_columns = {name: chunk[name] for name in ("chunk", "rank", "pass", "id")}
    return pa.table(
        {**key_columns, "partner": ids[group_ids], "in_doubt": is_ambiguous}
    )


def _iter_candidate_pairs(
    chunk: pa.Table, settings: EmbeddingDedupSettings
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield batches of candidate row pairs within a window, with a mask of confirmed matches."""
    ranks, errors = (chunk[name].to_numpy() for name in ("rank", "error"))
    distance_threshold = math.sqrt(2 - 2 * settings.threshold)
    for run_start, run_end, unit_vectors in _iter_sorted_runs(chunk):
        # Upper bound on the cosine error for a pair at the threshold.
        max_distance_error = 2 * float(errors[run_start:run_end].max())
        tolerance = max_distance_error * (distance_threshold + max_distance_error / 2)
        for start in range(run_start, run_end, STRIP_ROWS):
            window_vectors = unit_vectors[start - run_start :][
                : STRIP_ROWS + settings.window
            ]
            cosines = window_vectors[:STRIP_ROWS] @ window_vectors.T
            left_rows, right_rows = np.nonzero(
                np.triu(cosines >= settings.threshold - tolerance, 1)
            )
            in_window = (
                ranks[start + right_rows] - ranks[start + left_rows] <= settings.window
            )
            left_rows = left_rows[in_window]
            right_rows = right_rows[in_window]
            yield start + left_rows, start + right_rows, cosines[
                left_rows, right_rows
            ] >= settings.threshold + tolerance


def _find_dense_region_edges(
    dense_df: DataFrame,
    components_df: DataFrame,
    settings: EmbeddingDedupSettings,
    workspace: Workspace,
) -> list[DataFrame]:
    """Return edge DataFrames connecting all components that are linked by vectors in ``dense_df``.

    Vectors are salted into blocks, and pairs of blocks are compared as tiles. A large component
    gets dedicated blocks, which need no comparison with each other. Tiles are processed in batches
    to bound disk usage.
    """
    labelled_df = dense_df.join(
        components_df.withColumnRenamed("node", "id"), "id", "left"
    )
    component = F.coalesce("component", "id").alias("component")
    labelled_df = workspace.table(
        labelled_df.select("id", "space", "vector", component)
    )
    if labelled_df.isEmpty():
        return []

    num_blocks = F.sum(_block_fraction()).alias("blocks")
    large_components_df = (
        labelled_df.groupBy("component").agg(num_blocks).filter("blocks >= 0.25")
    )
    owners_df = large_components_df.select(
        "component", F.col("component").cast("string").alias("owner")
    )
    with_owner_df = skew_aware_lookup_join(
        labelled_df, owners_df, ["component"], "left"
    ).fillna({"owner": ""})
    block_counts_df = with_owner_df.groupBy("space", "owner").agg(num_blocks)
    block_key = F.expr("concat_ws(':', owner, pmod(xxhash64(id), ceil(blocks)), space)")
    salted_df = skew_aware_lookup_join(
        with_owner_df, block_counts_df, ["space", "owner"], "inner"
    ).withColumn("block", block_key)
    salted_df = workspace.table(salted_df)
    workspace.release(labelled_df)

    tiles_df = workspace.table(_build_tiles(salted_df, settings.threshold, workspace))
    replication_factor = (
        tiles_df.agg(F.try_divide(F.count("*"), F.count_distinct("block"))).first()[0]
        or 0
    )
    num_batches = math.ceil(replication_factor / settings.passes_per_sort)
    edge_dfs = []
    for batch_index in range(num_batches):
        edges_df = (
            salted_df.join(
                tiles_df.filter(
                    F.pmod(F.xxhash64("tile"), F.lit(num_batches)) == batch_index
                ),
                "block",
            )
            .select("tile", "is_first", "component", "vector")
            .groupBy("tile")
            .applyInArrow(
                lambda tile: _find_tile_edges(tile, settings.threshold),
                "source bigint, target bigint",
            )
        )
        edge_dfs.append(workspace.table(edges_df.distinct()))
    workspace.release(salted_df)
    return [edges_df for edges_df in edge_dfs if not edges_df.isEmpty()]


def _build_tiles(
    salted_df: DataFrame, threshold: float, workspace: Workspace
) -> DataFrame:
    """Return the one or two blocks of each ``tile``, pruning block pairs too far apart to match."""
    sphere_schema = (
        "space string, owner string, block string, centre array<double>, radius double"
    )
    spheres_df = workspace.table(
        salted_df.groupBy("block").applyInArrow(_compute_bounding_sphere, sphere_schema)
    )
    squared_diffs = F.zip_with("a.centre", "b.centre", lambda a, b: (a - b) * (a - b))
    distance = F.sqrt(F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x))
    max_distance = (
        F.expr("a.radius + b.radius") + math.sqrt(2 - 2 * threshold) + ROUNDING_MARGIN
    )
    tiles_df = (
        spheres_df.alias("a")
        .join(spheres_df.alias("b"), "space")
        .filter("a.block <= b.block AND (a.owner = '' OR a.owner <> b.owner)")
        .filter(distance <= max_distance)
        .select(F.array_distinct(F.array("a.block", "b.block")).alias("blocks"))
    )
    return (
        workspace.table(tiles_df.withColumn("tile", F.monotonically_increasing_id()))
        .select("tile", F.posexplode("blocks").alias("side", "block"))
        .selectExpr("tile", "block", "side = 0 AS is_first")
    )


def _compute_bounding_sphere(block: pa.Table) -> pa.Table:
    unit_vectors = _to_unit_matrix(block["vector"].combine_chunks())
    centroid = unit_vectors.mean(axis=0)
    radius = np.linalg.norm(unit_vectors - centroid, axis=1).max()
    key_columns = {name: block[name][:1] for name in ("space", "owner", "block")}
    return pa.table({**key_columns, "centre": [centroid], "radius": [radius]})


def _find_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Return edges connecting the components that match across two blocks, or within one block."""
    unit_vectors = _to_unit_matrix(tile["vector"].combine_chunks())
    is_left = tile["is_first"].to_numpy()
    is_right = is_left if is_left.all() else ~is_left
    component_ids, codes = np.unique(tile["component"].to_numpy(), return_inverse=True)
    left_vectors = unit_vectors[is_left]
    right_vectors_t = np.ascontiguousarray(unit_vectors[is_right].T)
    left_codes = codes[is_left]
    right_codes = codes[is_right]
    group_ids = np.arange(len(component_ids))
    for start in range(0, len(left_vectors), STRIP_ROWS):
        is_match = (
            left_vectors[start : start + STRIP_ROWS] @ right_vectors_t >= threshold
        )
        for row in np.flatnonzero(is_match.any(axis=1)):
            union_groups(group_ids, left_codes[start + row], right_codes[is_match[row]])
    return pa.table(
        {"source": component_ids, "target": component_ids[group_ids]}
    ).filter(component_ids != component_ids[group_ids])


def _count_neighbours(
    linked_df: DataFrame, settings: EmbeddingDedupSettings, workspace: Workspace
) -> DataFrame:
    """Return each distinct vector's ``component`` and neighbour count, ``reach``.

    The count includes the vector's own copies. Core vectors lie within half the threshold angle of
    the centroid, so any two of them link. Components are salted into blocks, and each block of
    non-core vectors is compared with every block in its component.
    """
    flagged_df = workspace.table(_with_core_flag(linked_df, settings.threshold))
    component_stats_df = flagged_df.groupBy("component").agg(
        F.ceil(F.count_if(~F.col("is_core")) / settings.block_rows).alias(
            "outer_blocks"
        ),
        F.ceil(F.count_if("is_core") / settings.block_rows).alias("core_blocks"),
        F.sum(F.when(F.col("is_core"), F.col("copies"))).alias("core_copies"),
    )
    salt = "pmod(xxhash64(id), if(is_core, core_blocks, outer_blocks))"
    salted_df = skew_aware_lookup_join(
        flagged_df, component_stats_df, ["component"], "inner"
    ).withColumn("block", F.expr(f"if(is_core, outer_blocks, 0) + {salt}"))
    paired_block = F.expr(
        "explode(sequence(0, outer_blocks + if(is_core, 0, core_blocks) - 1))"
    )
    tile_key = F.sort_array(F.array("block", "met")).alias("tile")
    tile_counts_df = (
        salted_df.filter("outer_blocks > 0")
        .withColumn("met", paired_block)
        .select("component", tile_key, "block", "met", "id", "copies", "unit")
        .groupBy("component", "tile")
        .applyInArrow(
            lambda tile: _count_tile_neighbours(tile, settings.threshold),
            "id bigint, component bigint, reach bigint",
        )
    )
    core_counts_df = salted_df.filter("is_core").select(
        "id", "component", "core_copies"
    )
    return (
        tile_counts_df.union(core_counts_df)
        .groupBy("id", "component")
        .agg(F.sum("reach").alias("reach"))
    )


def _with_core_flag(linked_df: DataFrame, threshold: float) -> DataFrame:
    coordinates_df = linked_df.select(
        "component", F.posexplode("unit").alias("axis", "value")
    )
    axis_sums_df = coordinates_df.groupBy("component", "axis").agg(
        F.sum("value").alias("value")
    )
    centroid = F.sort_array(F.collect_list(F.struct("axis", "value")))["value"].alias(
        "centre"
    )
    half_angle_cosine = math.sqrt((1 + threshold) / 2) + CORE_MARGIN
    is_core = _dot_product("unit", "centre") > half_angle_cosine * F.sqrt(
        _dot_product("centre", "centre")
    )
    with_centroid_df = skew_aware_lookup_join(
        linked_df,
        axis_sums_df.groupBy("component").agg(centroid),
        ["component"],
        "inner",
    )
    return with_centroid_df.select(
        "component", "id", "copies", "unit", is_core.alias("is_core")
    )


def _dot_product(left_column: str, right_column: str) -> Column:
    products = F.zip_with(left_column, right_column, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, x: acc + x)


def _count_tile_neighbours(tile: pa.Table, threshold: float) -> pa.Table:
    vectors = pc.list_flatten(tile["unit"]).to_numpy().reshape(len(tile), -1)
    copies, blocks, paired_blocks = (
        tile[name].to_numpy() for name in ("copies", "block", "met")
    )
    is_left = blocks == blocks[0]
    is_right = blocks == paired_blocks[0]
    is_match = vectors[is_left] @ vectors[is_right].T >= threshold
    counts = np.zeros(len(vectors), np.int64)
    counts[is_right], counts[is_left] = (
        copies[is_left] @ is_match,
        is_match @ copies[is_right],
    )
    return tile.select(["id", "component"]).append_column("reach", pa.array(counts))
