"""Group near-duplicate embeddings using an inverted multi-index.

Identical vectors are deduplicated first. Each distinct vector then probes nearby cells with an int8
sketch, which is compared with the sketches indexed there under the same label. This prunes most
probes with no false negatives. The rest are verified on the full vectors in double precision.

Skewed cells are split into tiles of bounded size, which emit one row per vector, not per pair.
"""

from __future__ import annotations

import math
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    approx_count_distinct,
    array_union,
    arrow_udf,
    broadcast,
    ceil,
    col,
    collect_set,
    concat,
    concat_ws,
    count,
    count_if,
    exists,
    explode,
    floor,
    forall,
    lit,
    lpad,
    nvl,
    pmod,
    sequence,
    struct,
    unhex,
    when,
    xxhash64,
)

from closebook.llm.components import connected_components, find_local_roots, with_roots
from closebook.llm.multi_index import MultiIndex
from closebook.llm.ragged import (
    from_list_array,
    offsets_to_parent_indices,
    concat_ranges,
    to_list_array,
)
from closebook.operators.joins import broadcast_if_small, lookup
from closebook.session import materialise

_SAMPLE_PER_CODE = 16
_TILE_KEY = ["space", "cell", "tile"]


def group_similar_vectors(
    embeddings: DataFrame,
    min_cosine: float = 0.98,
    recall: float = 0.99,
    sample_size: int = 32_768,
    cell_size: int = 32,
    block_size: int = 1_024,
) -> DataFrame:
    """Return ``vec_id``, ``n_links``, ``component_id`` and a ``kept`` flag for each row.

    Rows are linked if they share a ``label`` and their ``embedding`` cosine similarity is at least
    ``min_cosine``. There are no false positives, and a pair at the threshold is found with
    probability at least ``recall``. ``component_id`` is the smallest id in the connected component;
    the row with that id is kept.

    The index is fitted on up to ``sample_size`` vectors and then indexes every vector, with about
    ``cell_size`` per cell for the largest label. Each tile compares about ``block_size`` query
    vectors with the same number of indexed vectors.

    A row has no links if its id or label is null, or if its vector is null, empty, all zeros or has
    a null or non-finite component. Vectors of different dimensions are not compared. A duplicate
    row counts as another linked vector, and rows with the same id share a component. Empty input
    yields empty output.
    """
    keyed_df = _with_vector_keys(embeddings)
    keys = materialise(keyed_df.drop("embedding"))
    valid_df = keyed_df.dropna(subset="digest")
    index = _fit_index(
        keys.dropna(), valid_df, min_cosine, recall, sample_size, cell_size
    )
    vectors = materialise(_distinct_sketches(valid_df, index))

    def link_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, min_cosine)

    full_vectors = valid_df.select("digest", "embedding").dropDuplicates(["digest"])
    probes = materialise(
        _find_candidate_probes(vectors, min_cosine, block_size).join(
            full_vectors, "digest"
        )
    )
    tile_links = materialise(
        _build_tiles(probes, block_size)
        .groupBy(_TILE_KEY)
        .applyInArrow(link_tile, "digest binary, id long, root long, links long")
    )
    degrees = tile_links.groupBy("digest").agg(F.sum("links").alias("links"))
    canonical_df = vectors.select("digest", col("id").alias("first"), "copies")
    canonical_df = canonical_df.join(degrees, "digest", "left")
    rows = materialise(lookup(keys.drop("space"), canonical_df, ["digest"]))
    components = connected_components(
        tile_links.select("id", "root").union(rows.select("id", "first"))
    )
    return with_roots(rows.fillna({"links": 0, "copies": 1}), components).select(
        col("id").alias("vec_id"),
        (col("links") + col("copies") - 1).alias("n_links"),
        col("root").alias("component_id"),
        col("id").eqNullSafe(col("root")).alias("kept"),
    )


def measure_recall(
    embeddings: DataFrame,
    groups: DataFrame,
    min_cosine: float = 0.98,
    num_queries: int = 1_000,
) -> float:
    """Return the link recall of ``groups`` on up to ``num_queries`` vectors sampled by hash.

    Ground truth is computed by brute force. Ids must be unique. Recall is 1 if no true links exist.
    """
    valid_df = (
        _with_vector_keys(embeddings).where(col("digest").isNotNull()).drop("digest")
    )
    joined_df = valid_df.join(groups.select(col("vec_id").alias("id"), "n_links"), "id")
    sample = joined_df.orderBy(xxhash64("id")).limit(num_queries).toArrow()

    def count_true_links(batches):
        for batch in batches:
            for space in sample["space"].unique():
                queries, candidates = (
                    t.filter(pc.equal(t["space"], space)) for t in (sample, batch)
                )
                if len(candidates):
                    not_self = (
                        queries["id"].to_numpy()[:, None] != candidates["id"].to_numpy()
                    )
                    links = np.sum(
                        (_cosine_similarities(queries, candidates) >= min_cosine)
                        & not_self
                    )
                    yield pa.record_batch({"links": [links]})

    true_links = (
        valid_df.mapInArrow(count_true_links, "links long")
        .agg(F.sum("links"))
        .first()[0]
    )
    return pc.sum(sample["n_links"]).as_py() / true_links if true_links else 1.0


def _with_vector_keys(embeddings: DataFrame) -> DataFrame:
    """Add the blocking key ``space`` and a content hash ``digest`` that is null for invalid rows."""
    vector = col("embedding")
    is_finite = forall(
        vector, lambda value: value.isNotNull() & (F.abs(value) < math.inf)
    )
    is_valid = is_finite & exists(vector, lambda value: value != 0)
    is_valid &= col("label").isNotNull() & col("vec_id").isNotNull()
    space = concat_ws("/", F.size(vector), col("label").cast("string"))
    hashes = [
        lpad(F.hex(xxhash64(lit(seed), space, vector)), 16, "0") for seed in (0, 1)
    ]
    return embeddings.select(
        col("vec_id").cast("long").alias("id"),
        space.alias("space"),
        when(is_valid, unhex(concat(*hashes))).alias("digest"),
        "embedding",
    )


def _fit_index(
    keys: DataFrame,
    embeddings: DataFrame,
    min_cosine: float,
    recall: float,
    sample_size: int,
    cell_size: int,
) -> MultiIndex:
    """Fit the index on distinct ``embeddings``, sampled via the narrow ``keys`` projection."""
    sizes = keys.groupBy("space").agg(approx_count_distinct("digest").alias("count"))
    total, max_size = (
        size or 1 for size in sizes.agg(F.sum("count"), F.max("count")).first()
    )
    digests = keys.select("digest").where(
        pmod(xxhash64("digest"), total) < 2 * sample_size
    )
    digests = digests.distinct().orderBy("digest").limit(sample_size)
    raw_sample = embeddings.select("digest", "embedding").join(
        broadcast(digests), "digest", "semi"
    )
    raw_sample = (
        raw_sample.dropDuplicates(["digest"]).toArrow().sort_by("digest")["embedding"]
    )
    if len(raw_sample):
        modal_length = pc.mode(pc.list_value_length(raw_sample))[0]["mode"].as_py()
        sample = _normalize_vectors(raw_sample, max(modal_length, 2))
    else:
        sample = np.eye(1, 2)
    num_codes = min(math.sqrt(max_size / cell_size), len(sample) / _SAMPLE_PER_CODE)
    return MultiIndex.fit(sample, math.ceil(num_codes), min_cosine, recall)


def _rescale_vectors(vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Scale each vector by a power of two in float64 so squaring cannot overflow or underflow."""
    values, offsets = from_list_array(vectors)
    values = values.astype(np.float64)
    _, exponents = np.frexp(np.maximum.reduceat(np.abs(values), offsets[:-1]))
    return np.ldexp(values, -np.repeat(exponents, np.diff(offsets))), offsets


def _normalize_vectors(vectors: pa.Array, dimensions: int) -> np.ndarray:
    """L2-normalise, then zero-pad or truncate to ``dimensions``, which never increases distances."""
    values, offsets = _rescale_vectors(vectors)
    lengths = np.minimum(np.diff(offsets), dimensions)
    matrix = np.zeros((len(vectors), dimensions))
    matrix[np.arange(dimensions) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix / np.sqrt(np.add.reduceat(values**2, offsets[:-1]))[:, None]


def _quantize_vectors(vectors: pa.Array) -> pa.Array:
    """Quantise each vector to int8 bytes, scaling its largest absolute component to 127."""
    values, offsets = _rescale_vectors(vectors)
    max_abs = np.maximum.reduceat(np.abs(values), offsets[:-1])
    quantized = (
        np.rint(values * np.repeat(127 / max_abs, np.diff(offsets)))
        .astype(np.int8)
        .tobytes()
    )
    return pa.array([quantized[start:stop] for start, stop in pairwise(offsets)])


def _distinct_sketches(embeddings: DataFrame, index: MultiIndex) -> DataFrame:
    """Return each distinct vector's minimum ``id``, ``copies``, ``sketch`` and ``cells`` to probe."""

    @arrow_udf("array<long>")
    def cells_udf(batch: pa.Array) -> pa.Array:
        return to_list_array(*index.cells(_normalize_vectors(batch, index.dimensions)))

    sketch_udf = arrow_udf(_quantize_vectors, "binary")
    canonical = F.min(struct("id", "space", "sketch", "cells"))
    return (
        embeddings.withColumns(
            {"sketch": sketch_udf("embedding"), "cells": cells_udf("embedding")}
        )
        .groupBy("digest")
        .agg(canonical.alias("first"), count("*").alias("copies"))
        .select("digest", "first.*", "copies")
    )


def _find_candidate_probes(
    vectors: DataFrame, min_cosine: float, block_size: int
) -> DataFrame:
    """Return candidate vectors, pruning ``cells`` to their own and those that may hold a match."""

    def screen_tile(tile: pa.Table) -> pa.Table:
        return _screen_tile(tile, min_cosine)

    candidates = (
        _build_tiles(vectors.drop("id", "copies"), block_size)
        .drop("cells")
        .groupBy(_TILE_KEY)
        .applyInArrow(screen_tile, "digest binary, cell long")
        .groupBy("digest")
        .agg(collect_set("cell").alias("promising"))
    )
    cells = array_union(F.slice("cells", 1, 1), "promising").alias("cells")
    return vectors.join(candidates, "digest").select(
        "digest", "id", "space", "copies", cells
    )


def _screen_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Filter a tile to vectors whose sketch is similar enough to another's to be a possible match.

    Quantisation error is at most 0.5 per component, which bounds each sketch's angular error.
    """
    sketches = np.frombuffer(b"".join(tile["sketch"].to_pylist()), np.int8).reshape(
        len(tile), -1
    )
    norms = np.linalg.norm(sketches, axis=1, keepdims=True)
    angular_error = math.asin(min(math.sqrt(sketches.shape[1]) / 2 / norms.min(), 1))
    max_angle = math.acos(min_cosine) + 2 * angular_error
    threshold = math.cos(max_angle) if max_angle < math.pi else -math.inf

    queries, indexed = (np.flatnonzero(tile[role]) for role in ("visitor", "resident"))
    normalized = sketches / norms
    is_close = (normalized[queries] @ normalized[indexed].T >= threshold) & (
        queries[:, None] != indexed
    )
    candidates = np.union1d(
        queries[is_close.any(axis=1)], indexed[is_close.any(axis=0)]
    )
    return tile.select(["digest", "cell"]).take(candidates)


def _build_tiles(probes: DataFrame, block_size: int) -> DataFrame:
    """Pair each block of a cell's query vectors with each block of its indexed vectors.

    ``visitor`` flags query vectors and ``resident`` flags indexed vectors, which also probe their
    own cell. Only the few skewed cells have more than one tile.
    """
    cell_key = ["space", "cell"]
    is_own_cell = col("cell") == col("cells")[0]
    df = probes.withColumn("cell", explode("cells"))
    grid_sizes = df.groupBy(cell_key).agg(
        ceil(count("*") / block_size).alias("height"),
        ceil(count_if(is_own_cell) / block_size).alias("width"),
    )
    skewed_cells = broadcast_if_small(materialise(grid_sizes.where("height > 1")))
    df = (
        lookup(df, skewed_cells, cell_key)
        .fillna(1, ["height", "width"])
        .where("width > 0")
    )

    height, width, tile = map(col, ("height", "width", "tile"))
    tile_row, tile_column = (
        pmod(xxhash64("digest"), blocks) for blocks in (height, width)
    )
    query_tiles = sequence(tile_row * width, tile_row * width + width - 1)
    index_tiles = when(is_own_cell, sequence(tile_column, height * width - 1, width))
    df = df.withColumn(
        "tile", explode(array_union(query_tiles, nvl(index_tiles, query_tiles)))
    )
    return df.withColumns(
        {
            "visitor": floor(tile / width) == tile_row,
            "resident": is_own_cell & (tile % width == tile_column),
        }
    ).drop("height", "width")


def _cosine_similarities(left: pa.Table, right: pa.Table) -> np.ndarray:
    left, right = (
        _rescale_vectors(side["embedding"])[0].reshape(len(side), -1)
        for side in (left, right)
    )
    return (
        left
        @ right.T
        / np.outer(np.linalg.norm(left, axis=1), np.linalg.norm(right, axis=1))
    )


def _link_tile(tile: pa.Table, min_cosine: float) -> pa.Table:
    """Return the linked vectors with their tile-local ``links`` count and component ``root``."""
    queries = tile.filter(tile["visitor"])
    indexed = tile.filter(tile["resident"])
    tile = pa.concat_tables([queries, indexed])
    adjacency = np.zeros((len(queries), len(indexed)), bool)
    if adjacency.size:
        adjacency = (
            _cosine_similarities(queries, indexed) >= min_cosine
        ) & _owned_pair_mask(tile, len(queries))
    links = [
        adjacency @ indexed["copies"].to_numpy(),
        queries["copies"].to_numpy() @ adjacency,
    ]
    left, right = np.nonzero(adjacency)
    roots = find_local_roots(tile["id"].to_numpy(), left, right + len(queries))
    columns = {"digest": tile["digest"], "id": tile["id"], "root": roots}
    return pa.table({**columns, "links": np.concatenate(links)}).filter(
        np.concatenate(links) > 0
    )


def _owned_pair_mask(tile: pa.Table, num_queries: int) -> np.ndarray:
    """Return a mask of the (query, indexed) pairs this tile counts. Query rows must come first.

    Vectors that probe each other's cell are compared twice. To avoid double counting, the pair is
    counted only where the query has the smaller digest.
    """
    cells, offsets = from_list_array(tile["cells"])
    unique_cells, cells = np.unique(cells, return_inverse=True)
    probed_by = np.zeros((len(unique_cells), len(tile)), bool)
    probed_by[cells, offsets_to_parent_indices(offsets)] = True
    is_mutual = probed_by[cells[offsets[:num_queries]], num_queries:]
    ranks = pc.rank(tile["digest"], tiebreaker="dense").to_numpy()
    return ~is_mutual | (ranks[:num_queries, None] < ranks[num_queries:])
