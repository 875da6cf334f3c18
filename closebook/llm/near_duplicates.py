"""Near-duplicate text detection using min-max hashing (Ji et al., 2013) and LSH banding.

Each permutation of a text's shingles yields two signature values, its minimum and its maximum.
Each matches between two texts with probability equal to their Jaccard similarity, so a signature
costs half the hashing of MinHash at slightly lower variance. Texts that match on a whole band
share a bucket, and are linked if their full shingle sets meet the similarity threshold.

Candidate pairs are never materialised. Texts are compared in bounded-size batches (tiles), and
each tile emits only the edges from its texts to their local component roots:

1. Deduplicate texts with identical shingle sets.
2. Assign each text to its hub, the best-connected text it shares a bucket with. Large
   neighbourhoods are split into blocks that each include the hub, keeping the work linear.
3. A bucket is unresolved if its texts share neither a block nor a component. Compare its unmatched
   texts (those outside the hub's component) with all its other texts, block by block.
4. If the unmatched texts exceed one block, as with templated pages, step 3 would be quadratic.
   Re-bucket such texts by their rarest shingles instead (prefix filtering), which loses no edges.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bit_xor,
    ceil,
    col,
    collect_set,
    every,
    explode,
    expr,
    greatest,
    least,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    struct,
    when,
    xxhash64,
)

from closebook.llm.components import connected_components, find_local_roots, with_roots
from closebook.llm.ragged import (
    iter_batch_ranges,
    lengths_to_offsets,
    from_list_array,
    offsets_to_parent_indices,
    to_list_array,
)
from closebook.llm.words import mix64, split_words, with_text_columns
from closebook.operators.joins import broadcast_if_small, keep_listed, lookup
from closebook.session import materialise

PERMUTATIONS_PER_BAND = 3

_SKETCH_SCHEMA = "n_shingles long, digest binary, buckets array<long>"
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
_CACHED_SHINGLES = 1 << 16
_MATRIX_CELLS = 1 << 22


def find_near_duplicate_groups(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    miss_rate: float = 1e-6,
    block_texts: int = 512,
    block_shingles: int = 1 << 19,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and a ``kept`` flag for each row.

    A text's shingles are its distinct n-grams of ``shingle_words`` words, with A-Z lowercased; a
    shorter text forms a single shingle. Shingles are compared by 64-bit hash. Texts with Jaccard
    similarity of at least ``threshold`` are linked; a pair exactly at the threshold is missed with
    probability ``miss_rate``. ``component_id`` is the smallest id in the connected component, and
    that row is kept.

    Rows with a null id, or a null or blank text (an empty shingle set), are never linked and are
    kept. Rows sharing an id count as one document with all their edges. Empty input gives empty
    output. Blocks hold about ``block_texts`` texts or ``block_shingles`` shingles, whichever limit
    is reached first, but texts are never truncated.
    """
    bands = bands_needed(threshold, miss_rate)
    sketch_fn = partial(_compute_sketches, shingle_words, bands)
    sketches = with_text_columns(
        docs.select("doc_id", "text"), sketch_fn, _SKETCH_SCHEMA
    )
    sketches = materialise(sketches.drop("text"))
    can_link = (col("n_shingles") > 0) & col("doc_id").isNotNull()

    shingle_fraction = least(col("n_shingles") / block_shingles, lit(1.0))
    block_fraction = greatest(shingle_fraction, lit(1 / block_texts))
    distinct_texts = materialise(
        sketches.where(can_link)
        .groupBy("digest", "buckets")
        .agg(
            F.min("doc_id").cast("long").alias("id"),
            F.max(block_fraction).alias("share"),
        )
    )
    exact_matches = lookup(
        sketches.where(can_link),
        distinct_texts.select("digest", "id"),
        ["digest"],
        "inner",
    )
    members = _find_candidate_buckets(distinct_texts)
    sets = _get_candidate_shingle_sets(
        docs, members.select("id").distinct(), shingle_words
    )
    exact_threshold = Fraction(str(threshold))
    find_edges = partial(_link_tiles, sets, exact_threshold)

    blocks = materialise(_assign_hub_blocks(members))
    hub_tiles = blocks.select(
        "tile", explode(array("id", "hub")).alias("id")
    ).distinct()
    components = connected_components(find_edges(hub_tiles))
    members = materialise(_flag_unmatched_members(members, blocks, components))
    edges = components.union(
        find_edges(_build_unmatched_tiles(members, sets, exact_threshold))
    )
    components = connected_components(
        edges.union(materialise(exact_matches.select("doc_id", "id")))
    )

    return with_roots(
        sketches.withColumn("id", col("doc_id").cast("long")), components
    ).select(
        "doc_id",
        "n_shingles",
        col("root").alias("component_id"),
        col("id").eqNullSafe(col("root")).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return the rows of ``docs`` kept by ``find_near_duplicate_groups``, with all columns.

    Rows sharing a kept id are deduplicated to one row.
    """
    ids = groups.groupBy("doc_id").agg(
        every("kept").alias("kept"), F.count("*").alias("rows")
    )
    ids = materialise(ids.where("doc_id IS NOT NULL AND (NOT kept OR rows > 1)"))
    unique_docs = docs.join(
        broadcast_if_small(ids.select("doc_id")), "doc_id", "left_anti"
    )
    duplicate_id_docs = docs.join(
        broadcast_if_small(ids.where("kept").select("doc_id")), "doc_id", "semi"
    )
    return unique_docs.unionByName(duplicate_id_docs.dropDuplicates(["doc_id"])).to(
        docs.schema
    )


def bands_needed(threshold: float, miss_rate: float) -> int:
    """Return the LSH band count that limits false negatives at ``threshold`` to ``miss_rate``."""
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    band_miss_rate = 1 - threshold ** (2 * PERMUTATIONS_PER_BAND)
    return math.ceil(math.log(miss_rate, band_miss_rate)) if band_miss_rate else 1


def shingle_sets(texts: pa.Array, shingle_words: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's sorted, distinct shingle hashes as flat values and offsets."""
    words = split_words(texts)
    lengths = np.diff(words.bounds)
    padding = shingle_words - 1
    # Zero-pad each text so that one shorter than a shingle still yields a single shingle.
    padded = np.insert(
        words.hashes()[words.ids], np.repeat(words.bounds[1:], padding), 0
    )
    shingles = np.zeros(len(padded) - padding, np.uint64)
    for offset in range(shingle_words):
        shingles = shingles * _HASH_MULTIPLIER + padded[offset : offset + len(shingles)]
    shingles = mix64(shingles)
    starts = lengths_to_offsets(lengths + padding)
    counts = np.maximum(lengths - padding, lengths > 0)
    sets = [
        _sorted_distinct(shingles[start : start + count])
        for start, count in zip(starts, counts)
    ]
    return np.concatenate(sets), lengths_to_offsets(
        [len(shingle_set) for shingle_set in sets]
    )


def min_max_signatures(
    shingles: np.ndarray, bounds: np.ndarray, permutations: int
) -> np.ndarray:
    """Return the min and max permuted value per set and permutation, or 0 for an empty set."""
    multipliers = (
        mix64(np.arange(1, permutations + 1, dtype=np.uint64)).astype(np.uint32) | 1
    )
    signatures = np.zeros((len(bounds) - 1, permutations, 2), np.uint32)
    for first, stop in iter_batch_ranges(bounds, _CACHED_SHINGLES):
        non_empty = first + np.flatnonzero(np.diff(bounds[first : stop + 1]))
        starts = bounds[non_empty] - bounds[first]
        values = shingles[bounds[first] : bounds[stop]].astype(np.uint32)
        for permutation, multiplier in enumerate(multipliers):
            permuted = values * multiplier
            signatures[non_empty, permutation, 0] = np.minimum.reduceat(
                permuted, starts
            )
            signatures[non_empty, permutation, 1] = np.maximum.reduceat(
                permuted, starts
            )
    return signatures


def _sorted_distinct(values: np.ndarray) -> np.ndarray:
    values = np.sort(values)
    return np.concatenate([values[:1], values[1:][values[1:] != values[:-1]]])


def _compute_sketches(shingle_words: int, bands: int, texts: pa.Array) -> tuple:
    """Return each text's shingle count, shingle set digest and LSH bucket for every band."""
    shingles, bounds = shingle_sets(texts, shingle_words)
    digests = [
        xxhash.xxh3_128_digest(shingles[start:stop]) for start, stop in pairwise(bounds)
    ]
    signatures = min_max_signatures(shingles, bounds, bands * PERMUTATIONS_PER_BAND)
    packed_signatures = signatures.view(np.uint64).reshape(
        len(texts), PERMUTATIONS_PER_BAND, bands
    )
    buckets = np.arange(bands, dtype=np.uint64)
    for permutation in range(PERMUTATIONS_PER_BAND):
        buckets = mix64(buckets * _HASH_MULTIPLIER + packed_signatures[:, permutation])
    buckets = to_list_array(
        buckets.view(np.int64).ravel(), np.arange(len(texts) + 1) * bands
    )
    return np.diff(bounds), pa.array(digests), buckets


def _find_candidate_buckets(texts: DataFrame) -> DataFrame:
    """Return the members of buckets with more than one text, each with its bucket's ``hub``.

    The hub is the member with the greatest ``reach``, the total size of its buckets. In a cluster
    of edited copies this is the original, or a text close to it.
    """
    members = texts.select(explode("buckets").alias("bucket"), "id")
    bucket_sizes = members.groupBy("bucket").count().where("count > 1")
    candidate_stats = (
        lookup(members, materialise(bucket_sizes), ["bucket"], "inner")
        .groupBy("id")
        .agg(collect_set("bucket").alias("buckets"), F.sum("count").alias("reach"))
        .join(texts.groupBy("id").agg(F.sum("share").alias("share")), "id")
    )
    members = (
        materialise(candidate_stats)
        .withColumn("bucket", explode("buckets"))
        .drop("buckets")
    )
    best_hub = F.max(struct("reach", col("id").alias("hub")))
    hubs = (
        members.groupBy("bucket").agg(best_hub.alias("best")).select("bucket", "best.*")
    )
    return materialise(lookup(members.drop("reach"), hubs, ["bucket"], "inner"))


def _get_candidate_shingle_sets(
    docs: DataFrame, ids: DataFrame, shingle_words: int
) -> DataFrame:
    """Compute full shingle sets for only the candidate texts in ``ids``."""
    texts = docs.select(col("doc_id").cast("long").alias("id"), "text")
    texts = texts.join(broadcast_if_small(materialise(ids)), "id", "semi")

    def compute_shingles(chunk: pa.Array) -> list[pa.Array]:
        shingles, bounds = shingle_sets(chunk, shingle_words)
        return [to_list_array(shingles.view(np.int64), bounds)]

    return materialise(
        with_text_columns(texts, compute_shingles, "shingles array<long>").drop("text")
    )


def _block_id(block_count_col: str) -> Column:
    return pmod(xxhash64("id"), col(block_count_col))


def _assign_hub_blocks(members: DataFrame) -> DataFrame:
    """Assign each text to a ``hub`` and to a ``tile`` within that hub's neighbourhood."""
    assignments = members.groupBy("id", "share").agg(
        F.max(struct("reach", "hub"))["hub"].alias("hub")
    )
    block_counts = assignments.groupBy("hub").agg(ceil(F.sum("share")).alias("blocks"))
    tile = xxhash64("hub", _block_id("blocks"))
    return lookup(assignments, block_counts, ["hub"], "inner").select(
        "id", "hub", tile.alias("tile")
    )


def _flag_unmatched_members(
    members: DataFrame, blocks: DataFrame, components: DataFrame
) -> DataFrame:
    """Add ``tile`` and ``root``, and flag members outside their hub's component as ``stray``."""
    assignments = materialise(with_roots(blocks.select("id", "tile"), components))
    hub_roots = assignments.select(col("id").alias("hub"), col("root").alias("main"))
    members = lookup(members.join(assignments, "id"), hub_roots, ["hub"], "inner")
    return members.withColumn("stray", col("root") != col("main"))


def _build_unmatched_tiles(
    members: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Build tiles that compare each unmatched text with all possible matches in its bucket."""
    unresolved_buckets = materialise(_find_unresolved_buckets(members))
    tiles = _build_tiles(members, unresolved_buckets.where("stray_blocks = 1"))
    skewed_buckets = unresolved_buckets.where("stray_blocks > 1")
    if skewed_buckets.isEmpty():
        return tiles
    candidates = keep_listed(members, skewed_buckets, ["bucket"]).select(
        "id", "share", "tile", "root"
    )
    rebucketed = materialise(
        _bucket_by_rare_shingles(materialise(candidates.distinct()), sets, threshold)
    )
    return tiles.union(_build_tiles(rebucketed, _find_unresolved_buckets(rebucketed)))


def _bucket_by_rare_shingles(
    candidates: DataFrame, sets: DataFrame, threshold: Fraction
) -> DataFrame:
    """Re-bucket texts by each shingle that could be the rarest one shared by a matching pair.

    Two texts share at most the shingles that are no rarer than their rarest shared one. That count
    bounds the set size of a match (the prefix and positional filters of Xiao et al., 2008).
    """
    numerator = threshold.numerator
    denominator = threshold.denominator
    size = col("size")
    text_key = struct(
        "id", xxhash64("shingles"), F.size("shingles").cast("long").alias("size")
    )
    shingle_bucket = explode("shingles").alias("bucket")
    postings = keep_listed(sets, candidates, ["id"]).select(
        text_key.alias("text"), shingle_bucket
    )
    shingle_counts = postings.groupBy("bucket").count().where("count > 1")
    by_frequency_desc = sort_array(collect_set(struct("count", "bucket")), asc=False)[
        "bucket"
    ]
    max_match_size = expr(
        f"(commoner + 1L) * {numerator + denominator} div {numerator} - size"
    )
    prefixes = materialise(
        lookup(postings, shingle_counts, ["bucket"], "inner")
        .groupBy("text")
        .agg(by_frequency_desc.alias("shared"))
        .select(
            "text.id", "text.size", posexplode("shared").alias("commoner", "bucket")
        )
        .withColumn("partner", max_match_size)
        .where(col("partner") * denominator >= size * numerator)
    )
    size_limits = F.min("size").alias("least_size"), F.max("partner").alias(
        "most_partner"
    )
    members = lookup(
        prefixes, prefixes.groupBy("bucket").agg(*size_limits), ["bucket"], "inner"
    )
    members = members.where("partner >= least_size AND size <= most_partner").select(
        "id", "bucket"
    )

    with_component_size = lookup(
        candidates, candidates.groupBy("root").count(), ["root"], "inner"
    )
    members = materialise(members.distinct().join(with_component_size, "id"))
    main_roots = members.groupBy("bucket").agg(
        F.max(struct("count", "root"))["root"].alias("main")
    )
    return lookup(members, main_roots, ["bucket"], "inner").withColumn(
        "stray", expr("root != main")
    )


def _find_unresolved_buckets(members: DataFrame) -> DataFrame:
    """Return the buckets whose unmatched texts still need comparing, with their block counts."""

    def count_blocks(condition: Column) -> Column:
        return ceil(F.sum(when(condition, col("share")).otherwise(0)))

    return (
        members.groupBy("bucket")
        .agg(
            count_blocks(col("stray")).alias("stray_blocks"),
            count_blocks(~col("stray")).alias("main_blocks"),
            (F.min("tile") == F.max("tile")).alias("have_met"),
            bit_xor(xxhash64("id")).alias("membership"),
        )
        .where("stray_blocks > 0 AND NOT have_met")
        .groupBy("membership", "stray_blocks", "main_blocks")
        .agg(F.min("bucket").alias("bucket"))
    )


def _build_tiles(members: DataFrame, unresolved_buckets: DataFrame) -> DataFrame:
    """Build tiles that pair each block of unmatched texts with every other block in its bucket."""
    unmatched_blocks = col("stray_blocks")
    is_unmatched = col("stray")
    block = when(is_unmatched, _block_id("stray_blocks")).otherwise(
        unmatched_blocks + _block_id("main_blocks")
    )
    partner_count = when(is_unmatched, unmatched_blocks + col("main_blocks")).otherwise(
        unmatched_blocks
    )
    tile = xxhash64("bucket", least("block", "partner"), greatest("block", "partner"))
    return (
        lookup(members, unresolved_buckets, ["bucket"], "inner")
        .withColumn("block", block)
        .withColumn("partner", explode(sequence(lit(0), partner_count - 1)))
        .where("partner != block")
        .select(tile.alias("tile"), "id")
    )


def _link_tiles(sets: DataFrame, threshold: Fraction, tiles: DataFrame) -> DataFrame:
    def find_tile_edges(tile: pa.Table) -> pa.Table:
        ids = tile["id"].to_numpy()
        roots = find_local_roots(
            ids, *_find_similar_pairs(*from_list_array(tile["shingles"]), threshold)
        )
        return pa.table({"id": ids, "root": roots}).filter(ids != roots)

    return (
        tiles.join(sets, "id")
        .groupBy("tile")
        .applyInArrow(find_tile_edges, "id long, root long")
    )


def _find_similar_pairs(
    shingles: np.ndarray, bounds: np.ndarray, threshold: Fraction
) -> tuple:
    """Return the pairs of sets in a tile whose exact Jaccard similarity meets the threshold.

    Intersection sizes are the product of the set-by-shared-shingle incidence matrix and its
    transpose.
    """
    sizes = np.diff(bounds)
    order = np.argsort(shingles)
    is_repeat = np.concatenate([[False], np.diff(shingles[order]) == 0, [False]])
    is_shared = is_repeat[:-1] | is_repeat[1:]
    rows = offsets_to_parent_indices(bounds)[order[is_shared]]
    columns = np.cumsum(~is_repeat[:-1][is_shared]) - 1

    intersection = np.zeros((len(sizes), len(sizes)))
    chunk_width = max(_MATRIX_CELLS // len(sizes), 1)
    chunk_starts = np.flatnonzero(np.diff(columns // chunk_width, prepend=-1))
    for start, stop in pairwise([*chunk_starts, len(columns)]):
        incidence = np.zeros(
            (len(sizes), columns[stop - 1] % chunk_width + 1), np.float32
        )
        incidence[rows[start:stop], columns[start:stop] % chunk_width] = 1
        intersection += incidence @ incidence.T
    union = sizes[:, None] + sizes - intersection
    return np.nonzero(
        np.triu(intersection * threshold.denominator >= union * threshold.numerator, 1)
    )
