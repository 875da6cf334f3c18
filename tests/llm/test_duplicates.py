"""Test near-duplicate detection (texts and vectors) and boilerplate removal against brute force."""

from __future__ import annotations

import math
from itertools import combinations, product

import numpy as np
import pyarrow as pa
import pytest

from closebook.llm import near_duplicates
from closebook.llm.boilerplate import find_boilerplate_lines, remove_lines
from closebook.llm.multi_index import MultiIndex
from closebook.llm.near_duplicates import (
    drop_near_duplicates,
    min_max_signatures,
    find_near_duplicate_groups,
    shingle_sets,
)
from closebook.llm.similar_vectors import measure_recall, group_similar_vectors
from closebook.operators import joins
from tests.compare import get_physical_plan
from tests.llm.made_up import (
    VECTOR_SCHEMA,
    index_by_id,
    replace_random_words,
    create_df,
    generate_text,
    reference_connected_components,
)


def numbered_words(start: int, stop: int) -> str:
    return " ".join(f"w{n}" for n in range(start, stop))


def reference_duplicate_groups(
    texts: list[str | None], threshold_percent: int
) -> list[tuple]:
    words = [(text or "").encode().lower().split() for text in texts]
    shingles = [
        {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, bool(w)))} for w in words
    ]
    edges = [
        (a, b)
        for a, b in combinations(range(len(shingles)), 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b])
        >= threshold_percent * len(shingles[a] | shingles[b])
    ]
    roots = reference_connected_components(range(len(shingles)), edges)
    return [(n, len(shingles[n]), root, n == root) for n, root in roots.items()]


def random_unit_vectors(count: int, seed: int = 0) -> np.ndarray:
    vectors = np.random.default_rng(seed).normal(size=(count, 16))
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def test_min_and_max_hashes_each_estimate_jaccard_similarity():
    texts = pa.array([numbered_words(0, 304), numbered_words(100, 404)])
    signature_a, signature_b = min_max_signatures(
        *shingle_sets(texts, 5), permutations=4_000
    )
    assert (signature_a == signature_b).mean(axis=0) == pytest.approx(
        [0.5, 0.5], abs=0.03
    )


def test_groups_respect_exact_threshold_and_are_transitive(spark):
    texts = [numbered_words(0, 104), numbered_words(0, 89), numbered_words(16, 104)]
    texts += [
        numbered_words(1_000 + 8 * n, 1_104 + 8 * n) for n in (5, 2, 4, 0, 3, 1, 6)
    ]
    texts += [
        "One  two",
        "one\ntwo",
        "two one",
        "É",
        "é",
        None,
        None,
        "",
        " ",
        "a a a a a a a",
    ]
    actual = sorted(
        find_near_duplicate_groups(create_df(spark, enumerate(texts)), 0.85).collect()
    )

    assert actual == reference_duplicate_groups(texts, 85)
    assert [row.component_id for row in actual[:12]] == [0, 0, 2, *[3] * 7, 10, 10]


@pytest.mark.parametrize(("block_texts", "most_broadcast"), [(512, 1_000), (16, 0)])
def test_large_cluster_with_outliers_matches_brute_force(
    spark, monkeypatch, block_texts, most_broadcast
):
    monkeypatch.setattr(joins, "MAX_BROADCAST_KEYS", most_broadcast)
    original = generate_text(0, 150)
    texts = [replace_random_words(original, n, n % 5) for n in range(100)]
    texts += [replace_random_words(texts[n], 1_000 + n, 1) for n in range(4, 100, 10)]
    texts += [f"{original} {generate_text(n, 60)}" for n in range(1, 20)]
    texts += [
        generate_text(50, 30_000),
        replace_random_words(generate_text(50, 30_000), 0, 100),
        generate_text(50, 20_000),
    ]

    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), 0.85, block_texts=block_texts
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(texts, 85)


@pytest.mark.parametrize("percent", [80, 85])
def test_templated_page_groups_match_brute_force(spark, percent):
    template = generate_text(0, 160)
    texts = [f"{template} {generate_text(n, 9 + n % 30)}" for n in range(1, 200)]
    texts += [replace_random_words(texts[n], n, 1) for n in range(0, 199, 7)]
    texts += [f"{generate_text(n, 30)} {template[n:]}" for n in range(1, 60)]
    groups_df = find_near_duplicate_groups(
        create_df(spark, enumerate(texts)), percent / 100, block_texts=8
    )
    assert sorted(groups_df.collect()) == reference_duplicate_groups(texts, percent)


def test_tile_rows_scale_linearly_with_templated_pages(spark, monkeypatch):
    original_link_tiles = near_duplicates._link_tiles
    tile_row_counts = []

    def link_tiles_spy(sets, threshold, tiles):
        tile_row_counts[-1] += tiles.count()
        return original_link_tiles(sets, threshold, tiles)

    monkeypatch.setattr(near_duplicates, "_link_tiles", link_tiles_spy)
    template = numbered_words(-160, 0)
    for n_pages in (1_000, 2_000):
        tile_row_counts.append(0)
        pages = [
            f"{template} {numbered_words(30 * n, 30 * n + 30)}" for n in range(n_pages)
        ]
        texts = pages + [f"{page} again" for page in pages]
        groups_df = find_near_duplicate_groups(
            create_df(spark, enumerate(texts)), block_texts=64
        )
        assert all(
            row.component_id == row.doc_id % n_pages for row in groups_df.collect()
        )
    assert tile_row_counts[1] < 2.1 * tile_row_counts[0]


def test_deduplication_keeps_one_row_per_group(spark):
    text = generate_text(1, 100)
    rows = [
        (5, text),
        (3, replace_random_words(text, 1, 1)),
        (7, "twice"),
        (7, "twice"),
        (None, text),
        (8, None),
    ]
    docs = create_df(spark, [*rows, (9, None)]).select("text", "doc_id")
    deduplicated_df = drop_near_duplicates(docs, find_near_duplicate_groups(docs))
    assert deduplicated_df.columns == docs.columns
    assert [row.doc_id for row in deduplicated_df.orderBy("doc_id").collect()] == [
        None,
        3,
        7,
        8,
        9,
    ]


def test_cells_within_slack_are_probed_nearest_first():
    vectors = random_unit_vectors(400)
    index = MultiIndex.fit(vectors, codes=9, min_cosine=0.9, recall=0.99)
    cells, offsets = index.cells(vectors)

    centroids = np.array([[*row, *column] for row, column in product(*index.codebooks)])
    for vector, probed_cells in zip(vectors, np.split(cells, offsets[1:-1])):
        distances = ((centroids - vector) ** 2).sum(axis=1)
        n_within_slack = (distances <= distances.min() + index.slack).sum()
        assert probed_cells.tolist() == np.argsort(distances)[:n_within_slack].tolist()
    assert len(vectors) < len(cells) < len(vectors) * len(centroids) / 2


@pytest.mark.parametrize("block_size", [1_024, 16])
def test_vector_links_match_brute_force(spark, block_size):
    centres = random_unit_vectors(150)
    dense_cluster = centres[0] + 0.16 * random_unit_vectors(90, seed=1)
    neighbours = centres[:60] + 0.15 * random_unit_vectors(60, seed=2)
    vectors = np.concatenate(
        [centres, dense_cluster, neighbours, 3 * centres[:6], centres[:6]], dtype="f4"
    )
    labels = np.arange(len(vectors)) % 2
    vectors_df = create_df(
        spark,
        zip(range(len(vectors)), vectors.tolist(), labels.tolist()),
        VECTOR_SCHEMA,
    )

    unit_vectors = vectors / np.linalg.norm(
        vectors.astype(float), axis=1, keepdims=True
    )
    adjacency = (unit_vectors @ unit_vectors.T >= 0.98) & (labels[:, None] == labels)
    roots = reference_connected_components(
        range(len(vectors)), np.argwhere(adjacency).tolist()
    )
    expected = [
        (n, adjacency[n].sum() - 1, root, n == root) for n, root in roots.items()
    ]
    groups_df = group_similar_vectors(
        vectors_df, recall=0.9999, cell_size=8, block_size=block_size
    )
    assert sorted(groups_df.collect()) == expected


def test_recall_at_threshold_tracks_target(spark):
    centres = random_unit_vectors(400)
    orthogonal = random_unit_vectors(400, seed=1)
    orthogonal -= centres * (orthogonal * centres).sum(axis=1, keepdims=True)
    neighbours = centres + 0.2 * orthogonal / np.linalg.norm(
        orthogonal, axis=1, keepdims=True
    )
    vectors = np.concatenate([centres, neighbours]).tolist()
    vectors_df = create_df(
        spark, [(n, vector, 0) for n, vector in enumerate(vectors)], VECTOR_SCHEMA
    )

    low_recall_df = group_similar_vectors(vectors_df, recall=0.5)
    assert (
        measure_recall(vectors_df, low_recall_df)
        == low_recall_df.where("n_links = 1").count() / 800
        < 0.9
    )
    assert measure_recall(vectors_df, group_similar_vectors(vectors_df)) >= 0.98


def test_recall_holds_for_high_dimensional_vectors_differing_along_principal_axes(
    spark,
):
    centres, orthogonal = np.random.default_rng(0).normal(
        size=(2, 2_000, 384)
    ) / np.arange(1, 385)
    centres /= np.linalg.norm(centres, axis=1, keepdims=True)
    orthogonal -= centres * (orthogonal * centres).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    vectors = np.concatenate(
        [centres, 0.9801 * centres + math.sqrt(1 - 0.9801**2) * orthogonal]
    )
    vectors = vectors.astype("f4").astype(float)
    vectors_df = create_df(
        spark,
        [(n, vector, 0) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )

    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    expected = (unit_vectors @ unit_vectors.T >= 0.98).sum(axis=1) - 1
    actual = np.array(
        [row.n_links for row in sorted(group_similar_vectors(vectors_df).collect())]
    )
    assert (actual <= expected).all()
    assert actual.sum() / expected.sum() >= 0.99


@pytest.mark.parametrize(
    "sample", [[[1, 0]], [[1, 0], [-1, 0]], [[0.6, 0.8], [0.6, 0.8], [0, 0]]]
)
def test_collinear_sample_gives_finite_slack(sample):
    with np.errstate(invalid="raise", divide="raise"):
        index = MultiIndex.fit(
            np.array(sample, float), codes=2, min_cosine=0.98, recall=0.99
        )
    assert 0 <= index.slack < math.inf


def test_sketches_cause_no_false_negatives_or_positives_near_threshold(spark):
    centres = random_unit_vectors(300)
    orthogonal = random_unit_vectors(300, seed=1)
    orthogonal -= centres * (orthogonal * centres).sum(axis=1, keepdims=True)
    orthogonal /= np.linalg.norm(orthogonal, axis=1, keepdims=True)
    above_threshold = np.arange(300) % 2
    cosines = np.where(above_threshold, 0.98 + 1e-6, 0.98 - 1e-6)[:, None]
    vectors = np.concatenate(
        [centres, cosines * centres + np.sqrt(1 - cosines**2) * orthogonal]
    )
    vectors_df = create_df(
        spark,
        [(n, vector, n % 300) for n, vector in enumerate(vectors.tolist())],
        VECTOR_SCHEMA,
    )

    actual = index_by_id(group_similar_vectors(vectors_df))
    assert [actual[n].n_links for n in range(600)] == [
        *above_threshold,
        *above_threshold,
    ]


def test_invalid_vectors_have_no_links(spark):
    invalid_vectors = [None, [], [0, 0], [1, None], [1, math.nan], [1, math.inf]]
    rows = [(n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [
        (20, [1, 1], None),
        (21, [1, 1], None),
        (22, [1, 1], 1),
        (23, [1, 1, 0], 0),
    ]
    rows += [(None, [1, 1], 0), (30, [1e38, 1e38], 0), (31, [1e-40, 1e-40], 0)]
    actual = index_by_id(group_similar_vectors(create_df(spark, rows, VECTOR_SCHEMA)))

    assert (actual.pop(30), actual.pop(31)) == ((30, 1, 30, True), (31, 1, 30, False))
    assert all(row == (n, 0, n, True) for n, row in actual.items())


def test_removes_boilerplate_by_distinct_site_count_not_frequency(spark):
    rows = [
        (n, f"own {n}\n\n  Cookie notice\r\nalmost\n", None, f"site{n}")
        for n in range(2)
    ]
    rows += [
        (2, "Cookie notice\nCookie notice", None, "site2"),
        (3, "almost\nCookie notice"),
    ]
    rows += [(4, None, None, "site0"), (5, "", None, "site3")]
    rows += [(n, "house slogan\n", None, "site0") for n in range(10, 40)]
    docs = create_df(spark, rows)
    cleaned_df = remove_lines(docs, find_boilerplate_lines(docs, min_sites=3))
    actual = index_by_id(cleaned_df.select("doc_id", "text", "n_lines", "n_removed"))

    assert [actual[n][1:] for n in (0, 2, 3, 4, 5, 10)] == [
        ("own 0\n\nalmost\n", 5, 1),
        ("", 2, 2),
        ("almost", 2, 1),
        (None, 0, 0),
        ("", 1, 0),
        ("house slogan\n", 2, 0),
    ]
    assert not any(
        keyword in get_physical_plan(cleaned_df)
        for keyword in ("Python", "Pandas", "InArrow")
    )


def test_site_counts_are_exact_near_threshold(spark):
    site_counts = [10, *range(990, 1_010), 3_000]
    texts = (
        "\n".join(f"on {n_sites} sites" for n_sites in site_counts if n < n_sites)
        for n in range(3_000)
    )
    docs = create_df(
        spark, [(n, text, None, f"site{n}") for n, text in enumerate(texts)]
    )
    actual = (
        find_boilerplate_lines(docs, min_sites=1_000, lg_registers=8)
        .orderBy("sites")
        .collect()
    )

    assert [row.sites for row in actual if row.exact] == list(range(1_000, 1_010))
    assert len(actual) == 11
    assert not actual[-1].exact and actual[-1].sites == pytest.approx(3_000, rel=0.2)
