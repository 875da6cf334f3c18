"""Small test corpora. All text is synthetic and written in fictional languages."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

SYLLABLES = {
    "ka": "ka ki ku mo ra ri shi ta to ya".split(),
    "ol": "ol bre dun gla ßt eck wor üm zen pf".split(),
    "ру": "да ни ко ру ст ве ло жи мы ях".split(),
}

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
LABEL_SCHEMA = pa.schema(
    {"doc_id": pa.int64(), "quality": pa.int32(), "toxic": pa.int32()}
)
ITEM_SCHEMA = pa.schema({"item_id": pa.int64(), "text": pa.string()})
VECTOR_SCHEMA = pa.schema(
    {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
)

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = (
    """axis_0 block bucket buckets bytes cells chance clauses contaminated copies count
    curve digest doc held_out id identity item_ids kept key label line lines margin marked n_hit
    n_shingles n_tokens position range rejected root row rows score shard site size slot space spans
    subwords target tie word""".split()
)


def generate_text(seed: int, num_words: int, lang: str = "ka") -> str:
    """Generate random words deterministically from ``seed``."""
    rng = random.Random(seed)
    syllables = SYLLABLES[lang]
    return " ".join(
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def replace_random_words(text: str, seed: int, num_edits: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    words = text.split()
    for index in random.Random(seed).sample(range(len(words)), num_edits):
        words[index] = f"edit{seed}x{index}"
    return " ".join(words)


def table(rows: Iterable[Sequence], schema: pa.Schema) -> pa.Table:
    """Build an Arrow table from rows, filling omitted trailing columns with nulls."""
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: pa.Schema = DOCUMENT_SCHEMA
) -> DataFrame:
    """Create a DataFrame with three partitions from rows."""
    return spark.createDataFrame(table(rows, schema)).repartition(3)


def index_by_id(rows: DataFrame) -> dict:
    """Collect rows into a dict keyed by the first column."""
    return {row[0]: row for row in rows.collect()}


def reference_connected_components(
    ids: Iterable[int], edges: Iterable[tuple[int, int]]
) -> dict[int, int]:
    """Compute connected components by repeated relabelling."""
    roots = {node: node for node in ids}
    for a, b in edges:
        if roots[a] != roots[b]:
            low, high = sorted([roots[a], roots[b]])
            roots = {
                node: low if root == high else root for node, root in roots.items()
            }
    return roots


def make_edge_case_tables() -> dict[str, pa.Table]:
    """Build tables with nulls, blank and very long texts, duplicates and column name collisions."""
    langs = list(SYLLABLES)
    docs = [
        (n, generate_text(n, 60, langs[n % 3]), langs[n % 3], f"site{n % 9}", 1)
        for n in range(36)
    ]
    docs += [
        (100, None, None, None, None),
        (101, "", "ka", "", 0),
        (102, " \t\r\n\n", "ka", "site1", 5),
        (103, "12 + 34 = 46", None, "site1", 12),
        (104, generate_text(104, 60_000), "ka", None, None),
        (105, "x" * 300_000, "ka", "site2", 1),
        (106, "a\0b 😀 İI z ", "ol", "site3", 9),
        (-(2**63), docs[0][1], "ka", "site0", 1),
        (None, generate_text(107, 30), "ka", "site4", 1),
        (None, None, None, None, None),
        docs[1],
        (2, "another text under a used id", "ру", "site2", 28),
    ]
    labels = [(n, n % 2, int(n % 5 == 0)) for n in range(36)]
    labels += [
        (100, 0, 1),
        (101, None, None),
        (None, 1, 1),
        (999, 1, 1),
        (3, 7, -1),
        labels[0],
    ]
    items = [
        (1, generate_text(3, 20)),
        (2, None),
        (3, ""),
        (None, "x"),
        (1, generate_text(3, 20)),
        (4, "?!"),
    ]
    vectors = [
        (1, [1, 0], 0),
        (1, [1, 0], 0),
        (2, None, 0),
        (None, [1, 0], 0),
        (3, [1, 0], None),
    ]
    tables = {
        "documents": table(docs, DOCUMENT_SCHEMA),
        "labels": table(labels, LABEL_SCHEMA),
        "benchmark": table(items, ITEM_SCHEMA),
        "embeddings": table(
            [*vectors, (4, [], 0), (5, [1, None], 0), (6, [1, 0, 0], 0)], VECTOR_SCHEMA
        ),
    }
    return {
        name: _with_conflicting_columns(arrow_table)
        for name, arrow_table in tables.items()
    }


def write_tables(tables: dict[str, pa.Table], data_dir: Path) -> str:
    """Write each table as Parquet under ``data_dir`` and return the directory path."""
    for name, arrow_table in tables.items():
        pq.write_table(arrow_table, data_dir / f"{name}.parquet")
    return str(data_dir)


def _with_conflicting_columns(rows: pa.Table) -> pa.Table:
    for name in CONFLICTING_COLUMN_NAMES:
        if name not in rows.column_names:
            rows = rows.append_column(name, pa.repeat("extra", len(rows)))
    return rows
