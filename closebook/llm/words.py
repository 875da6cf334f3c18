"""Tokenise texts into arrays of word IDs, and process them in size-bounded chunks within tasks."""

from __future__ import annotations

import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, make_valid_utf8, octet_length
from pyspark.sql.pandas.types import to_arrow_schema, to_arrow_type
from pyspark.sql.types import StructType

from closebook.functions import evaluate_once
from closebook.llm.ragged import iter_batch_ranges, lengths_to_offsets

ChunkFunction = Callable[[pa.Array], Sequence]

CHUNK_BYTES = 2 << 20
# Operations that run once per distinct word process a whole batch as one chunk.
BATCH_BYTES = 8 << 20
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
END_OF_TEXT = ""

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BUCKETS_PER_PARTITION = 4
_SPACE = ord(" ")


def make_translation_table(separators: str, fold_case: bool = True) -> bytes:
    """Build a byte table that maps ASCII ``separators`` to spaces and optionally lowercases A-Z."""
    table = bytes(range(256)).lower() if fold_case else bytes(range(256))
    return bytes(_SPACE if chr(byte) in separators else byte for byte in table)


def ascii_except(excluded: str) -> str:
    """Return all ASCII characters not in ``excluded``."""
    return "".join(chr(code) for code in range(128) if chr(code) not in excluded)


LOWERCASE_TRANSLATION = make_translation_table(string.whitespace)
CASE_PRESERVING_TRANSLATION = make_translation_table(string.whitespace, fold_case=False)


@dataclass(frozen=True)
class TokenisedTexts:
    """Dictionary-encoded texts. The word IDs of text ``i`` are ``ids[bounds[i]:bounds[i + 1]]``."""

    ids: np.ndarray
    bounds: np.ndarray
    vocabulary: pa.Array

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each vocabulary entry, stable across tasks."""
        hashes = map(xxhash.xxh3_64_intdigest, as_bytes(self.vocabulary))
        return np.fromiter(hashes, np.uint64, len(self.vocabulary))


def split_words(
    texts: pa.Array, letters: bytes = LOWERCASE_TRANSLATION
) -> TokenisedTexts:
    """Apply the translation table ``letters`` and split on spaces. A null text has no words."""
    encoded = as_bytes(texts)
    joined = b" ".join([b"", *encoded, b""]).translate(letters)
    in_word = np.frombuffer(joined, np.uint8) != _SPACE
    boundaries = np.flatnonzero(in_word[1:] != in_word[:-1]) + 1
    words_and_separators = pa.LargeStringArray.from_buffers(
        len(boundaries),
        pa.py_buffer(np.append(boundaries, len(joined))),
        pa.py_buffer(joined),
    )
    words = words_and_separators.take(
        np.arange(0, len(boundaries), 2)
    ).dictionary_encode()
    text_starts = lengths_to_offsets([len(text) + 1 for text in encoded])
    return TokenisedTexts(
        words.indices.to_numpy(),
        boundaries[::2].searchsorted(text_starts),
        words.dictionary,
    )


def as_bytes(texts: pa.Array) -> list[bytes]:
    """Return the texts as UTF-8 bytes, treating nulls as empty."""
    return (
        texts.cast(pa.large_binary())
        .fill_null(b"")
        .to_numpy(zero_copy_only=False)
        .tolist()
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijective mix of 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def iter_chunks(texts: pa.Array, chunk_bytes: int = CHUNK_BYTES) -> Iterator[pa.Array]:
    """Yield slices of about ``chunk_bytes`` bytes.

    Texts are never split, so memory usage also depends on the longest text.
    """
    offsets = lengths_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())
    return (
        texts[start:stop] for start, stop in iter_batch_ranges(offsets, chunk_bytes)
    )


def sanitize_text() -> Column:
    """Return the ``text`` column with invalid UTF-8 bytes replaced by U+FFFD."""
    return make_valid_utf8(col("text").cast("string"))


def with_text_result(
    docs: DataFrame,
    output_col: str,
    func: ChunkFunction,
    schema: str,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Add a struct column using ``func``, which maps a chunk of texts to one array per field.

    The UDF is evaluated once, even if the caller both filters on the column and selects it.
    """
    _limit_arrow_batch_size(docs.sparkSession, chunk_bytes)
    struct_type = StructType.fromDDL(schema)
    names = struct_type.names
    arrow_type = to_arrow_type(struct_type)

    @arrow_udf(struct_type)
    def process_batch(texts: pa.Array) -> pa.Array:
        results = map(func, iter_chunks(texts, chunk_bytes))
        chunks = [
            pa.StructArray.from_arrays(arrays, names).cast(arrow_type)
            for arrays in results
        ]
        return pa.chunked_array(chunks, arrow_type).combine_chunks()

    return docs.withColumn(output_col, evaluate_once(process_batch(sanitize_text())))


def with_text_columns(
    docs: DataFrame, func: ChunkFunction, schema: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Like ``with_text_result``, but add each field as a top-level column."""
    first_col, *other_cols = StructType.fromDDL(schema).names
    docs = with_text_result(docs, first_col, func, schema, chunk_bytes)
    return docs.withColumns(
        {name: col(first_col)[name] for name in (first_col, *other_cols)}
    )


def map_chunks(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Sequence],
    schema: str,
    chunk_bytes: int,
) -> DataFrame:
    """Map each chunk of rows to output columns with ``func``. Chunks are sized by ``text``."""
    _limit_arrow_batch_size(df.sparkSession, chunk_bytes)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offsets = lengths_to_offsets(
                pc.binary_length(batch["text"]).fill_null(0).to_numpy()
            )
            for start, stop in iter_batch_ranges(offsets, chunk_bytes):
                columns = list(func(batch[start:stop]))
                yield pa.record_batch(columns, names=arrow_schema.names).cast(
                    arrow_schema
                )

    return df.withColumn("text", sanitize_text()).mapInArrow(process_batches, schema)


def text_bytes(docs: DataFrame) -> int:
    """Return the total size of all texts in UTF-8 bytes."""
    return docs.agg(F.sum(octet_length(col("text").cast("string")))).first()[0] or 0


def bucket_count(spark: SparkSession, total_size: int, bucket_size: int) -> int:
    """Return a bucket count that respects ``bucket_size`` and gives each task several buckets."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(total_size // bucket_size + 1, _BUCKETS_PER_PARTITION * n_partitions)


def count_words(
    docs: DataFrame,
    is_marked: Column,
    tokeniser: Callable[[pa.Array], TokenisedTexts] = split_words,
) -> DataFrame:
    """Count each ``word`` in texts matching ``is_marked`` (``marked``) and the rest (``other``).

    ``END_OF_TEXT`` is counted once per text. Each chunk is pre-aggregated before the shuffle.
    """
    _limit_arrow_batch_size(docs.sparkSession, BATCH_BYTES)

    def count_per_chunk(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for flag in (True, False):
                group_texts = batch["text"].filter(pc.equal(batch["marked"], flag))
                for texts in iter_chunks(group_texts, BATCH_BYTES):
                    words = tokeniser(texts)
                    word_arrays = [
                        words.vocabulary.cast(pa.string()),
                        pa.array([END_OF_TEXT]),
                    ]
                    counts = np.append(np.bincount(words.ids), len(texts))
                    columns = [
                        pa.concat_arrays(word_arrays),
                        counts * flag,
                        counts * (not flag),
                    ]
                    yield pa.record_batch(columns, names=["word", "marked", "other"])

    return (
        docs.select(
            sanitize_text().alias("text"), is_marked.eqNullSafe(True).alias("marked")
        )
        .mapInArrow(count_per_chunk, "word string, marked long, other long")
        .groupBy("word")
        .agg(F.sum("marked").alias("marked"), F.sum("other").alias("other"))
    )


def _limit_arrow_batch_size(spark: SparkSession, chunk_bytes: int) -> None:
    """Limit Arrow batches to a few chunks, unless the session already sets a limit.

    Spark's default is 64 MB, and a task holds several off-heap copies of each batch.
    """
    if spark.conf.get(_BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(_BATCH_BYTES_SETTING, max(BATCH_BYTES, chunk_bytes))
