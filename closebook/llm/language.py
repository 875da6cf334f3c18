"""Compression-based language identification.

Each language has a raw-content Zstandard dictionary of sample text. A text is assigned to the
language whose dictionary compresses it best, and is rejected if the runner-up is too close.
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import explode, lit, regexp_extract_all, when

from closebook.llm.ragged import lengths_to_offsets, sum_per_list
from closebook.llm.samples import sample_by_column
from closebook.llm.words import (
    make_translation_table,
    as_bytes,
    ascii_except,
    sanitize_text,
    with_text_columns,
)
from closebook.session import materialise

UNDETERMINED = "und"

# Compress texts in independent segments. Otherwise a long text's own history would soon be a
# better dictionary than any language's.
_SEGMENT_BYTES = 2048
# Zstandard stores a segment uncompressed if the gain is small, which would make all languages tie
# on short texts. Prepending a run of zeros makes compression always worthwhile.
_WARMUP_PREFIX = bytes(64)
_LEVEL, _MIN_MATCH = 6, 4
_SNIPPET_PATTERN = r"(?s).{1,128}"
_LETTERS = make_translation_table(ascii_except(string.ascii_letters))


@dataclass(frozen=True)
class LanguageDictionaries:
    """Raw dictionary content for each language, ordered from most to least frequent."""

    contents: dict[str, bytes]

    def classify(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Return each text's predicted language and the fraction of bytes saved over the runner-up.

        Compression without a dictionary is included as a baseline, so an unknown script has no
        margin.
        """
        if not self.contents:
            return pa.repeat(UNDETERMINED, len(texts)), np.zeros(len(texts))
        segments_by_text = [
            _split_bytes(text, _SEGMENT_BYTES) for text in _normalize_texts(texts)
        ]
        offsets = lengths_to_offsets([len(segments) for segments in segments_by_text])
        all_segments = [
            segment for segments in segments_by_text for segment in segments
        ]
        contents = [*self.contents.values(), b""]
        sizes = np.stack(
            [
                sum_per_list(_compressed_sizes(all_segments, content), offsets)
                for content in contents
            ],
            axis=1,
        )
        runner_up = np.partition(sizes, 1, axis=1)[:, 1]
        margin = (runner_up - sizes[:, :-1].min(axis=1)) / np.maximum(runner_up, 1)
        return pa.array(list(self.contents)).take(sizes[:, :-1].argmin(axis=1)), margin


def train_language_dictionaries(
    docs: DataFrame, sample_size: int = 1_200, max_languages: int = 1_000
) -> LanguageDictionaries:
    """Build a dictionary for each ``lang`` by concatenating a bounded sample of its text.

    Each sample has up to ``sample_size`` snippets of 128 characters, drawn from anywhere in up to
    ``sample_size`` texts. Rows with no ``lang`` or no letters are ignored, and duplicates count
    once. Every text is compressed once per language, so exceeding ``max_languages`` is an error.
    """
    text_sample = sample_by_column(
        docs.where(_has_letter()), "lang", sample_size, max_languages
    )
    snippet_col = explode(regexp_extract_all("text", lit(_SNIPPET_PATTERN), 0))
    snippets = materialise(
        text_sample.rows.withColumn("text", snippet_col).where(_has_letter())
    )
    sampled_snippets = sample_by_column(
        snippets, "label", sample_size, max_languages
    ).rows
    table = sampled_snippets.toArrow().sort_by("text")
    contents = {}
    for language in sorted(
        text_sample.population, key=lambda name: (-text_sample.population[name], name)
    ):
        language_snippets = (
            table["text"].filter(pc.equal(table["label"], language)).combine_chunks()
        )
        contents[language] = b"".join(_normalize_texts(language_snippets))
    return LanguageDictionaries(contents)


def identify_languages(
    docs: DataFrame, dictionaries: LanguageDictionaries, min_margin: float = 0.02
) -> DataFrame:
    """Add ``lang_pred``, its ``margin`` from 0 to 1, and a ``rejected`` flag.

    Each row is classified independently on its full text. A row with a margin below ``min_margin``
    is rejected but keeps its prediction; ties go to the more frequent language. Texts that are null
    or have no letters get ``und`` with margin 0 and are rejected. If ``dictionaries`` is empty, all
    texts get ``und``, and only those with no letters are rejected.
    """
    predictions = with_text_columns(
        docs, dictionaries.classify, "lang_pred string, margin double"
    )
    is_ambiguous = (predictions["margin"] < min_margin) & lit(
        bool(dictionaries.contents)
    )
    return predictions.withColumns(
        {
            "lang_pred": when(_has_letter(), predictions["lang_pred"]).otherwise(
                UNDETERMINED
            ),
            "margin": when(_has_letter(), predictions["margin"]).otherwise(0.0),
            "rejected": ~_has_letter() | is_ambiguous,
        }
    )


def _has_letter() -> Column:
    return sanitize_text().rlike(r"\p{L}").eqNullSafe(True)


def _normalize_texts(texts: pa.Array) -> list[bytes]:
    """Reduce texts to lowercase words delimited by single spaces.

    Case, digits and punctuation carry little signal about the language.
    """
    lowered = as_bytes(pc.utf8_lower(texts))
    return [
        b" ".join([b"", *text.translate(_LETTERS).split(), b""]) for text in lowered
    ]


def _split_bytes(text: bytes, size: int) -> list[bytes]:
    return [text[start : start + size] for start in range(0, len(text), size)]


def _compressed_sizes(segments: list[bytes], content: bytes) -> np.ndarray:
    compress = _build_compressor(content).compress
    sizes = [len(compress(_WARMUP_PREFIX + segment)) for segment in segments]
    return np.maximum(np.array(sizes) - len(compress(_WARMUP_PREFIX)), 1)


def _build_compressor(content: bytes) -> zstandard.ZstdCompressor:
    params = zstandard.ZstdCompressionParameters.from_level(
        _LEVEL,
        source_size=_SEGMENT_BYTES,
        dict_size=len(content),
        min_match=_MIN_MATCH,
        format=zstandard.FORMAT_ZSTD1_MAGICLESS,
        write_content_size=False,
    )
    dictionary = zstandard.ZstdCompressionDict(
        content, dict_type=zstandard.DICT_TYPE_RAWCONTENT
    )
    dictionary.precompute_compress(compression_params=params)
    return zstandard.ZstdCompressor(dict_data=dictionary, compression_params=params)
