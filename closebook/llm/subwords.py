"""Tokenise text with a fixed, pretrained byte-pair encoding (BPE) vocabulary."""

from __future__ import annotations

import base64
import os
from dataclasses import dataclass
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark.sql import DataFrame

from closebook.llm.ragged import lengths_to_offsets, concat_ranges
from closebook.llm.words import (
    BATCH_BYTES,
    TokenisedTexts,
    as_bytes,
    split_words,
    with_text_columns,
)

DEFAULT_RANK_FILE = "byte_bpe_multi_50k.tiktoken"

# BPE merges never cross word boundaries. Longer words are first split into 64-character chunks.
_PRETOKENIZE_PATTERN = r" ?[^ ]{1,64}"


@dataclass(frozen=True)
class SubwordVocabulary:
    """Subword byte strings indexed by token id. The next id is the end-of-text token."""

    pieces: tuple[bytes, ...]

    @classmethod
    def read(cls, rank_file: str | None = None) -> SubwordVocabulary:
        """Read a tiktoken rank file, by default from the ``TOKENIZER_DIR`` directory.

        The file is only needed on the driver.
        """
        if not rank_file and "TOKENIZER_DIR" not in os.environ:
            raise ValueError(
                f"set TOKENIZER_DIR to the folder with {DEFAULT_RANK_FILE}"
            )
        path = Path(rank_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANK_FILE))
        ranks = {
            int(rank): piece
            for piece, rank in map(str.split, path.read_text().splitlines())
        }
        return cls(tuple(base64.b64decode(ranks[rank]) for rank in range(len(ranks))))

    def __reduce__(self) -> tuple:
        return type(self), (self.pieces,)

    @property
    def end_id(self) -> int:
        """The end-of-text token id, also used as the context for a text's first subword."""
        return len(self.pieces)

    @property
    def id_type(self) -> np.dtype:
        """The smallest integer dtype that fits every token id."""
        return np.min_scalar_type(self.end_id)

    def pack(self, texts: pa.Array) -> pa.Array:
        """Encode each text as token ids packed into bytes, terminated by ``end_id``."""
        return self.pack_words(split_words(texts))

    def pack_words(self, words: TokenisedTexts) -> pa.Array:
        """Pack texts that are already split into words, encoding each distinct word only once."""
        token_ids, word_offsets = self._spell(words.vocabulary)
        lengths = np.diff(word_offsets).take(words.ids)
        ids = token_ids.take(concat_ranges(word_offsets.take(words.ids), lengths))
        text_offsets = lengths_to_offsets(lengths)[words.bounds]
        ids = np.insert(ids, text_offsets[1:], self.end_id)
        byte_offsets = (text_offsets + np.arange(len(text_offsets))) * ids.itemsize
        buffers = [None, pa.py_buffer(byte_offsets), pa.py_buffer(ids)]
        return pa.Array.from_buffers(pa.large_binary(), len(text_offsets) - 1, buffers)

    def unpack(self, packed: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Unpack texts into a flat array of token ids and per-text offsets."""
        texts = as_bytes(packed)
        offsets = (
            lengths_to_offsets([len(text) for text in texts]) // self.id_type.itemsize
        )
        return np.frombuffer(b"".join(texts), self.id_type), offsets

    def _spell(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Encode each word with a leading space, returning flat token ids and per-word offsets."""
        text = " ".join(["", *words.to_numpy(zero_copy_only=False)])
        ids = self._encoding.encode_to_numpy(text, disallowed_special=()).astype(
            self.id_type
        )
        word_starts = lengths_to_offsets(pc.binary_length(words).to_numpy() + 1)
        return ids, lengths_to_offsets(self._lengths[ids]).searchsorted(word_starts)

    @cached_property
    def _encoding(self) -> tiktoken.Encoding:
        ranks = {piece: rank for rank, piece in enumerate(self.pieces)}
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZE_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _lengths(self) -> np.ndarray:
        return np.array([len(piece) for piece in self.pieces])


def with_subwords(docs: DataFrame, vocabulary: SubwordVocabulary) -> DataFrame:
    """Replace ``text`` with a ``subwords`` column of packed token ids, lowercasing A-Z first.

    Null text is treated as empty. Persist the result so training and scoring share one tokenisation.
    """
    return with_text_columns(
        docs, lambda texts: [vocabulary.pack(texts)], "subwords binary", BATCH_BYTES
    ).drop("text")
