"""Identify deliveries by content so that renamed or reused names cannot duplicate or lose data."""

from __future__ import annotations

from urllib.parse import quote

from pyspark.sql import DataFrame
from pyspark.sql.functions import count

from closebook.files import Folder
from closebook.functions import row_hash
from closebook.functions.amounts import exact_sum


def compute_fingerprint(df: DataFrame) -> str:
    """Fingerprint ``df`` by row count and sum of row hashes, ignoring order and partitioning."""
    row_count, hash_sum = df.agg(count("*"), exact_sum(row_hash(df.columns))).first()
    return f"{row_count}_{hash_sum}"


class DeliveryLog:
    """Log of a table's delivery names and fingerprints, stored in a directory that readers skip."""

    def __init__(self, table: Folder):
        self._table = table

    def first_name(self, name: str, df: DataFrame) -> str:
        """Record a delivery and return the name under which its content was first recorded.

        Raises ``ValueError`` if ``name`` was already used for different content.
        """
        fingerprint = compute_fingerprint(df)
        if self._set_once("content", name, fingerprint) != fingerprint:
            raise ValueError(
                f"the name {name!r} was already used for a delivery with other rows"
            )
        return self._set_once("name", fingerprint, name)

    def is_loaded(self, name: str) -> bool:
        """Return whether the delivery has been fully loaded."""
        return self._table.exists(_log_entry_path("loaded", name))

    def mark_loaded(self, name: str) -> None:
        """Mark the delivery as fully loaded."""
        self._set_once("loaded", name, "")

    def _set_once(self, entry_type: str, key: str, value: str) -> str:
        if not self._table.exists(_log_entry_path(entry_type, key)):
            self._table.create_text(_log_entry_path(entry_type, key), value)
        return self._table.read_text(_log_entry_path(entry_type, key))


def _log_entry_path(entry_type: str, key: str) -> str:
    return f"_deliveries/{entry_type}-{quote(key, safe='')}"
