"""Helpers for reading report output without Spark and injecting mid-run failures."""

from __future__ import annotations

import csv
from collections.abc import Iterator
from contextlib import contextmanager
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql.functions import assert_true, expr

from closebook.files import Folder

INJECTED_FAILURE_MESSAGE = "stopped for the test"


def read_csv_rows(partition_dir: Path | str) -> list[dict[str, str]]:
    """Read the records in one date partition of a report, in file name order."""
    rows = []
    for path in sorted(Path(partition_dir).glob("*.csv")):
        with path.open(newline="", encoding="utf-8") as file:
            rows += csv.DictReader(file)
    return rows


def read_all_reports(out_dir: Path) -> dict[str, list[tuple]]:
    """Return the sorted rows of every report's date partitions, keyed by relative path."""
    return {
        str(partition.relative_to(out_dir)): sorted(
            tuple(row.items()) for row in read_csv_rows(partition)
        )
        for partition in out_dir.glob("*/*=*")
    }


def inject_failure(df: DataFrame, condition: str) -> DataFrame:
    """Pass rows through unchanged, failing any task that processes a row matching ``condition``."""
    return df.where(assert_true(~expr(condition), INJECTED_FAILURE_MESSAGE).isNull())


@contextmanager
def stopped_before_commit(table_name: str) -> Iterator[None]:
    """Inject and expect a failure after a table's data is written but before it is committed."""
    original_create_text = Folder.create_text

    def create_text_or_fail(folder: Folder, name: str, text: str) -> None:
        if folder.path.endswith(table_name):
            raise OSError(INJECTED_FAILURE_MESSAGE)
        original_create_text(folder, name, text)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match=INJECTED_FAILURE_MESSAGE
    ):
        patch.setattr(Folder, "create_text", create_text_or_fail)
        yield
