"""Apply change files to the stored bank balances. The source table is never modified."""

from __future__ import annotations

import uuid
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from closebook.operators.conform import TableRules
from closebook.operators.joins import anti_join
from closebook.operators.keyed import (
    DELETE,
    UPDATE,
    apply_changes,
    delete_by_key,
    update_by_key,
)
from closebook.operators.reshape import empty_frame
from closebook.plans.inbox.bank_changes import (
    ARRIVAL_ORDER,
    BANK_KEY,
    CHANGE_RULES,
    CHANGED_COLUMNS,
    filter_valid_changes,
    filter_change_files,
    validate_changes,
    rejected,
)
from closebook.session import materialise, new_run_dir, run_concurrently
from closebook.sinks.tables import Load, VersionedTable
from closebook.sources.books import Books
from closebook.sources.schemas import SCHEMAS

_OUTPUT_COLUMNS = ("id", *BANK_KEY, *CHANGED_COLUMNS)


class BankBalanceStore:
    """Bank balances updated incrementally from change files, each applied exactly once.

    A run first logs its input files and rejected lines under a unique run ID, then commits that
    ID together with the new balances. Logs from uncommitted runs are ignored, so a run is atomic
    even if it is interrupted.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._spark, self._path = spark, path
        schema = f"{SCHEMAS['bank_balances']}, inserted boolean"
        self.table = VersionedTable(spark, f"{path}/balances", schema)

    def merge(self, books: Books, rules: TableRules = CHANGE_RULES) -> DataFrame:
        """Apply pending change files in arrival order and return the balances.

        The first run starts from ``books.bank_balances``. ``inserted`` flags the rows added since.
        """
        # An empty file may still be uploading, so do not mark it as applied.
        pending_files = filter_change_files(books.inbox_files).where("content <> ''")
        balances = books.bank_balances.withColumn("inserted", lit(False))
        if self.table.loads():
            pending_files = anti_join(
                pending_files, self.applied_files(), ["file_name"]
            )
            balances = self.table.read()
            if pending_files.isEmpty():
                return balances

        run_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S}-{uuid.uuid4().hex}"
        validated_df = materialise(validate_changes(pending_files, rules))
        run_concurrently(
            self._spark,
            lambda: pending_files.select("file_name").write.parquet(
                self._record("applied_files", run_id)
            ),
            lambda: rejected(validated_df).write.parquet(
                self._record("rejected_lines", run_id)
            ),
        )
        changes = filter_valid_changes(validated_df).withColumn("inserted", lit(True))
        merged_df = apply_changes(
            balances, changes, BANK_KEY, _get_update_columns(changes), ARRIVAL_ORDER
        )
        self.table.replace(merged_df, Load(run_id))
        return self.table.read()

    def applied_files(self) -> DataFrame:
        """Return the names of the change files already applied to the table."""
        return self._recorded("applied_files", "file_name string")

    def rejected_lines(self) -> DataFrame:
        """Return lines from applied files that failed validation, with their raw text and error."""
        schema = "file_name string, line_no int, error string, line string"
        return self._recorded("rejected_lines", schema)

    def _record(self, log_name: str, run_id: str) -> str:
        return f"{self._path}/{log_name}/{run_id}"

    def _recorded(self, log_name: str, schema: str) -> DataFrame:
        committed_paths = [
            self._record(log_name, run_id) for run_id in self.table.loads()
        ]
        if not committed_paths:
            return empty_frame(self._spark, schema)
        return self._spark.read.schema(schema).parquet(*committed_paths)


def write_validated_changes(
    books: Books, path: str, rules: TableRules = CHANGE_RULES
) -> DataFrame:
    """Validate all change files and write every line with its raw text and ``error``."""
    return _write_table(validate_changes(books.inbox_files, rules), path)


def write_updated_balances(
    books: Books, path: str, rules: TableRules = CHANGE_RULES
) -> DataFrame:
    """Apply only the update records and write the resulting bank balances."""
    updates = _get_accepted_changes(books, rules, UPDATE)
    updated_df = update_by_key(
        books.bank_balances,
        updates,
        BANK_KEY,
        _get_update_columns(updates),
        ARRIVAL_ORDER,
    )
    return _write_table(updated_df, path)


def write_remaining_balances(
    books: Books, path: str, rules: TableRules = CHANGE_RULES
) -> DataFrame:
    """Apply only the delete records and write the remaining bank balances."""
    deletes = _get_accepted_changes(books, rules, DELETE)
    return _write_table(delete_by_key(books.bank_balances, deletes, BANK_KEY), path)


def _get_accepted_changes(books: Books, rules: TableRules, op: str) -> DataFrame:
    return filter_valid_changes(validate_changes(books.inbox_files, rules)).where(
        col("op") == op
    )


def _get_update_columns(changes: DataFrame) -> list[str]:
    """Return the columns to update. Columns dropped by the rules keep their stored values."""
    return [name for name in CHANGED_COLUMNS if name in changes.columns]


def _write_table(df: DataFrame, path: str) -> DataFrame:
    table = VersionedTable(df.sparkSession, path, df.schema)
    table.replace(df)
    return table.read()


def bank_change_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all change records, cast to the bank schema or flagged with the failing field."""
    validated_df = write_validated_changes(
        Books(spark, data_dir), new_run_dir(spark, "bank-changes")
    )
    return validated_df.drop("arrived_at", "line")


def bank_update_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bank balances with all updates applied."""
    balances = write_updated_balances(
        Books(spark, data_dir), new_run_dir(spark, "bank-update")
    )
    return balances.select(*_OUTPUT_COLUMNS, "updated")


def bank_delete_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bank balances with all deletes applied."""
    balances = write_remaining_balances(
        Books(spark, data_dir), new_run_dir(spark, "bank-delete")
    )
    return balances.select(*_OUTPUT_COLUMNS)


def bank_changes_merge(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the bank balances with all inserts, updates and deletes applied."""
    store = BankBalanceStore(spark, new_run_dir(spark, "bank-merge"))
    return store.merge(Books(spark, data_dir)).select(*_OUTPUT_COLUMNS, "inserted")
