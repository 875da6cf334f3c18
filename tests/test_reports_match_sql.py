"""Test that reports match their reference SQL on dirty, fuzzed and empty tables."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from closebook.expected_sql import build_expected_sql, list_sql_names
from closebook.queries import discover_queries
from closebook.sources.books import table_path
from closebook.sources.schemas import SCHEMAS
from tests.compare import assert_matches_sql, assert_rows_equal, get_physical_plan
from tests.tangled import write_fuzzed_tables

QUERIES = discover_queries()
METADATA_QUERIES = (
    "candidate_key_discovery data_freshness primary_key_audit table_catalog".split()
)


@pytest.fixture(scope="module")
def tangled_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("tangled")
    write_fuzzed_tables(small_dir, output_dir)
    return str(output_dir)


@pytest.fixture(scope="module")
def empty_dir(small_dir, tmp_path_factory):
    output_dir = tmp_path_factory.mktemp("empty")
    for name in SCHEMAS:
        pq.write_table(
            pq.read_table(table_path(small_dir, name))[:0], table_path(output_dir, name)
        )
    return str(output_dir)


@pytest.fixture(scope="module", params=["odd_dir", "tangled_dir", "empty_dir"])
def checks(request, spark):
    """Run the selected report checks concurrently against one dataset.

    On small tables, query planning dominates, so a serial run would leave most cores idle.
    """
    data_dir = request.getfixturevalue(request.param)
    tests = [item for item in request.session.items if "checks" in item.fixturenames]
    names = sorted({item.callspec.params["name"] for item in tests})
    with ThreadPoolExecutor(4) as pool:
        yield request.param, {
            name: pool.submit(check, spark, data_dir, name) for name in names
        }
        pool.shutdown(cancel_futures=True)


def check(spark, data_dir, name):
    report = QUERIES[name](spark, data_dir)
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", get_physical_plan(report)
    )
    if name in list_sql_names():
        return assert_matches_sql(report, build_expected_sql(name), data_dir)
    return len(report.collect())


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_report(checks, name):
    dataset, futures = checks
    expects_rows = dataset != "empty_dir" or name in METADATA_QUERIES
    assert bool(futures[name].result()) == expects_rows


def test_only_model_fit_search_and_approximate_reports_lack_reference_sql():
    assert set(QUERIES) - list_sql_names() == {
        "approx_booking_delays",
        "approx_trade_counts",
        "candidate_key_discovery",
        "coin_return_factors",
        "vol_smile_fit",
        "zero_curve_bootstrap",
    }


def test_docs_list_every_report():
    report_docs = (Path(__file__).parents[1] / "docs/reports.md").read_text()
    assert sorted(re.findall(r"^\| `(\w+)`", report_docs, re.MULTILINE)) == sorted(
        QUERIES
    )


@pytest.mark.parametrize(
    "other", [[("a", 1.001)], [("a", None)], [("b", 1.0)], [("a", 1.0), ("a", 1.0)], []]
)
def test_assert_rows_equal_detects_mismatch(other):
    with pytest.raises(AssertionError):
        assert_rows_equal([("a", 1.0)], other)
