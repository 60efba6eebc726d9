"""Tests for query results against reference SQL, and for query and write physical plans."""

import re
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from tests.datasets import physical_plan
from tillproof.queries import catalogue
from tillproof.sources.scratch import materialize

QUERIES = catalogue.all_queries()
QUERIES_WITH_SQL = [name for name in QUERIES if catalogue.has_sql(name)]
MAIN_JOBS = [
    "fee_report_table",
    "fee_audit_listed_merchants",
    "cost_consolidation_job",
    "daily_checks_job",
    "report_period_verdicts",
    "rate_file_ingest",
]
QUERY_CASES = [
    *((name, "rough_data") for name in QUERIES_WITH_SQL),
    *((name, "random_data") for name in QUERIES_WITH_SQL),
    *((name, "medium_data") for name in MAIN_JOBS),
    *((name, "empty_data") for name in QUERIES),
]
# Uniformly distributed mismatches produce no hotspots.
EXPECTED_EMPTY_CASES = {("fee_mismatch_hotspots", "random_data")}
UNSCALABLE_OPERATORS = re.compile(
    "CartesianProduct|NestedLoopJoin|BatchEvalPython|FlatMapGroups"
)


def assert_scalable(plan: str) -> None:
    assert not UNSCALABLE_OPERATORS.findall(plan)


@pytest.fixture(scope="module")
def started(request, spark, watching_writes):
    """Run the selected tests' queries concurrently, as each uses only 1-2 cores on small tables."""

    def run_query(name: str, data_dir: str):
        return materialize(QUERIES[name](spark, data_dir), "result")

    selected_tests = [
        item for item in request.session.items if "started" in item.fixturenames
    ]
    with watching_writes(assert_scalable), ThreadPoolExecutor(4) as pool:
        yield {
            (name, dataset): pool.submit(
                run_query, name, request.getfixturevalue(dataset)
            )
            for name, dataset in (
                item.callspec.params["run"] for item in selected_tests
            )
        }
        pool.shutdown(cancel_futures=True)


def test_scans_prune_columns_and_push_down_date_filter(spark, medium_data):
    plan = physical_plan(QUERIES["sales_costs_daily"](spark, medium_data))
    assert "GreaterThanOrEqual(fecha_tx,2025-01-01" in plan
    assert "struct<id:bigint,transaction_type:string,issuer_name:string>" in plan


@pytest.mark.parametrize(
    "name",
    [
        "reconciliation_daily_drilldown",
        "settlement_cost_matching",
        "rolling_period_report",
    ],
)
def test_single_shuffle(spark, medium_data, name):
    assert physical_plan(QUERIES[name](spark, medium_data)).count("Exchange") == 1


@pytest.mark.parametrize(
    ("name", "scans", "shuffles"),
    [
        ("sales_costs_daily", 2, 3),
        ("fee_repaired_settlements", 2, 3),
        ("fee_discrepancies", 4, 10),
    ],
)
def test_largest_tables_are_not_rescanned_or_reshuffled(
    like_a_cluster, medium_data, name, scans, shuffles
):
    plan = physical_plan(QUERIES[name](like_a_cluster, medium_data))
    assert (plan.count("FileScan"), plan.count("Exchange")) == (scans, shuffles)


def test_clipping_scans_settlements_once(spark, medium_data, watching_writes):
    plans = []
    with watching_writes(plans.append):
        QUERIES["clipped_amount_baselines"](spark, medium_data)
    assert len(plans) > 4 and sum("transaction_type" in plan for plan in plans) == 1


def test_every_query_is_listed_in_the_documentation():
    docs = (
        Path(__file__)
        .parents[1]
        .joinpath("docs", "queries.md")
        .read_text(encoding="utf-8")
    )
    assert re.findall(r"^\| `(\w+)`", docs, re.MULTILINE) == list(QUERIES)
