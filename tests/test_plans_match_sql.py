"""Check that each plan with an exact result matches its DuckDB query and avoids unscalable physical operators."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from plaudit.plans.catalogue import PLANS, get_equivalent_sql
from tests.comparing import assert_tables_equal, run_sql

EXACT_PLANS = [name for name in PLANS if get_equivalent_sql(name)]

UNSCALABLE_OPERATORS = (
    "CartesianProduct",
    "BroadcastNestedLoopJoin",
    "EvalPython",
    "collect_list",
    "collect_set",
)


def check(spark, name, archive):
    result_df = PLANS[name](spark, archive)
    assert_tables_equal(result_df, run_sql(archive, get_equivalent_sql(name)))
    physical_plan = result_df._jdf.queryExecution().executedPlan().toString()
    assert not [
        operator for operator in UNSCALABLE_OPERATORS if operator in physical_plan
    ]


@pytest.fixture(scope="module")
def outcomes(spark, request):
    """Run the selected checks concurrently and yield their futures; one check on such small tables leaves most cores idle."""
    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["tables"], case["name"]): pool.submit(
            check, spark, case["name"], request.getfixturevalue(case["tables"])
        )
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXACT_PLANS)
@pytest.mark.parametrize("tables", ["archive", "awkward_archive", "empty_archive"])
def test_plan_matches_sql(outcomes, tables, name):
    outcomes[tables, name].result()
