"""Compare every job with its SQL or Python reference implementation on the sample, edge-case and empty datasets."""

import threading
from concurrent.futures import ThreadPoolExecutor
from pathlib import Path

import pytest

from polyloom.session import session_settings
from tests.jobs.expected import EXACT_JOBS, JOBS, assert_expected_result
from tests.support.plans import get_query_plan
from tests.support.settings import FORCE_SKEW_HANDLING_SETTINGS
from tests.support.shops import write_edge_case_dataset, write_shop_dataset


@pytest.fixture(scope="module", params=["sample", "awkward", "empty"])
def shop_and_results(request, spark, sample_shop, tmp_path_factory):
    """Yield a dataset path and futures for the selected jobs. Small jobs mostly wait, so they run concurrently.

    Each result includes its query plan. On the edge-case dataset, it also includes the plans of the job's writes.
    """
    dataset_dir = tmp_path_factory.mktemp(request.param)
    shop = {
        "sample": lambda: sample_shop,
        "awkward": lambda: write_edge_case_dataset(
            Path(sample_shop).with_name("sf0.001"), dataset_dir
        ),
        "empty": lambda: write_shop_dataset(dataset_dir),
    }[request.param]()
    cases = [
        item.callspec.params
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    selected_jobs = [
        case["name"] for case in cases if case[request.fixturename] == request.param
    ]

    dataframe_cls = type(spark.range(0))
    thread_state = threading.local()
    original_write_getter = dataframe_cls.write.fget

    def capture_write_plan(df):
        getattr(thread_state, "plans", []).append(get_query_plan(df))
        return original_write_getter(df)

    def run_job(name):
        thread_state.plans = []
        result_df = JOBS[name](spark, shop)
        return result_df.toArrow(), "\n".join(
            [*thread_state.plans, get_query_plan(result_df)]
        )

    settings = FORCE_SKEW_HANDLING_SETTINGS if request.param == "awkward" else {}
    with session_settings(spark, settings), pytest.MonkeyPatch.context() as patch:
        if request.param == "awkward":
            patch.setattr(dataframe_cls, "write", property(capture_write_plan))
        pool = ThreadPoolExecutor(6)
        yield shop, {name: pool.submit(run_job, name) for name in selected_jobs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", JOBS)
def test_job_result_and_query_plan(shop_and_results, name):
    shop, futures = shop_and_results
    result_table, plan = futures[name].result()
    if name in EXACT_JOBS:
        assert_expected_result(name, shop, result_table)
    for forbidden_operator in (
        "CartesianProduct",
        "BroadcastNestedLoopJoin",
        "BatchEvalPython",
    ):
        assert forbidden_operator not in plan
