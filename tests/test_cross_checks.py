"""Jobs with cross-check SQL match DuckDB's results exactly, and all jobs handle empty input."""

from concurrent.futures import ThreadPoolExecutor
from itertools import product

import pytest

from changelake.crosscheck import cross_check_statements
from changelake.jobs import all_jobs
from tests.awkward import EXPORTS, write_edge_case_dataset, write_table
from tests.support import Dataset, assert_same_rows, collect_rows, spark_settings

STATEMENTS = cross_check_statements()
JOBS = all_jobs()

# These datasets contain an export with colliding column names, which any job that loads all exports must reject.
REJECTED_CASES = [
    ("all_tables_capture_run", "awkward"),
    ("all_tables_capture_run", "empty"),
]


def get_accepted_cases(job_names, *datasets):
    return [case for case in product(job_names, datasets) if case not in REJECTED_CASES]


@pytest.fixture(scope="module")
def results(request, spark):
    """Yield futures for the selected tests' jobs. Jobs are mostly idle on small data, so they run concurrently."""

    def run_job(name, dataset):
        session = spark.newSession()
        with spark_settings(session, dataset.settings):
            return JOBS[name](session, dataset.path).toArrow()

    module_items = [item for item in request.session.items if item.path == request.path]
    selected_cases = [
        item.callspec.params for item in module_items if "results" in item.fixturenames
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["data"]): pool.submit(
                run_job, case["name"], request.getfixturevalue(case["data"])
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "data"), get_accepted_cases(sorted(JOBS), "empty"))
def test_job_runs_on_empty_tables(results, empty, name, data):
    actual = results[name, data].result()

    if name in STATEMENTS:
        assert_same_rows(
            collect_rows(actual), collect_rows(empty.run(STATEMENTS[name]))
        )


@pytest.mark.parametrize(("name", "data"), REJECTED_CASES)
def test_job_rejects_colliding_column_names(results, name, data):
    with pytest.raises(ValueError, match="Several names become a_b"):
        results[name, data].result()


@pytest.mark.parametrize("messages", [0, 100])
def test_all_exports_are_captured_when_column_names_are_unique(
    spark, tmp_path, messages
):
    write_edge_case_dataset(tmp_path, messages=messages)
    write_table(
        tmp_path,
        "csv_files",
        [(name, lines[0].replace("a-b", "a-c")) for name, lines in EXPORTS.items()],
    )

    actual = JOBS["all_tables_capture_run"](spark, str(tmp_path))

    assert_same_rows(
        actual,
        collect_rows(Dataset(tmp_path).run(STATEMENTS["all_tables_capture_run"])),
    )
