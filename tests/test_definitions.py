"""Test that every job with a SQL definition returns the same result as that query."""

import inspect
from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from sportello.definitions import load_sql_definitions
from sportello.jobs import discover_jobs
from tests.awkward_bank import generate_edge_case_tables
from tests.support import (
    assert_matches_definition,
    assert_same_rows,
    run_query,
    collect_rows,
    get_sample_data_path,
    write_bank,
)

JOBS = discover_jobs()
DEFINITIONS = load_sql_definitions()


def later(value):
    """Shift a date or timestamp forward 28 years, a full cycle of leap years and weekdays.

    Other values are returned unchanged.
    """
    return value.replace(year=value.year + 28) if isinstance(value, date) else value


def get_shifted_date_arguments(job_name: str) -> dict:
    parameters = inspect.signature(JOBS[job_name]).parameters.values()
    return {
        param.name: later(param.default)
        for param in parameters
        if isinstance(param.default, date)
    }


CASES = [
    (name, dataset)
    for name in DEFINITIONS
    for dataset in ("sample", "awkward_without_broadcasts", "awkward_years_later")
    if dataset != "awkward_years_later" or get_shifted_date_arguments(name)
]


@pytest.fixture(scope="module")
def comparisons(request, spark, cluster_spark, awkward, tmp_path_factory):
    """Run the selected cases concurrently, since a single job on small inputs leaves most cores idle."""
    shifted_tables = {
        table: [{column: later(value) for column, value in row.items()} for row in rows]
        for table, rows in generate_edge_case_tables().items()
    }
    shifted_path = write_bank(tmp_path_factory.mktemp("later"), **shifted_tables)
    sample_path = get_sample_data_path("sf0.01")

    def run_comparison(name: str, dataset: str) -> None:
        if dataset == "sample":
            assert_matches_definition(JOBS[name](spark, sample_path), name, sample_path)
        elif dataset == "awkward_without_broadcasts":
            assert_matches_definition(JOBS[name](cluster_spark, awkward), name, awkward)
        else:
            result = JOBS[name](spark, shifted_path, **get_shifted_date_arguments(name))
            expected = [
                tuple(map(later, row)) for row in run_query(awkward, DEFINITIONS[name])
            ]
            assert_same_rows(collect_rows(result), expected)

    selected_cases = [
        (item.callspec.params["name"], item.callspec.params["bank"])
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {case: pool.submit(run_comparison, *case) for case in selected_cases}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(("name", "bank"), CASES)
def test_job_matches_sql_definition(comparisons, name, bank):
    comparisons[name, bank].result()


def test_every_definition_returns_rows_on_edge_case_data(awkward):
    assert [
        name for name, sql in DEFINITIONS.items() if not run_query(awkward, sql)
    ] == []
