"""Test reports against hand-calculated results that are independent of their SQL definitions."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime
from decimal import Decimal

import pytest

from sportello.jobs import discover_jobs
from tests.support import assert_same_rows, collect_rows, write_bank
from tests.worked_examples import EXAMPLES

PARSERS = {
    "bigint": int,
    "boolean": {"true": True, "false": False}.get,
    "date": date.fromisoformat,
    "double": float,
    "string": str,
    "timestamp_ntz": datetime.fromisoformat,
}


@pytest.fixture(scope="module")
def results(spark, tmp_path_factory):
    """Map each job name to a future holding its output column types and rows.

    Jobs run concurrently because a single job leaves most cores idle.
    """
    jobs = discover_jobs()
    base_dir = tmp_path_factory.mktemp("examples")

    def run_job(name: str) -> tuple[list[str], list[tuple]]:
        df = jobs[name](spark, write_bank(base_dir / name, **EXAMPLES[name].bank))
        return [dtype for _, dtype in df.dtypes], collect_rows(
            df.filter(EXAMPLES[name].where)
        )

    pool = ThreadPoolExecutor(max_workers=4)
    yield {name: pool.submit(run_job, name) for name in EXAMPLES}
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXAMPLES)
def test_job_returns_expected_types_and_rows(results, name):
    def parse_value(text: str, dtype: str):
        return None if text == "-" else PARSERS.get(dtype, Decimal)(text)

    dtypes, rows = results[name].result()
    assert dtypes == EXAMPLES[name].types.split()
    lines = EXAMPLES[name].rows.splitlines()
    assert_same_rows(
        rows, [tuple(map(parse_value, line.split(), dtypes)) for line in lines]
    )
