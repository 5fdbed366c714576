"""Check that every job with an exact result matches its reference SQL query."""

from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pytest

from driftwatch.jobs import JOBS
from driftwatch.operators.groups import MAX_GROUP_ROWS_OPTION
from driftwatch.sources.schemas import INPUT_TABLES
from tests.compare import assert_same_rows, run_sql
from tests.sites import write_table
from tests.statements import REFERENCE_QUERIES

# Simulate a cluster run: disable broadcast joins and partition coalescing, and treat high-volume
# series as oversized groups. Also use a non-default time zone and ANSI mode.
NON_DEFAULT_SPARK_OPTIONS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "5",
    MAX_GROUP_ROWS_OPTION: "15",
    "spark.sql.session.timeZone": "Pacific/Chatham",
    "spark.sql.ansi.enabled": "false",
}


@pytest.fixture(scope="module")
def folders(data_root, messy_dir, tmp_path_factory) -> dict[str, str]:
    empty_dir = tmp_path_factory.mktemp("empty")
    for name in INPUT_TABLES:
        write_table(empty_dir, name, [])
    return {
        "example": str(data_root / "sf0.001"),
        "messy": messy_dir,
        "empty": str(empty_dir),
    }


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, since query planning dominates jobs this small."""
    non_default_spark = spark.newSession()
    for option, value in NON_DEFAULT_SPARK_OPTIONS.items():
        non_default_spark.conf.set(option, value)

    def run_job(name: str, tables: str) -> pa.Table:
        return JOBS[name](
            non_default_spark if tables == "messy" else spark, folders[tables]
        ).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]
    pool = ThreadPoolExecutor(max_workers=4)
    yield {
        (case["name"], case["tables"]): pool.submit(run_job, **case) for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["example", "messy", "empty"])
@pytest.mark.parametrize("name", REFERENCE_QUERIES)
def test_job_matches_reference_query(results, folders, name, tables):
    expected = run_sql(REFERENCE_QUERIES[name], folders[tables])
    if tables == "messy":
        assert expected.num_rows > 0
    assert_same_rows(results[name, tables].result(), expected)


@pytest.mark.parametrize("tables", ["messy", "empty"])
@pytest.mark.parametrize(
    "name", [name for name in JOBS if name not in REFERENCE_QUERIES]
)
def test_job_without_reference_query_returns_rows_only_for_nonempty_input(
    results, name, tables
):
    assert (results[name, tables].result().num_rows > 0) == (tables == "messy")
