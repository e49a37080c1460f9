"""Check reports against their reference SQL on generated and edge-case data, and for no rows on empty data."""

import sys
from concurrent.futures import ThreadPoolExecutor

import pytest

from shelfscore.plans.scratch import scratch_scope
from shelfscore.queries.index import REPORTS
from shelfscore.sources.tables import ALL_TABLES
from tests.support import (
    LARGE_SCALE_SETTINGS,
    assert_matches_sql,
    data_folder,
    settings,
    write_table,
)

REPORT_SQL = {
    name: sql
    for name, report in REPORTS.items()
    if (sql := getattr(sys.modules[report.__module__], f"{name.upper()}_SQL", None))
}


@pytest.fixture(scope="module")
def folders(awkward_folder, tmp_path_factory):
    empty_dir = str(tmp_path_factory.mktemp("empty"))
    for table in ALL_TABLES:
        write_table(table, [], table.path_in(empty_dir))
    return {
        "generated": data_folder("sf0.01"),
        "awkward": awkward_folder,
        "empty": empty_dir,
    }


@pytest.fixture(scope="module")
def running(request, spark, folders):
    """Yield futures for the selected reports, run concurrently because one small report leaves most cores idle."""

    def run_report(name, data):
        session = spark.newSession()
        with settings(
            session, LARGE_SCALE_SETTINGS if data == "awkward" else {}
        ), scratch_scope(session):
            return REPORTS[name](session, folders[data]).toArrow()

    selected_cases = (
        test.callspec.params
        for test in request.session.items
        if test.module is request.module
    )
    thread_pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["data"]): thread_pool.submit(run_report, **case)
        for case in selected_cases
    }
    thread_pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", REPORT_SQL)
@pytest.mark.parametrize("data", ["generated", "awkward"])
def test_report_matches_reference_sql(running, folders, name, data):
    assert_matches_sql(running[name, data].result(), REPORT_SQL[name], folders[data])


@pytest.mark.parametrize("name", REPORTS)
@pytest.mark.parametrize("data", ["empty"])
def test_report_returns_no_rows_for_empty_tables(running, name, data):
    assert running[name, data].result().num_rows == 0
