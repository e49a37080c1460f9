"""Shared fixtures for the Spark session and test data."""

import pytest

from shelfscore.plans.scratch import scratch_scope
from shelfscore.session import get_session
from tests import awkward_data, small_library
from tests.support import (
    LARGE_SCALE_SETTINGS,
    CATALOG_SCHEMA,
    make_df,
    settings,
    write_text,
)


@pytest.fixture(scope="session")
def spark():
    session = get_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            # Far from UTC and with daylight saving, so code that depends on the session time zone fails.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(autouse=True)
def clean_scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def as_if_large(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture(scope="session")
def awkward_folder(spark, tmp_path_factory):
    return awkward_data.write_data_folder(tmp_path_factory.mktemp("awkward"))


@pytest.fixture(scope="session")
def small_dump(tmp_path_factory):
    """Write the ``small_library`` ratings and metadata files and return their paths."""
    folder = tmp_path_factory.mktemp("dump")
    return (
        write_text(small_library.RATING_LINES, folder / "ratings.jsonl"),
        write_text(small_library.METADATA_LINES, folder / "books.jsonl"),
    )


@pytest.fixture(scope="session")
def small_catalog(spark):
    return make_df(spark, small_library.CATALOG, CATALOG_SCHEMA)
