"""Tests comparing corpus queries with their SQL equivalents, where one exists."""

from shelfscore.llm import queries
from shelfscore.llm.tables import DOCUMENTS
from tests.support import assert_matches_sql, data_folder


def test_exact_duplicate_groups(spark):
    folder = data_folder("sf0.01")
    actual = queries.exact_duplicate_groups(spark, folder).toArrow()
    assert_matches_sql(actual, queries.EXACT_DUPLICATE_GROUPS_SQL, folder, [DOCUMENTS])


def test_near_duplicate_groups(spark):
    folder = data_folder("sf0.01")
    actual = queries.near_duplicate_groups(spark, folder).toArrow()
    assert_matches_sql(actual, queries.NEAR_DUPLICATE_GROUPS_SQL, folder, [DOCUMENTS])
