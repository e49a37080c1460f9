"""Test exact deduplication within and across deliveries."""

import hashlib

import pytest

from shelfscore.llm.exact_dedup import (
    DigestIndex,
    drop_exact_duplicates,
    find_exact_duplicates,
)
from tests.llm.corpus import make_documents_df
from tests.support import assert_same_rows, make_df, get_physical_plan, collect_rows

LONG_TEXT = "long " * 1_000_000


def test_deduplicates_edge_case_rows_and_large_group(spark, tmp_path, as_if_large):
    groups = [
        ([(1, None), (2, "")], 2),
        ([(3, "a"), (5, "a"), (5, "a"), (None, "a")], 5),
        ([(5, "A")], 5),
        ([(None, "a ")], None),
        ([(6, f"{LONG_TEXT}x")], 6),
        ([(7, f"{LONG_TEXT}y")], 7),
        ([(doc_id, "é") for doc_id in range(100, 200)], 199),
    ]
    docs = make_documents_df(spark, [row for rows, _ in groups for row in rows])
    expected = [
        (
            doc_id,
            keep_id,
            len(rows),
            doc_id == keep_id,
            hashlib.sha256((text or "").encode()).hexdigest(),
        )
        for rows, keep_id in groups
        for doc_id, text in rows
    ]
    index = DigestIndex(spark, str(tmp_path / "it's an index"))
    assert_same_rows(find_exact_duplicates(docs, index).drop("row_key"), expected)
    deduplicated_rows = [(keep_id, dict(rows)[keep_id]) for rows, keep_id in groups]
    assert_same_rows(
        drop_exact_duplicates(docs, index), make_documents_df(spark, deduplicated_rows)
    )
    assert index.entries().count() == len(groups)
    assert list(tmp_path.iterdir()) == [tmp_path / "it's an index"]


def test_deduplicates_later_delivery_against_stored_index(spark, tmp_path):
    find_exact_duplicates(
        make_documents_df(spark, [(1, "old"), (2, "other")]),
        DigestIndex(spark, str(tmp_path), buckets=4),
    )
    new_session = spark.newSession()
    index = DigestIndex(new_session, str(tmp_path))
    actual = find_exact_duplicates(
        make_documents_df(new_session, [(8, "old"), (9, "new")]), index
    )
    assert_same_rows(
        actual.select("doc_id", "keep_id", "kept"), [(8, 1, False), (9, 9, True)]
    )
    assert_same_rows(index.entries().select("keep_id"), [(1,), (2,), (9,)])
    with pytest.raises(ValueError, match="has 4 buckets"):
        DigestIndex(spark, str(tmp_path), buckets=5)


def test_index_is_sorted_and_joined_without_being_shuffled(spark, tmp_path):
    index = DigestIndex(spark, str(tmp_path), buckets=3)
    result = find_exact_duplicates(
        make_documents_df(spark, [(doc_id, str(doc_id)) for doc_id in range(300)]),
        index,
    )
    files = list(tmp_path.glob("*.parquet"))
    assert len(files) == 3
    assert all(
        (stored := collect_rows(spark.read.parquet(str(file)))) == sorted(stored)
        for file in files
    )
    plan = get_physical_plan(
        index.merge(make_df(spark, [(b"digest",)], "digest binary"), "left_anti")
    )
    assert (
        "SortMergeJoin LeftAnti" in plan
        and "Bucketed: true" in plan
        and plan.count(") Exchange") == 1
    )
    assert "Python" not in get_physical_plan(
        result
    ) and "Arrow" not in get_physical_plan(result)


def test_empty_delivery_returns_no_rows(spark, tmp_path):
    assert (
        collect_rows(
            drop_exact_duplicates(
                make_documents_df(spark, []), DigestIndex(spark, str(tmp_path))
            )
        )
        == []
    )
