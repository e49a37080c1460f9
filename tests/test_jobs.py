"""End-to-end tests for the batch jobs, including reruns and failures. Malformed lines are synthetic."""

import gzip
import json
from pathlib import Path
from unittest import mock

import pyarrow.parquet as pq
import pytest

from shelfscore.jobs import deliveries, dump, live, search
from shelfscore.operators.search import RejectedRequest
from shelfscore.sources.stored import publish_table, read_table
from shelfscore.sources.tables import BOOK_RECORDS, RATINGS, SAVED_SEARCHES
from shelfscore.sources.versions import VersionedFolder
from tests.small_library import CATALOG, METADATA_LINES, RATING_LINES
from tests.support import (
    CATALOG_SCHEMA,
    assert_same_rows,
    utc_time,
    make_df,
    get_physical_plan,
    read_text_files,
    collect_rows,
    settings,
    stop_before_commit,
    write_table,
    write_text,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture
def dirty_dump(tmp_path):
    """Write the sample rating and metadata files with invalid lines prepended, and return their paths."""
    ratings = [
        "",
        "",
        '{"a": 1, "b": 1, "c": 4.0}',
        *(f'{{"a": {item_id}, "b": 1, "c": 3}}' for item_id in (9, 99, 99, 11)),
    ]
    metadata = ["{", '{"title": "No id"}', '{"item_id": 11}']
    return write_text(ratings + RATING_LINES, tmp_path / "r"), write_text(
        metadata + METADATA_LINES, tmp_path / "m"
    )


def test_build_catalog_quarantines_invalid_records(spark, dirty_dump, output):
    assert_same_rows(dump.build_catalog(spark, *dirty_dump, output), CATALOG)
    assert_same_rows(
        read_table(spark, f"{output}/bad_lines").select(
            "input", "raw_line", "reason", "copies"
        ),
        [
            ("rating", "", "too_few_fields", 2),
            ("rating", '{"a": 1, "b": 1, "c": 4.0}', "bad_rating", 1),
            ("metadata", "{", "bad_json", 1),
            ("metadata", '{"title": "No id"}', "bad_id", 1),
        ],
    )
    expected_dropped = [
        ("9", 1, "bad_year"),
        ("99", 2, "orphan"),
        ("11", 1, "bad_authors"),
    ]
    assert_same_rows(read_table(spark, f"{output}/dropped_books"), expected_dropped)


def test_failed_build_preserves_catalog_and_rerun_replaces_it(
    spark, small_dump, tmp_path, output
):
    dump.build_catalog(spark, *small_dump, output)
    subset_path = tmp_path / "fewer.gz"
    subset_path.write_bytes(
        gzip.compress(b'{"item_id": 8, "user_id": 1, "rating": 5}\r\n')
    )
    with stop_before_commit("catalog"):
        dump.build_catalog(spark, str(subset_path), small_dump[1], output)
    assert_same_rows(read_table(spark, f"{output}/catalog"), CATALOG)
    assert_same_rows(
        dump.build_catalog(spark, str(subset_path), small_dump[1], output), CATALOG[:1]
    )


def test_strict_build_publishes_only_from_clean_input(
    spark, small_dump, dirty_dump, output
):
    clean_build = dump.build_catalog_strict(spark, *small_dump, output)
    assert clean_build.succeeded and clean_build.faults.isEmpty()
    assert_same_rows(clean_build.catalog, CATALOG)

    dirty_build = dump.build_catalog_strict(spark, *dirty_dump, output)
    assert not dirty_build.succeeded
    bad_lines = [("bad_rating_line", n, None) for n in (1, 2, 3)] + [
        ("bad_metadata_line", n, None) for n in (1, 2)
    ]
    bad_books = [
        ("orphan", 5, "99"),
        ("bad_authors", 3, "11"),
        ("bad_year", 3, "11"),
        ("bad_year", 13, "9"),
    ]
    assert_same_rows(dirty_build.faults, bad_lines + bad_books)
    assert len(VersionedFolder(spark, f"{output}/catalog").names()) == 1


def test_numbers_invalid_lines_across_splits_without_materializing_valid_lines(
    spark, small_dump, tmp_path, output
):
    lines = [
        "broken" if line_no % 1999 == 0 else RATING_LINES[0]
        for line_no in range(1, 20_001)
    ]
    write_text(lines[:7000], tmp_path / "ratings" / "a")
    write_text(lines[7000:], tmp_path / "ratings" / "b")
    with settings(spark, {"spark.sql.files.maxPartitionBytes": 50_000}):
        with mock.patch(
            "shelfscore.plans.scratch.shared_folder",
            return_value=str(tmp_path / "scratch"),
        ):
            build = dump.build_catalog_strict(
                spark, str(tmp_path / "ratings"), small_dump[1], output
            )
    assert_same_rows(
        build.faults,
        [("bad_rating_line", line_no, None) for line_no in range(1999, 20_001, 1999)],
    )
    assert (
        0
        < sum(
            pq.read_metadata(file).num_rows
            for file in (tmp_path / "scratch").rglob("*.parquet")
        )
        < 100
    )


def test_search_writes_positional_arrays_in_result_order(spark, small_dump, output):
    result = dump.books_by_rating(spark, *small_dump, output, rating_max="4,3")
    assert result.status == "ok"
    assert collect_rows(result.books) == CATALOG[2:]
    assert [
        tuple(json.loads(line)) for line in read_text_files(result.folder)
    ] == CATALOG[2:]


def test_empty_result_returns_no_match_and_invalid_request_raises(
    spark, small_dump, output
):
    result = dump.books_by_author(spark, *small_dump, output, "Nobody")
    assert (result.status, read_text_files(result.folder)) == ("no_match", [])
    for job in (
        dump.books_by_author,
        dump.books_by_year,
        dump.books_by_rating,
        dump.search_books,
    ):
        with pytest.raises(RejectedRequest, match="no_arguments"):
            job(spark, "never read", "never read", output)
    with pytest.raises(RejectedRequest, match="bad_year"):
        dump.books_by_year(spark, *small_dump, output, "200x")


def test_list_authors_writes_json_strings(spark, small_dump, output):
    expected = sorted({authors for *_, authors, _ in CATALOG})
    assert_same_rows(dump.list_authors(spark, *small_dump, output), zip(expected))
    folder = VersionedFolder(spark, f"{output}/authors").current().path
    assert sorted(map(json.loads, read_text_files(folder))) == expected


def test_export_round_trips_and_rerun_replaces_it(spark, small_dump, tmp_path, output):
    exported = sorted(
        collect_rows(dump.export_catalog_json(spark, *small_dump, output))
    )
    assert [(position, tuple(values)) for position, _, *values in exported] == list(
        enumerate(CATALOG, start=1)
    )
    assert [tuple(json.loads(line)) for _, line, *_ in exported] == CATALOG
    subset_path = write_text(RATING_LINES[:1], tmp_path / "fewer")
    assert (
        dump.export_catalog_json(spark, subset_path, small_dump[1], output).count() == 1
    )


def _make_rating(rating_id, item_id, rating):
    return rating_id, item_id, 1, rating, utc_time(), utc_time()


def test_catalog_is_partitioned_by_year_and_supports_partition_pruning(
    spark, tmp_path, output
):
    ratings_path = write_table(
        RATINGS,
        [_make_rating(n, item_id, 4) for n, item_id in enumerate("abcd")],
        tmp_path / "ratings",
    )
    records = [
        (1, "a", "A", "Ana", "2004", utc_time()),
        (2, "b", None, "", "-5", utc_time()),
        (3, "c", "C", None, "1", utc_time()),
    ]
    records_path = write_table(BOOK_RECORDS, records, tmp_path / "records")
    catalog_df = live.catalog_from_tables(spark, ratings_path, records_path, output)
    assert_same_rows(
        catalog_df, [("a", 4.0, 1, "A", "ana", 2004), ("b", 4.0, 1, None, "", -5)]
    )
    assert {Path(file).parent.name for file in catalog_df.inputFiles()} == {
        "year=2004",
        "year=-5",
    }
    assert "PartitionFilters: [isnotnull(year" in get_physical_plan(
        catalog_df.filter("year = 2004")
    )
    assert_same_rows(
        read_table(spark, f"{output}/dropped_books"),
        [("c", 1, "bad_authors"), ("d", 1, "orphan")],
    )
    assert (
        search.search_catalog(spark, f"{output}/catalog", output, year="-5")
        .books.first()
        .item_id
        == "b"
    )
    assert_same_rows(
        search.list_catalog_authors(spark, f"{output}/catalog", output),
        [("ana",), ("",)],
    )

    write_table(
        BOOK_RECORDS, [(4, "a", "A", "Ana", "n.d.", utc_time(days=-9))], records_path
    )
    assert_same_rows(
        live.catalog_from_tables(spark, ratings_path, records_path, output),
        [("b", 4.0, 1, None, "", -5)],
    )


def test_catalog_search_does_not_read_source_tables_or_other_partitions(
    spark, tmp_path, output
):
    ratings_path = write_table(
        RATINGS,
        [_make_rating(1, "a", 4), _make_rating(2, "b", 5)],
        tmp_path / "ratings",
    )
    records = [
        (1, "a", "A", "Ana", "2004", utc_time()),
        (2, "b", "B", "Bo", "1999", utc_time()),
    ]
    live.catalog_from_tables(
        spark,
        ratings_path,
        write_table(BOOK_RECORDS, records, tmp_path / "records"),
        output,
    )
    for file in tmp_path.rglob("*.parquet"):
        if file.parent.name != "year=2004":
            file.write_bytes(b"unreadable")

    result = search.search_catalog(spark, f"{output}/catalog", output, year="2.004")
    assert (result.status, collect_rows(result.books)) == (
        "ok",
        [("a", 4.0, 1, "A", "ana", 2004)],
    )
    assert (
        search.search_catalog(
            spark, f"{output}/catalog", output, year="2004", author="Bo"
        ).status
        == "no_match"
    )
    with pytest.raises(RejectedRequest, match="bad_year"):
        search.search_catalog(spark, f"{output}/catalog", output, year="200x")


def test_batch_search_quarantines_rejected_searches(
    spark, small_catalog, tmp_path, output
):
    publish_table(small_catalog, f"{output}/catalog")
    searches_path = write_table(
        SAVED_SEARCHES,
        [(1, None, None, "5", None), (2, "soon", "A", None, None)],
        tmp_path / "s",
    )
    assert_same_rows(
        search.batch_search(spark, f"{output}/catalog", searches_path, output),
        [(1, *CATALOG[0])],
    )
    assert_same_rows(
        read_table(spark, f"{output}/rejected_searches"),
        [(2, "bad_year", "soon", "A", None, None)],
    )


def test_compare_stored_catalogs(spark, tmp_path, output):
    unchanged = ("same", 4.0, 1, None, "a", 1)
    removed = ("gone", 4.0, 1, "T", "a", 1)
    added = ("new", 1.0, 1, "T", "a", 1)
    before = [
        unchanged,
        removed,
        ("rated", 3.0, 1, "T", "a", 1),
        ("titled", 4.0, 1, None, "a", 1),
    ]
    after = [
        unchanged,
        added,
        ("rated", 4.0, 2, "T", "a", 1),
        ("titled", 4.0, 1, "T", "a", 1),
    ]
    for name, rows in (("before", before), ("after", after)):
        publish_table(make_df(spark, rows, CATALOG_SCHEMA), f"{output}/{name}")
    searches_path = write_table(
        SAVED_SEARCHES, [(1, None, "A", "4", None)], tmp_path / "searches"
    )
    assert_same_rows(
        search.compare_catalogs(
            spark, f"{output}/before", f"{output}/after", output, searches_path
        ),
        [
            ("gone", "removed", 4.0, None, 1, None, None),
            ("new", "added", None, 1.0, None, 1, None),
            ("rated", "changed", 3.0, 4.0, 1, 2, False),
            ("titled", "changed", 4.0, 4.0, 1, 1, True),
        ],
    )
    assert_same_rows(
        read_table(spark, f"{output}/saved_search_alerts"),
        [(1, "gone", "left"), (1, "rated", "entered")],
    )


def test_rating_deliveries_merge_exactly_once_despite_failures_and_replays(
    spark, tmp_path, output
):
    first_batch = write_table(
        RATINGS,
        [_make_rating(1, "a", 5), _make_rating(2, "b", 1), _make_rating(3, None, 1)],
        tmp_path / "1",
    )
    second_batch = write_table(
        RATINGS,
        [_make_rating(4, "a", 4)] * 7 + [_make_rating(5, "b", None)],
        tmp_path / "2",
    )
    committed_rows = collect_rows(
        deliveries.merge_rating_totals(spark, first_batch, 1, output)
    )
    with stop_before_commit("rating_totals"):
        deliveries.merge_rating_totals(spark, second_batch, 2, output)
    assert_same_rows(read_table(spark, f"{output}/rating_totals"), committed_rows)
    for path, delivery_number in (
        (second_batch, 2),
        (second_batch, 2),
        (first_batch, 1),
    ):
        totals_df = deliveries.merge_rating_totals(spark, path, delivery_number, output)
        assert_same_rows(totals_df, [("a", 33, 8, 4.12, 2), ("b", 1, 1, 1.0, 1)])


def test_upsert_ignores_late_arriving_stale_records(spark, tmp_path, output):
    first_batch = [
        (5, "a", "New", "A", "1", utc_time()),
        (1, "b", "Old", "B", "1", utc_time()),
    ]
    second_batch = [
        (2, "a", "Old", "A", "1", utc_time()),
        (6, "b", None, None, None, utc_time()),
        (7, None, "Lost", "C", "1", utc_time()),
    ]
    first_batch, second_batch = (
        write_table(BOOK_RECORDS, rows, tmp_path / str(n))
        for n, rows in enumerate((first_batch, second_batch))
    )
    committed_rows = collect_rows(
        deliveries.upsert_book_records(spark, first_batch, 1, output)
    )
    with stop_before_commit("current_records"):
        deliveries.upsert_book_records(spark, second_batch, 2, output)
    assert_same_rows(read_table(spark, f"{output}/current_records"), committed_rows)
    for _ in range(2):
        current_df = deliveries.upsert_book_records(spark, second_batch, 2, output)
        assert_same_rows(
            current_df,
            [("a", 5, "New", "A", "1", 1, 1), ("b", 6, None, None, None, 1, 2)],
        )
    assert collect_rows(
        read_table(spark, f"{output}/unidentified_records").select(
            "record_id", "delivery"
        )
    ) == [(7, 2)]
