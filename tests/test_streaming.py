"""Micro-batch tests for streaming jobs: late, duplicate and out-of-order rows, and crash recovery."""

import time
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from pathlib import Path
from unittest import mock

import pytest

from shelfscore.operators import author_index
from shelfscore.operators.request_log import PreparedCatalog
from shelfscore.plans.lookup import narrowed_to
from shelfscore.sources import stored
from shelfscore.sources.stored import publish_table, read_table
from shelfscore.sources.tables import (
    BOOK_RECORDS,
    BYTES_PER_BATCH_SETTING,
    RATINGS,
    SEARCH_REQUESTS,
)
from shelfscore.streaming import searches
from shelfscore.streaming.ledger import DeduplicationStore
from shelfscore.streaming.ratings import (
    stream_catalog,
    stream_daily_ratings,
    stream_rating_summary,
)
from shelfscore.streaming.searches import (
    stream_request_answers,
    stream_search_sessions,
    stream_search_to_rating,
)
from tests.support import (
    assert_same_rows,
    utc_time,
    make_df,
    collect_rows,
    settings,
    stop_before_commit,
    write_table,
    write_text,
)


@pytest.fixture
def output(tmp_path):
    return str(tmp_path / "output")


@pytest.fixture(autouse=True)
def few_state_stores(spark):
    with settings(spark, {"spark.sql.shuffle.partitions": 2}):
        yield


def _remove_last_batch_commit(output_dir):
    """Simulate each stream crashing after writing its last batch but before committing it to the checkpoint."""
    for commits_dir in Path(output_dir).glob("checkpoints/*/commits"):
        last_commit = max(commits_dir.glob("[0-9]*"), key=lambda file: int(file.name))
        last_commit.unlink()
        last_commit.with_name(f".{last_commit.name}.crc").unlink(missing_ok=True)


def _make_request(request_id, timestamp, reader=1, route="get_book", author=None):
    return request_id, timestamp, reader, route, None, author, None, None


def test_rating_summary_recovers_from_crashes_before_and_after_commit(
    spark, tmp_path, output
):
    input_dir = tmp_path / "inbox"
    write_text(
        ['{"a": 1, "b": 1, "c": 5}', "made-up bad line", '{"a": 2, "b": 1, "c": 1}'],
        input_dir / "1",
    )
    initial_summary = [("1", 5, 1, 5.0), ("2", 1, 1, 1.0)]
    assert_same_rows(
        stream_rating_summary(spark, str(input_dir), output), initial_summary
    )

    write_text(['{"a": 1, "b": 1, "c": 4}'] * 6, input_dir / "2")
    with stop_before_commit("rating_summary"):
        stream_rating_summary(spark, str(input_dir), output)
    assert_same_rows(read_table(spark, f"{output}/rating_summary"), initial_summary)
    stream_rating_summary(spark, str(input_dir), output)
    _remove_last_batch_commit(output)
    write_text(['{"a": 1, "b": 1, "c": 4}'], input_dir / "3")
    assert_same_rows(
        stream_rating_summary(spark, str(input_dir), output),
        [("1", 33, 8, 4.12), ("2", 1, 1, 1.0)],
    )
    bad_lines_df = spark.read.parquet(f"{output}/bad_lines").drop("file")
    assert_same_rows(bad_lines_df, [("made-up bad line", "too_few_fields")])
    assert not spark.streams.active


def test_running_stream_processes_new_files(spark, tmp_path, output):
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert stream_rating_summary(spark, str(input_dir), output).collect() == []
    with ThreadPoolExecutor(1) as thread_pool:
        job = thread_pool.submit(
            stream_rating_summary, spark, str(input_dir), output, every="1 second"
        )
        try:
            for count in (1, 2):
                Path(
                    write_text(['{"a": 1, "b": 1, "c": 4}'], tmp_path / "draft")
                ).rename(input_dir / str(count))
                deadline = time.monotonic() + 60
                while collect_rows(read_table(spark, f"{output}/rating_summary")) != [
                    ("1", 4 * count, count, 4.0)
                ]:
                    assert time.monotonic() < deadline and not job.done()
        finally:
            for query in spark.streams.active:
                query.stop()
        assert job.result().count() == 1


def test_catalog_rows_are_inserted_deleted_and_restored(
    spark, tmp_path, output, monkeypatch
):
    monkeypatch.setattr(stored, "MAX_CHANGE_SETS", 1)

    def run_batch(stars, versions):
        ratings_path = write_table(
            RATINGS,
            [(1, "a", 1, value, None, utc_time()) for value in stars],
            tmp_path / "ratings",
        )
        rows = [
            (record_id, "a", "T", authors, "2004", utc_time())
            for record_id, authors in versions
        ]
        return stream_catalog(
            spark,
            ratings_path,
            write_table(BOOK_RECORDS, rows, tmp_path / "records"),
            output,
        )

    assert_same_rows(run_batch([5], []), [])
    assert_same_rows(run_batch([], [(5, "Ana")]), [("a", 5.0, 1, "T", "ana", 2004)])
    assert_same_rows(run_batch([4], [(7, None)]), [])
    _remove_last_batch_commit(output)
    assert_same_rows(run_batch([], [(6, "Late")]), [])
    assert_same_rows(
        run_batch([], [(8, "Mended")]), [("a", 4.5, 2, "T", "mended", 2004)]
    )


def test_daily_ratings_count_each_on_time_rating_once(spark, tmp_path, output):
    def run_batch(*rows):
        return stream_daily_ratings(
            spark, write_table(RATINGS, rows, tmp_path / "inbox"), output
        )

    on_time = (1, "a", 1, 5, utc_time(), utc_time())
    future_dated = (2, "a", 1, 1, utc_time(days=4), utc_time(days=2))
    run_batch(
        on_time,
        on_time,
        future_dated,
        (3, "a", 1, None, utc_time(), utc_time()),
        (4, "a", 1, 1, utc_time(microseconds=-1), utc_time(days=2)),
    )
    run_batch(on_time)
    _remove_last_batch_commit(output)
    run_batch(
        (5, "a", 1, 4, utc_time(), utc_time(days=2)),
        (6, "b", None, 9, utc_time(days=90), utc_time(days=90)),
    )
    run_batch(future_dated)
    expected = [
        ("a", date(2024, 1, 1), 2, 4.5),
        ("a", date(2024, 1, 5), 1, 1.0),
        ("b", date(2024, 3, 31), 1, 9.0),
    ]
    assert_same_rows(run_batch(on_time, future_dated), expected)
    late_file_rating = (7, "a", 1, 3, utc_time(), utc_time(hours=1))
    with stop_before_commit("daily_ratings"):
        run_batch(late_file_rating)
    assert_same_rows(
        run_batch(late_file_rating), [("a", date(2024, 1, 1), 3, 4.0), *expected[1:]]
    )
    rejected_df = spark.read.parquet(f"{output}/set_aside").select(
        "rating_id", "reason"
    )
    assert_same_rows(rejected_df, [(3, "incomplete"), (4, "untimely")])


def test_deduplication_store_drops_duplicates_and_reads_only_nearby_periods(
    spark, tmp_path
):
    def make_batch(rows):
        return make_df(spark, rows, "event_id bigint, period bigint, note string")

    unique_rows = [
        (event_id, event_id // 10, "a" if event_id % 2 else None)
        for event_id in range(300)
    ]
    store = DeduplicationStore(spark, str(tmp_path), key=["event_id"])
    assert_same_rows(
        store.admit(make_batch(unique_rows + unique_rows[:1] * 30_000), 0)[0],
        unique_rows,
    )
    for _ in range(2):
        new_df, existing_df = store.admit(
            make_batch([unique_rows[55], (900, 5, "late")]), 1, reach=1
        )
        assert_same_rows(new_df, [(900, 5, "late")])
        assert_same_rows(existing_df, unique_rows[40:70])
    assert read_table(spark, str(tmp_path)).count() == 301


def test_out_of_order_backlog_is_processed_in_bounded_batches(spark, tmp_path, output):
    for days in (300, 0, 150, 0):
        input_dir = write_table(
            RATINGS,
            [(days, "a", 1, 4, utc_time(days=days), utc_time(days=days))],
            tmp_path / "inbox",
        )
    with settings(spark, {BYTES_PER_BATCH_SETTING: 1}):
        daily_df = stream_daily_ratings(spark, input_dir, output)
    assert_same_rows(
        daily_df, [("a", utc_time(days=days).date(), 1, 4.0) for days in (0, 150, 300)]
    )
    assert stored.StoredTable(spark, f"{output}/daily_ratings").progress() == 3


def test_prepared_catalog_prunes_lookups_for_single_request(spark):
    books = [(str(i), 4.0, f"writer {i} smith", 2004) for i in range(5000)]
    catalog = PreparedCatalog(
        make_df(
            spark, books, "item_id string, avg_rating double, authors string, year int"
        )
    )
    requests_df = make_df(
        spark, [_make_request(1, utc_time(), author="r 1234 s")], SEARCH_REQUESTS.schema
    )
    with mock.patch.object(
        author_index, "narrowed_to", wraps=narrowed_to
    ) as lookup_spy:
        answers_df = catalog.answer(requests_df).select("match_count", "best_item_id")
    assert collect_rows(answers_df) == [(1, "1234")]
    assert [narrowed_to(*call.args).count() for call in lookup_spy.call_args_list] == [
        1,
        1,
        1,
    ]


def test_late_request_merges_only_with_nearby_sessions_of_same_reader(
    spark, tmp_path, output
):
    rows = [
        _make_request(i, utc_time(days=i // 100), reader=i % 100) for i in range(2000)
    ]
    stream_search_sessions(
        spark, write_table(SEARCH_REQUESTS, rows, tmp_path / "inbox"), output
    )
    input_dir = write_table(
        SEARCH_REQUESTS,
        [_make_request(5000, utc_time(minutes=1), reader=7)],
        tmp_path / "inbox",
    )
    session_counts = []
    original_session_changes = searches.session_changes

    def session_changes_spy(sessions_df, *args):
        session_counts.append(sessions_df.count())
        return original_session_changes(sessions_df, *args)

    with mock.patch.object(searches, "session_changes", session_changes_spy):
        assert stream_search_sessions(spark, input_dir, output).count() == 2000
    assert session_counts == [1]


def test_every_request_is_answered_exactly_once(spark, small_catalog, tmp_path, output):
    catalog_path = f"{output}/catalog"
    input_dir = tmp_path / "inbox"
    publish_table(small_catalog, catalog_path)

    def run_batch(*rows):
        return stream_request_answers(
            spark, catalog_path, write_table(SEARCH_REQUESTS, rows, input_dir), output
        )

    run_batch(_make_request(1, utc_time(), author="Park"), _make_request(2, utc_time()))
    _remove_last_batch_commit(output)
    with stop_before_commit("answers"):
        run_batch(_make_request(3, utc_time(days=-400), author="Nobody"))
    assert_same_rows(
        run_batch(),
        [(1, "ok", 2, "10"), (2, "no_arguments", 0, None), (3, "no_match", 0, None)],
    )


def test_late_request_merges_two_sessions(spark, tmp_path, output):
    def run_batch(*rows):
        return stream_search_sessions(
            spark, write_table(SEARCH_REQUESTS, rows, tmp_path / "inbox"), output
        )

    after_gap = utc_time(minutes=90, microseconds=1)
    sessions_df = run_batch(
        _make_request(1, utc_time()),
        _make_request(9, utc_time(minutes=60)),
        _make_request(2, after_gap),
        _make_request(3, utc_time(), reader=None),
    )
    assert sessions_df.count() == 3
    run_batch(_make_request(4, utc_time(days=30)))
    run_batch(
        _make_request(5, utc_time(minutes=30), route="book_by_year"),
        _make_request(6, utc_time(minutes=60)),
    )
    _remove_last_batch_commit(output)
    expected = [
        (1, utc_time(minutes=-30), utc_time(minutes=60), 5, 2, 9),
        (1, after_gap, after_gap, 1, 1, 2),
        (1, utc_time(days=30), utc_time(days=30, minutes=30), 2, 1, 8),
    ]
    run_batch(_make_request(7, utc_time(minutes=-30)))
    assert_same_rows(
        run_batch(_make_request(8, utc_time(days=30, minutes=30))), expected
    )


def test_searches_join_ratings_across_out_of_order_batches(
    spark, tmp_path, output, as_if_large
):
    def run_batch(requests=(), ratings=()):
        input_dirs = write_table(
            SEARCH_REQUESTS, requests, tmp_path / "s"
        ), write_table(RATINGS, ratings, tmp_path / "r")
        return stream_search_to_rating(spark, *input_dirs, output).select(
            "request_id", "rating_id", "seconds_after"
        )

    def make_rating(rating_id, rated_at, received_at=None, reader=1):
        return rating_id, "a", reader, 4, rated_at, received_at or rated_at

    at_window_end = make_rating(1, utc_time(hours=1))
    unmatched = [
        make_rating(2, utc_time(hours=1, microseconds=1)),
        make_rating(3, utc_time(microseconds=-1)),
        make_rating(4, utc_time(), reader=None),
    ]
    future_dated = make_rating(5, utc_time(days=6), received_at=utc_time(days=4))
    run_batch(
        [
            _make_request(1, utc_time()),
            _make_request(2, utc_time(days=2)),
            _make_request(3, utc_time(), None),
        ],
        [at_window_end, *unmatched, future_dated],
    )
    run_batch(
        ratings=[
            at_window_end,
            make_rating(6, utc_time(seconds=1.9), received_at=utc_time(days=2)),
        ]
    )
    _remove_last_batch_commit(output)
    pairs_df = run_batch(
        [_make_request(4, utc_time())],
        [
            make_rating(7, utc_time(), utc_time(days=2)),
            make_rating(8, utc_time(), utc_time(days=3)),
        ],
    )
    assert_same_rows(
        pairs_df,
        [
            (request_id, *pair)
            for request_id in (1, 4)
            for pair in ((1, 3600), (6, 1), (7, 0))
        ],
    )

    run_batch(
        [_make_request(5, utc_time(days=400))], [make_rating(9, utc_time(days=500))]
    )
    final_pairs_df = run_batch(
        [_make_request(request_id, utc_time(days=6)) for request_id in range(100, 200)],
        [future_dated],
    )
    assert_same_rows(
        final_pairs_df.filter("request_id >= 5"),
        [(request_id, 5, 0) for request_id in range(100, 200)],
    )


def test_search_to_rating_ignores_nulls_duplicate_ids_and_empty_files(
    spark, tmp_path, output
):
    def run_batch(requests=(), ratings=()):
        input_dirs = write_table(
            SEARCH_REQUESTS, requests, tmp_path / "s"
        ), write_table(RATINGS, ratings, tmp_path / "r")
        return stream_search_to_rating(spark, *input_dirs, output).select(
            "request_id", "rating_id"
        )

    assert_same_rows(run_batch(), [])
    search = _make_request(1, utc_time())
    rating = (1, "a", 1, 4, utc_time(), utc_time())
    incomplete = [
        (2, None, 1, 4, utc_time(), utc_time()),
        (3, "a", 1, None, utc_time(), utc_time()),
        (4, "a", 1, 4, None, utc_time()),
    ]
    assert_same_rows(
        run_batch(
            [search, search, _make_request(2, None)], [rating, rating, *incomplete]
        ),
        [(1, 1)],
    )
    assert_same_rows(run_batch(), [(1, 1)])
    backlog = [_make_request(day, utc_time(days=day)) for day in range(10, 400)]
    duplicate_id_rating, new_rating = (
        (rating_id, "a", 1, 4, utc_time(days=20), utc_time(days=20))
        for rating_id in (1, 5)
    )
    assert_same_rows(
        run_batch(backlog, [duplicate_id_rating, new_rating]), [(1, 1), (20, 5)]
    )


def test_deduplication_store_returns_only_new_rows_after_compaction(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "APPENDS_PER_MERGE", 2)
    for batch_id in (0, 1, 1, 2):
        batch_df = make_df(
            spark,
            [(event_id, 0) for event_id in range(batch_id + 1)],
            "event_id bigint, period bigint",
        )
        new_df, existing_df = DeduplicationStore(
            spark, str(tmp_path), key=["event_id"]
        ).admit(batch_df, batch_id)
        assert_same_rows(new_df, [(batch_id, 0)])
        assert_same_rows(existing_df, [(event_id, 0) for event_id in range(batch_id)])
