"""Tests for reader similarity, book co-occurrence and fraud detection on synthetic ratings."""

import math
import random
from collections import Counter, defaultdict
from itertools import combinations
from unittest import mock

import pytest

from shelfscore.jobs.live import detect_rating_fraud
from shelfscore.operators import fraud, readers
from shelfscore.operators.affinity import (
    book_bundles,
    related_books_walk,
    similar_books,
)
from shelfscore.operators.readers import similar_readers
from shelfscore.sources.stored import read_table
from shelfscore.sources.tables import RATINGS
from tests.support import assert_same_rows, utc_time, make_df, collect_rows, write_table


def _make_ratings_df(spark, liked_books):
    pairs = [
        (str(book), reader)
        for reader, books in enumerate(liked_books)
        for book in books
    ]
    return make_df(
        spark,
        [(i, *pair, 5, utc_time(), utc_time()) for i, pair in enumerate(pairs)],
        RATINGS.schema,
    )


def _random_liked_books(seed):
    rng = random.Random(seed)
    clusters = [rng.sample(range(60), rng.randint(3, 30)) for _ in range(8)]
    return [
        {
            0,
            rng.randrange(60),
            *(book for book in rng.choice(clusters) if rng.random() < 0.7),
        }
        for _ in range(90)
    ]


@pytest.mark.parametrize(("min_books", "min_overlap"), [(10, 0.5), (1, 0.3), (5, 0.8)])
def test_similar_readers_matches_brute_force(
    spark, as_if_large, min_books, min_overlap
):
    liked_books = _random_liked_books(1)
    expected = [
        (a, b, len(books_a & books_b), len(books_a & books_b) / len(books_a | books_b))
        for (a, books_a), (b, books_b) in combinations(enumerate(liked_books), 2)
        if min(len(books_a), len(books_b)) >= min_books
        and len(books_a & books_b) / len(books_a | books_b) >= min_overlap
    ]
    assert expected
    assert_same_rows(
        similar_readers(_make_ratings_df(spark, liked_books), min_books, min_overlap),
        expected,
    )


def test_similar_readers_limits_candidate_pairs_for_popular_books(spark):
    rng = random.Random(0)
    liked_books = [rng.sample(range(100), 10) for _ in range(8000)]
    liked_books += [
        [*books[:7], 100, 101, 102, 103 + i]
        for i, books in enumerate(liked_books[:200])
    ]
    with mock.patch.object(
        readers, "_candidate_pairs", wraps=readers._candidate_pairs
    ) as candidate_pairs_spy:
        similar_pairs = collect_rows(
            similar_readers(_make_ratings_df(spark, liked_books))
        )
    assert (
        readers._candidate_pairs(*candidate_pairs_spy.call_args.args).count() < 160_000
    )
    assert sum(b == a + 8000 for a, b, *_ in similar_pairs) >= 195
    for a, b, common_count, jaccard in similar_pairs:
        books_a = set(liked_books[a])
        books_b = set(liked_books[b])
        assert (
            common_count == len(books_a & books_b)
            and jaccard == common_count / len(books_a | books_b) >= 0.5
        )


def _liked_books_with_heavy_readers(num_heavy_readers):
    """Return liked books per reader and readers per book, including heavy readers who like most books."""
    rng = random.Random(num_heavy_readers)
    liked_books = (
        _random_liked_books(2)[:12]
        + [set(rng.sample(range(100), 75)) for _ in range(num_heavy_readers)]
        + [{99}]
    )
    readers_by_book = {
        str(book): {reader for reader, books in enumerate(liked_books) if book in books}
        for book in range(100)
    }
    return liked_books, readers_by_book


def test_book_bundles_is_empty_without_ratings(spark):
    assert book_bundles(_make_ratings_df(spark, [])).collect() == []


@pytest.mark.parametrize("accounts", [3, 12])
def test_heavy_readers_do_not_cause_pair_explosion(spark, accounts):
    # Enumerating the five billion book pairs of even one account that likes every book would not finish.
    books = range(100_000)
    ratings_df = _make_ratings_df(
        spark, [*[books] * accounts, *((book, book + 1) for book in books[::2])]
    )
    expected = [(str(book), 1, str(book ^ 1), accounts + 1, 1.0) for book in books]
    assert_same_rows(similar_books(ratings_df, size=1), expected)
    assert book_bundles(ratings_df).isEmpty()


def test_related_books_walk_is_empty_when_seed_has_no_likes(spark):
    seeds_df = make_df(spark, [("unliked",)], "item_id string")
    assert (
        related_books_walk(_make_ratings_df(spark, [{1, 2}]), seeds_df).collect() == []
    )


def test_distinguishes_fraud_from_organic_activity(spark, tmp_path):
    baseline = [
        (f"b{book}", reader, 4, 20 * book + reader)
        for reader in range(10)
        for book in range(8)
    ]
    campaign = [("b0", reader, 1, 100) for reader in [*range(100, 130), None, 0]]
    organic_spike = [("b1", reader, 1 + reader % 5, 100) for reader in range(200, 240)]
    ballot_stuffing = [("b2", 300, 5, day) for day in range(8)]
    bulk_votes = [(f"f{book}", 400, 5, 50) for book in range(250)]
    votes = enumerate(
        baseline + campaign + organic_spike + ballot_stuffing + bulk_votes
    )
    rows = [
        (rating_id, book, reader, stars, utc_time(days=day), utc_time(days=day))
        for rating_id, (book, reader, stars, day) in votes
    ]
    ratings_path = write_table(RATINGS, rows + rows[:1] * 30, tmp_path / "ratings")

    books = {
        row.item_id: row
        for row in detect_rating_fraud(spark, ratings_path, str(tmp_path)).collect()
    }
    accounts = {
        row.user_id: row
        for row in read_table(spark, f"{tmp_path}/account_scores").collect()
    }
    assert {reader for reader, account in accounts.items() if account.suspect} == {
        *range(100, 130),
        300,
        400,
    }
    assert (
        0
        == accounts[1].fraud_score
        < accounts[0].fraud_score
        < accounts[100].fraud_score
        == 1
    )
    assert (
        books["b0"].avg_rating,
        books["b0"].suspect_ratings,
        books["b0"].clean_avg_rating,
    ) == (1.71, 32, 4.0)
    assert books["b1"].suspect_ratings == 0
    assert books["b2"].clean_avg_rating == 4.0
    assert books["f0"].clean_avg_rating is None


def test_flags_rings_and_long_campaigns_but_not_launches_or_popular_books(
    spark, tmp_path
):
    rng = random.Random(0)
    ring = [
        (f"r{book}", reader, 5, 3 * book) for reader in range(14) for book in range(30)
    ]
    organic_votes = [
        (f"r{reader % 30}", reader, rng.randint(1, 5), 3 * (reader % 30))
        for reader in range(5000, 8000)
    ]
    long_campaign = [
        ("target", reader, 1, 100 + reader % 7) for reader in range(100, 450)
    ]
    launch = [
        ("new", reader, 5 if reader < 532 else 4, 200) for reader in range(500, 540)
    ]
    popular_book = [
        ("loved", reader, rng.choice([5, 5, 5, 5, 3]), reader % 90)
        for reader in range(10_000, 19_000)
    ]
    votes = enumerate(ring + organic_votes + long_campaign + launch + popular_book)
    rows = [
        (rating_id, book, reader, stars, utc_time(days=day), utc_time(days=day))
        for rating_id, (book, reader, stars, day) in votes
    ]
    detect_rating_fraud(
        spark, write_table(RATINGS, rows, tmp_path / "ratings"), str(tmp_path)
    )
    suspects_df = (
        read_table(spark, f"{tmp_path}/account_scores")
        .filter("suspect")
        .select("user_id")
    )
    assert_same_rows(suspects_df, zip([*range(14), *range(100, 450)]))


def _make_dated_ratings(votes):
    return [
        (rating_id, *vote, utc_time(days=day), utc_time(days=day))
        for rating_id, (*vote, day) in enumerate(votes)
    ]


def test_detects_ring_when_more_active_non_members_share_each_vote(spark, tmp_path):
    ring = [(f"r{book}", reader, 5, book) for reader in range(14) for book in range(6)]
    non_member_votes = [
        (f"r{reader % 6}", reader, 5, reader % 6) for reader in range(100, 118)
    ]
    unrelated_votes = [
        (f"o{reader}-{book}", reader, 4, book)
        for reader in range(100, 118)
        for book in range(7)
    ]
    anonymous_votes = [
        (book, None, stars, day) for book, _, stars, day in unrelated_votes
    ] * 4
    ratings_path = write_table(
        RATINGS,
        _make_dated_ratings(
            ring + non_member_votes + unrelated_votes + anonymous_votes
        ),
        tmp_path / "ratings",
    )

    books_df = detect_rating_fraud(spark, ratings_path, str(tmp_path)).filter(
        "suspect_ratings > 0"
    )
    suspects_df = (
        read_table(spark, f"{tmp_path}/account_scores")
        .filter("suspect")
        .select("user_id")
    )
    assert_same_rows(suspects_df, zip(range(14)))
    assert_same_rows(
        books_df.select("item_id", "clean_rating_count"),
        [(f"r{book}", 3) for book in range(6)],
    )


def _brute_force_ring_ratings(votes):
    """Return the IDs of ratings cast by fraud rings, found by comparing all pairs of accounts."""
    counts = Counter((book, stars, day) for book, _, stars, day in votes)
    votes_by_reader = defaultdict(set)
    for book, reader, stars, day in votes:
        if reader is not None and counts[book, stars, day] >= fraud.MIN_RING_ACCOUNTS:
            votes_by_reader[reader].add((book, stars, day))
    ring_votes = set()
    for leader_votes in votes_by_reader.values():
        members = [
            reader
            for reader, reader_votes in votes_by_reader.items()
            if len({book for book, _, _ in reader_votes & leader_votes})
            >= fraud.MIN_RING_BOOKS
            and len(reader_votes & leader_votes)
            >= fraud.MIN_RING_SHARE * max(len(reader_votes), len(leader_votes))
        ]
        for book, stars, day in leader_votes:
            shared_votes = {
                (book, reader, stars, day)
                for reader in members
                if (book, stars, day) in votes_by_reader[reader]
            }
            if len(shared_votes) >= fraud.MIN_RING_ACCOUNTS:
                ring_votes |= shared_votes
    return [rating_id for rating_id, vote in enumerate(votes) if vote in ring_votes]


def test_ring_detection_matches_brute_force(spark, as_if_large):
    rng = random.Random(0)
    votes = []
    # Groups of 14 stay below the burst threshold. Some accounts cast identical votes, and some re-rate a book.
    for group in range(80):
        books = [f"{group} b {book}" for book in range(rng.choice([4, 6, 12, 60]))]
        vote_pool = [
            (rng.choice(books), rng.randint(4, 5), rng.randrange(3))
            for _ in range(rng.randint(6, 45))
        ]
        for member in range(14):
            if member == 0 or rng.random() < 0.7:
                member_votes = rng.sample(
                    vote_pool,
                    min(len(vote_pool), rng.choice([4, 5, 5, 6, 7, 8, 12, 24, 32])),
                )
            votes += [
                (book, 14 * group + member if member else None, stars, day)
                for book, stars, day in member_votes
            ]
    expected = _brute_force_ring_ratings(votes)
    assert 0 < len(expected) < len(votes)
    flagged_df = fraud.mark_campaigns(
        make_df(spark, _make_dated_ratings(votes), RATINGS.schema)
    )
    assert_same_rows(
        flagged_df.filter("in_campaign").select("rating_id"), zip(expected)
    )
