"""Scaling tests for edit-distance suggestions over many synthetic names."""

import random
from string import ascii_lowercase

from shelfscore.operators.edit_distance import find_closest_names
from tests.support import assert_same_rows, make_df, collect_rows


def test_unmatched_join_keys_are_shuffled_at_most_once(spark, movement):
    rng = random.Random(0)
    names = ["".join(rng.sample(ascii_lowercase, 16)) for _ in range(300)]
    keys_per_name = 137
    queries = make_df(spark, [(name[2:],) for name in names[:5]], "text string")
    with movement() as metrics:
        actual = collect_rows(
            find_closest_names(
                queries,
                make_df(
                    spark, [(name, 1) for name in names], "name string, books bigint"
                ),
            )
        )
    assert_same_rows(actual, [(name[2:], name, 2) for name in names[:5]])
    assert metrics.rows < 1.3 * keys_per_name * len(names)


def test_join_keys_are_generated_after_shuffle(spark, movement):
    rng = random.Random(1)
    names = ["".join(rng.sample(ascii_lowercase, 16)) for _ in range(300)]
    keys_per_name = 137
    queries = make_df(spark, [(name[:-2],) for name in names[:5]], "text string")
    with movement() as metrics:
        actual = collect_rows(
            find_closest_names(
                queries,
                make_df(
                    spark, [(name, 1) for name in names], "name string, books bigint"
                ),
            )
        )
    assert_same_rows(actual, [(name[:-2], name, 2) for name in names[:5]])
    assert metrics.rows < 0.2 * keys_per_name * len(names)


def test_common_name_prefix_does_not_cause_task_skew(spark, movement):
    rng = random.Random(2)
    names = ["writer " + "".join(rng.sample(ascii_lowercase, 12)) for _ in range(2000)]
    queries = make_df(spark, [(name[:-2],) for name in names[:5]], "text string")
    with movement() as metrics:
        actual = collect_rows(
            find_closest_names(
                queries,
                make_df(
                    spark, [(name, 1) for name in names], "name string, books bigint"
                ),
            )
        )
    assert_same_rows(actual, [(name[:-2], name, 2) for name in names[:5]])
    assert metrics.largest_task < metrics.rows / 6
