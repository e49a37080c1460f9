"""Tests for nearest-neighbour search against a brute-force reference."""

import math
from itertools import product
from unittest import mock

import numpy as np
import pytest

from shelfscore.llm import neighbours
from shelfscore.llm.hilbert import hilbert_keys
from shelfscore.llm.neighbours import nearest_neighbours
from shelfscore.llm.queries import embedding_neighbours
from shelfscore.llm.tables import EMBEDDINGS
from tests.llm.corpus import with_clashing_columns
from tests.support import data_folder, make_df, collect_rows


def brute_force_neighbours(rows, query_ids, k):
    ids = np.array([vec_id for vec_id, _ in rows])
    vectors = np.array([vector for _, vector in rows], np.float32).astype(float)
    results = []
    for query_id in query_ids:
        distances = np.sqrt(
            np.square(vectors - vectors[ids == query_id][0]).sum(axis=1)
        )
        nearest = [row for row in np.lexsort((ids, distances)) if ids[row] != query_id][
            :k
        ]
        results += [
            (query_id, rank, ids[row], pytest.approx(distances[row]))
            for rank, row in enumerate(nearest, 1)
        ]
    return results


def recall(actual, expected):
    scores = {(query_id, vec_id): score for query_id, _, vec_id, score in actual}
    return np.mean(
        [
            scores.get((query_id, vec_id)) == score
            for query_id, _, vec_id, score in expected
        ]
    )


@pytest.mark.parametrize("axes, bits", [(1, 5), (2, 4), (3, 3), (5, 2)])
def test_hilbert_curve_visits_each_cell_once_in_unit_steps(axes, bits):
    cells = np.array(list(product(range(2**bits), repeat=axes)))
    keys = [bytes(key) for key in hilbert_keys(cells, bits)]
    ordered_cells = cells[sorted(range(len(cells)), key=keys.__getitem__)]
    assert len(set(keys)) == len(cells)
    assert (np.abs(np.diff(ordered_cells, axis=0)).sum(axis=1) == 1).all()


def test_recall_on_generated_embeddings(spark):
    folder = data_folder("sf0.1")
    rows = collect_rows(EMBEDDINGS.load(spark, folder))
    expected = brute_force_neighbours(
        rows, [vec_id for vec_id, _ in rows if vec_id % 100 == 0], 10
    )
    actual = sorted(collect_rows(embedding_neighbours(spark, folder)))
    assert [row[:2] for row in actual] == sorted(row[:2] for row in expected)
    assert recall(actual, expected) >= 0.9


def test_small_window_gives_high_recall_on_clustered_vectors_including_non_probe_queries(
    spark,
):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(100, 32)).repeat(40, axis=0) + 0.1 * rng.normal(
        size=(4000, 32)
    )
    rows = list(enumerate(vectors.tolist()))
    embeddings = make_df(spark, rows, EMBEDDINGS.schema)
    with mock.patch.object(
        neighbours, "_search_windows", wraps=neighbours._search_windows
    ) as search_spy:
        actual = collect_rows(
            nearest_neighbours(embeddings, embeddings.filter("vec_id % 4 = 0"))
        )
    assert recall(actual, brute_force_neighbours(rows, range(0, 4000, 4), 10)) >= 0.95
    _, point_count, window_radius, _ = search_spy.call_args.args
    assert window_radius < point_count / 100


def test_excludes_invalid_vectors_and_breaks_ties_by_lowest_id(spark, as_if_large):
    valid_rows = [(vec_id, [1.0, 2.0]) for vec_id in range(100, 400)]
    valid_rows += [(1, [0.0, 2.0]), (2, [2.0, 2.0]), (3, [-3e38, 1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
        [1.0, 2.0, 3.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:2],
        (None, [1.0, 2.0]),
        *enumerate(invalid_vectors, 10),
    ]
    embeddings = with_clashing_columns(make_df(spark, rows, EMBEDDINGS.schema))
    actual = sorted(collect_rows(nearest_neighbours(embeddings, embeddings, k=3)))
    assert actual == brute_force_neighbours(
        valid_rows, sorted(vec_id for vec_id, _ in valid_rows), 3
    )


def test_handles_fewer_than_k_candidates_and_empty_inputs(spark):
    embeddings = make_df(spark, [(1, [1.0]), (2, [4.0])], EMBEDDINGS.schema)
    external_query = make_df(spark, [(7, [2.0])], "vec_id int, embedding array<double>")
    assert sorted(collect_rows(nearest_neighbours(embeddings, external_query))) == [
        (7, 1, 1, 1.0),
        (7, 2, 2, 2.0),
    ]
    assert collect_rows(nearest_neighbours(embeddings, embeddings.limit(0))) == []
    assert nearest_neighbours(embeddings.limit(0), embeddings).columns == [
        "query_id",
        "rank",
        "vec_id",
        "score",
    ]
