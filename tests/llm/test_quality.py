"""Tests for the quality classifier on held-out documents. The low-quality texts are synthetic."""

import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shelfscore.llm.quality import (
    drop_low_quality,
    dual_coordinate_descent,
    is_held_out,
    ngram_features,
    score_quality,
    train_quality_model,
)
from shelfscore.llm.queries import quality_scores
from shelfscore.llm.tables import DOCUMENTS, LABELS
from tests.llm.corpus import (
    make_documents_df,
    generate_words,
    generate_text,
    with_clashing_columns,
)
from tests.support import assert_same_rows, data_folder, make_df, collect_rows

QUALITY_SCHEMA = "doc_id bigint, quality int"


def generate_low_quality_text(seed):
    return "!! ".join(generate_words(40, seed)).upper()


def test_dual_coordinate_descent_minimizes_hinge_loss():
    rng = np.random.default_rng(0)
    feature_mask = rng.random((200, 12)) < 0.3
    ratios = rng.normal(size=12)
    is_good = feature_mask @ ratios + rng.normal(size=200) > 0
    scaled = feature_mask * ratios
    inputs = np.c_[
        scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1e-30),
        np.ones(200),
    ]

    def loss(weights):
        return (
            weights @ weights / 2
            + np.maximum(0, 1 - np.where(is_good, 1, -1) * (inputs @ weights)).sum()
        )

    fitted_weights = dual_coordinate_descent(
        [np.flatnonzero(row) for row in feature_mask],
        is_good,
        ratios,
        cost=1,
        tolerance=1e-7,
    )
    assert all(
        loss(fitted_weights) < loss(fitted_weights + delta)
        for delta in 0.01 * rng.normal(size=(2000, 13))
    )


def test_ngram_features_are_independent_of_other_texts_in_batch():
    texts = ["a", "a", "", "a a b", "b"]
    assert [row.tolist() for row in ngram_features(pa.array(texts))] == [
        ngram_features(pa.array([text])).values.tolist() for text in texts
    ]


def test_held_out_accuracy_without_label_leakage(spark, tmp_path):
    folder = data_folder("sf0.1")
    labels = LABELS.load(spark, folder)
    scores = quality_scores(spark, folder)
    rows = collect_rows(scores)
    for doc_id, held_out, score, predicted in rows:
        assert held_out == (zlib.crc32(str(doc_id).encode()) % 5 == 0)
        assert 0 <= score <= 1 and predicted == (score >= 0.3)
    accuracy = F.avg((F.col("predicted") == F.col("quality")).cast("int"))
    accuracy_by_class = dict(
        collect_rows(
            scores.filter("held_out")
            .join(labels, "doc_id")
            .groupBy("quality")
            .agg(accuracy)
        )
    )
    assert accuracy_by_class[1] >= 0.99 and accuracy_by_class[0] >= 0.95

    DOCUMENTS.load(spark, folder).withColumns({"lang": F.lit("xx")}).write.parquet(
        DOCUMENTS.path_in(tmp_path)
    )
    flipped_label = F.when(is_held_out(), 1 - F.col("quality")).otherwise(
        F.col("quality")
    )
    labels.withColumn("quality", flipped_label).write.parquet(LABELS.path_in(tmp_path))
    assert_same_rows(quality_scores(spark, str(tmp_path)), rows)


def test_filtering_with_multiple_shards_and_edge_case_rows(spark, as_if_large):
    high_quality = [(doc_id, generate_text(40, doc_id)) for doc_id in range(300)] + [
        (None, generate_text(300_000, 1))
    ]
    low_quality = [
        (doc_id, generate_low_quality_text(doc_id)) for doc_id in range(300, 400)
    ] + [(None, generate_low_quality_text(1)), (299, generate_low_quality_text(2))]
    labels = [(doc_id, int(doc_id < 300)) for doc_id in range(0, 400, 2)]
    labels += [*labels[:9], (None, 0), (1, None), (3, 7), (5, 0), (5, 1), (999, 0)]
    docs = make_documents_df(spark, [*high_quality, *low_quality, high_quality[0]])
    model = train_quality_model(
        docs,
        with_clashing_columns(make_df(spark, labels, QUALITY_SCHEMA)),
        shard_bytes=20_000,
    )
    assert_same_rows(
        drop_low_quality(docs, model),
        make_documents_df(spark, [*high_quality, high_quality[0]]),
    )
    blank_scores = collect_rows(
        score_quality(make_documents_df(spark, [(1, None), (2, ""), (3, " ")]), model)
        .select("score")
        .distinct()
    )
    assert len(blank_scores) == 1 and 0 < blank_scores[0][0] < 1


@pytest.mark.parametrize(
    "labels, low, high",
    [([], 0.5, 0.5), ([(1, 1), (2, 1)], 0.9, 1), ([(1, 0)], 0, 0.1)],
)
def test_scores_are_constant_when_a_class_is_missing(spark, labels, low, high):
    docs = make_documents_df(
        spark, [(1, generate_text(9, 1)), (2, None), (3, generate_low_quality_text(3))]
    )
    model = train_quality_model(docs, make_df(spark, labels, QUALITY_SCHEMA))
    ((score,),) = collect_rows(score_quality(docs, model).select("score").distinct())
    assert low <= score <= high
    assert collect_rows(drop_low_quality(docs.limit(0), model)) == []
