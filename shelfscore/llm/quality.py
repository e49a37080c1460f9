"""Text quality classifier: a linear SVM over naive Bayes features (NBSVM; Wang and Manning, ACL 2012).

Features are binary indicators of hashed n-grams. Each is scaled by its log-count ratio, which measures how much more
likely it is in good texts than in bad ones, and the vector is L2-normalized. A linear model with hinge loss is then
fitted by dual coordinate descent (Hsieh et al., ICML 2008).

Training uses all labelled texts, and the ratios are computed globally. For coordinate descent, the examples are
hash-partitioned into shards that fit in memory, and the per-shard weights are averaged. Only tables with one entry
per feature are ever collected to the driver or sent to executors.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.llm.batches import RaggedArray, slice_batches, limit_batch_size
from shelfscore.llm.documents import select_texts, sanitize_text
from shelfscore.llm.words import byte_classes, ngram_hashes, sorted_set, split_words
from shelfscore.plans.scratch import materialize_with_count, materialize_with_metrics
from shelfscore.plans.skew import broadcast_if_small

# Below 0.5 because dropping a good document is worse than keeping a borderline one.
KEEP_THRESHOLD = 0.3

_FEATURE_BITS = 18
_FEATURES = 1 << _FEATURE_BITS
# Tokens are runs of letters, digits, newlines or other symbols. Case is preserved because all-caps text is a signal.
_TOKEN_BYTES = byte_classes(rb"[A-Za-z\x80-\xFF]", rb"[0-9]", rb"\n", rb"\S")
_SHAPE_BYTES = byte_classes(
    rb"[a-z\x80-\xFF]", rb"[A-Z]", rb"[0-9]", rb"\n", rb"[.?]", rb"[,;:]"
)
_TOKEN_NGRAMS = (1, 2)
_SHAPE_NGRAMS = (2, 4)
_EXAMPLE_OVERHEAD_BYTES = 64
_WEIGHTS_SCHEMA = "feature bigint, weight double"
# Hinge loss pushes margins beyond -1 and 1. With this slope, the sigmoid maps those values to 0.05 and 0.95.
_SCORE_SLOPE = 3.0


def ngram_features(texts: pa.Array) -> RaggedArray:
    """Extract each text's distinct features: hashed n-grams of its tokens and of their shapes.

    A shape encodes the classes of a token's first and last bytes, and whether it repeats either of the previous two
    tokens. Shapes therefore generalize to words and languages that are not in the training data.
    """
    words = split_words(texts, _TOKEN_BYTES)
    tokens = words.hashes()
    token_bytes = RaggedArray.of_bytes(words.spellings)
    first, last = (
        _SHAPE_BYTES[token_bytes.values[i]]
        for i in (token_bytes.offsets[:-1], token_bytes.offsets[1:] - 1)
    )
    shapes = 8 * first.astype(np.uint64) + last
    positions = np.arange(len(shapes)) - np.repeat(
        tokens.offsets[:-1], tokens.lengths()
    )
    for lag in (1, 2):
        shapes = 2 * shapes + (
            (tokens.values == np.roll(tokens.values, lag)) & (positions >= lag)
        )

    ngrams = [ngram_hashes(tokens, size) for size in _TOKEN_NGRAMS]
    ngrams += [
        ngram_hashes(RaggedArray(shapes, tokens.offsets), size)
        for size in _SHAPE_NGRAMS
    ]
    entries = sorted_set(
        np.concatenate(
            [
                arr.owners() << _FEATURE_BITS
                | arr.values.view(np.int64) & _FEATURES - 1
                for arr in ngrams
            ]
        )
    )
    return RaggedArray.of_owned(
        (entries & _FEATURES - 1).astype(np.int32), entries >> _FEATURE_BITS, len(texts)
    )


@dataclass(frozen=True)
class QualityModel:
    """Per-feature log-count ratios and weights. The last weight is the intercept."""

    ratios: np.ndarray
    weights: np.ndarray

    def to_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the model as rows of ``feature``, ``ratio`` and ``weight``. The last row is the intercept."""
        columns = {
            "feature": np.arange(_FEATURES + 1),
            "ratio": np.append(self.ratios, 0),
            "weight": self.weights,
        }
        return spark.createDataFrame(pa.table(columns))

    @classmethod
    def from_table(cls, df: DataFrame) -> Self:
        """Load a model from a DataFrame produced by :meth:`to_table`."""
        ratios, weights = _sum_by_feature(
            df.select("feature", "ratio", "weight"), _FEATURES + 1
        )
        return cls(ratios[:-1], weights)

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Score each text between 0 and 1. Higher scores mean the text is more likely to be good."""
        features = ngram_features(texts)
        text_idx = features.owners()
        values = self.ratios[features.values]
        norms = np.sqrt(np.bincount(text_idx, values * values, len(texts)))
        dot_products = np.bincount(
            text_idx, values * self.weights[features.values], len(texts)
        )
        margins = dot_products / np.where(norms > 0, norms, 1) + self.weights[-1]
        return 0.5 + 0.5 * np.tanh(_SCORE_SLOPE * margins / 2)


def is_held_out() -> Column:
    """Return whether a row's ``doc_id`` is in the 20% holdout set used for model evaluation."""
    return F.crc32(F.col("doc_id").cast("string")) % 5 == 0


def train_quality_model(
    docs: DataFrame, labels: DataFrame, cost: float = 1.0, shard_bytes: int = 16 << 20
) -> QualityModel:
    """Train a model on the documents whose ``doc_id`` has a ``quality`` of 0 or 1 in ``labels``.

    ``cost`` is the SVM's C parameter, which trades off a shard's hinge loss against L2 regularization. Each shard
    holds about ``shard_bytes`` of text. Null ids, other label values and conflicting labels are ignored, and
    duplicate labels count once. Every row with a labelled id is a training example, but rows are deduplicated for
    coordinate descent. With no examples, all scores are 0.5; with a single class, all are biased towards that class.
    """
    limit_batch_size(docs.sparkSession)
    mean_labels = (
        labels.filter(F.col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("quality"))
    )
    valid_labels, label_count = materialize_with_count(
        mean_labels.filter(F.col("quality").isin(0, 1)), "labels"
    )
    labelled = select_texts(docs).join(
        broadcast_if_small(valid_labels, label_count), "doc_id"
    )
    training_rows = labelled.select(
        "text",
        (F.col("quality") == 1).alias("good"),
        F.xxhash64("doc_id", "text").alias("lot"),
        (F.octet_length("text") + _EXAMPLE_OVERHEAD_BYTES).alias("size"),
    )
    examples, metrics = materialize_with_metrics(
        training_rows, "examples", bytes=F.zeroifnull(F.sum("size"))
    )
    ratios = _log_count_ratios(examples)
    num_shards = max(1, math.ceil(metrics["bytes"] / shard_bytes))

    def fit_shard(shard: pa.Table) -> pa.Table:
        ordered = shard.sort_by("lot")
        features = [
            row
            for batch in slice_batches(ordered.to_batches())
            for row in ngram_features(batch["text"])
        ]
        weights = dual_coordinate_descent(
            features, ordered["good"].to_numpy(), ratios, cost
        )
        nonzero_idx = np.flatnonzero(weights)
        return pa.table(
            {"feature": nonzero_idx, "weight": weights[nonzero_idx] / num_shards}
        )

    sharded = examples.withColumn(
        "shard", F.pmod("lot", num_shards)
    ).repartitionByRange(num_shards, "shard")
    shard_weights = (
        sharded.dropDuplicates(["shard", "lot"])
        .groupBy("shard")
        .applyInArrow(fit_shard, _WEIGHTS_SCHEMA)
    )
    (weights,) = _sum_by_feature(shard_weights, _FEATURES + 1)
    return QualityModel(ratios, weights)


def _sum_by_feature(df: DataFrame, size: int) -> np.ndarray:
    """Group by ``feature`` and return the sums of each remaining column as a dense vector."""
    value_cols = df.drop("feature").columns
    sums = (
        df.groupBy("feature")
        .agg(*(F.sum(name).alias(name) for name in value_cols))
        .toArrow()
    )
    dense = np.zeros((len(value_cols), size))
    dense[:, sums["feature"].to_numpy()] = [
        sums[name].to_numpy() for name in value_cols
    ]
    return dense


def _log_count_ratios(examples: DataFrame) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in good texts to that in bad texts."""

    def count_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(2 * _FEATURES, np.int64)
        for batch in slice_batches(batches):
            features = ngram_features(batch["text"])
            is_good = np.repeat(
                batch["good"].to_numpy(zero_copy_only=False), features.lengths()
            )
            counts += np.bincount(2 * features.values + is_good, minlength=len(counts))
        bad, good = counts.reshape(-1, 2).T
        seen = np.flatnonzero(bad + good)
        yield pa.record_batch({"feature": seen, "bad": bad[seen], "good": good[seen]})

    counts_df = examples.select("text", "good").mapInArrow(
        count_features, "feature bigint, bad bigint, good bigint"
    )
    counts = _sum_by_feature(counts_df, _FEATURES)
    totals = counts.sum(axis=1, keepdims=True)
    if not totals.all():
        return np.zeros(_FEATURES)
    # Smooth both frequencies equally, by one occurrence in the smaller class, so unseen features get a log ratio of 0.
    bad, good = counts / totals + 1 / totals.min()
    return np.log(good / bad)


def dual_coordinate_descent(
    features: list[np.ndarray],
    is_good: np.ndarray,
    ratios: np.ndarray,
    cost: float,
    tolerance: float = 0.01,
) -> np.ndarray:
    """Return the weights, intercept last, that minimize half their squared L2 norm plus ``cost`` times the hinge loss.

    Each step solves for one example's dual variable in closed form. Examples that stay at a bound are skipped until
    the rest converge (shrinking). Iteration stops when a full pass finds no gradient above ``tolerance``.
    """
    weights, intercept = np.zeros(len(ratios)), 0.0
    signs = np.where(is_good, 1.0, -1.0).tolist()
    norms = [float(np.linalg.norm(ratios[row])) for row in features]
    alphas = [0.0] * len(features)
    rng = np.random.default_rng(0)
    active = all_examples = range(len(features))
    while True:
        max_gradient, updated = 0.0, []
        for example in rng.permutation(active).tolist():
            row, sign, old_alpha = features[example], signs[example], alphas[example]
            values = ratios.take(row) / (norms[example] or 1)
            gradient = sign * (float(weights.take(row) @ values) + intercept) - 1
            curvature = 2 if norms[example] else 1
            new_alpha = min(max(old_alpha - gradient / curvature, 0.0), cost)
            if new_alpha != old_alpha:
                weights[row] += (new_alpha - old_alpha) * sign * values
                intercept += (new_alpha - old_alpha) * sign
                alphas[example] = new_alpha
                max_gradient = max(max_gradient, abs(gradient))
                updated.append(example)
        if max_gradient <= tolerance and active is all_examples:
            return np.append(weights, intercept)
        active = all_examples if max_gradient <= tolerance else updated


def quality_score(model: QualityModel) -> Column:
    """Return a column scoring each row's full ``text`` between 0 and 1. Null and empty texts use only the intercept."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            slices = slice_batches([pa.record_batch({"text": texts})])
            yield pa.array(
                np.concatenate([model.scores(batch["text"]) for batch in slices])
            )

    return score(sanitize_text())


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Return each row's ``doc_id`` and its :func:`quality_score` as ``score``.

    Scores depend only on the text, so identical texts get the same score, and null and duplicate ids pass through.
    Other columns are ignored, and empty input produces no rows.
    """
    limit_batch_size(docs.sparkSession)
    return select_texts(docs).select("doc_id", quality_score(model).alias("score"))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, threshold: float = KEEP_THRESHOLD
) -> DataFrame:
    """Keep rows that score at least ``threshold``, preserving duplicates and all columns. Requires no shuffle."""
    limit_batch_size(docs.sparkSession)
    return docs.filter(quality_score(model) >= threshold)
