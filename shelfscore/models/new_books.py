"""Cold-start prediction of the mean rating for unrated books."""

from dataclasses import dataclass
from datetime import datetime
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.numbers import MAX_RATING, MIN_RATING, clip, decade
from shelfscore.functions.text import author_names, fold_accents, squeeze
from shelfscore.models.offsets import NEUTRAL_RATING
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import salted_join
from shelfscore.sources.versions import VersionedFolder

# Features in fitting order, each with the pseudo-count of books that shrinks its offsets toward zero.
DAMPING = {"decade": 25.0, "author": 1.0, "title_word": 25.0}


def _with_features(books: DataFrame) -> DataFrame:
    """Add a row ID and, for each feature, a sorted array of the book's distinct values."""
    raw_features = {
        "decade": F.array(decade(F.col("year")).cast("string")),
        "author": F.transform(
            author_names("authors"), lambda name: fold_accents(squeeze(name))
        ),
        "title_word": F.regexp_extract_all(
            fold_accents(F.lower("title")), F.lit(r"(?U)\w+"), 0
        ),
    }
    features = {
        name: F.sort_array(F.array_distinct(F.array_compact(values)))
        for name, values in raw_features.items()
    }
    return books.withColumns({"book_no": F.monotonically_increasing_id(), **features})


def _explode_feature_weights(
    books: DataFrame, feature: str, *extra_cols: Column | str
) -> DataFrame:
    """Explode to one row per book and feature value, with equal weights (``share``) that sum to 1 per book."""
    weighted = books.select(
        *extra_cols, (1 / F.nullifzero(F.size(feature))).alias("share"), feature
    )
    return weighted.withColumn(feature, F.explode(feature))


def _add_offset(books: DataFrame, feature: str, offsets: DataFrame) -> DataFrame:
    """Add the mean offset of each book's feature values to ``predicted_rating``. Unseen values contribute zero."""
    matched = salted_join(
        _explode_feature_weights(books, feature, "book_no"),
        offsets,
        [feature],
        scatter_by=["book_no"],
    )
    # Decimal addition is exact, so the sum does not depend on row order.
    weighted_offset = (F.col("share") * F.col("offset")).cast("decimal(28, 15)")
    deltas = matched.groupBy("book_no").agg(F.sum(weighted_offset).alias("move"))
    adjusted = F.col("predicted_rating") + F.zeroifnull("move").cast("double")
    return materialize(
        books.join(deltas, "book_no", "left")
        .withColumn("predicted_rating", adjusted)
        .drop("move"),
        "books",
    )


@dataclass(frozen=True)
class NewBookModel:
    """An additive model of the global mean and regularized offsets, with a ``(<feature>, offset)`` table per feature.

    All author names and title words contribute, regardless of order.
    Offsets are kept as DataFrames because there is one per author, too many for a coefficient vector.
    """

    mean: float
    offsets: dict[str, DataFrame]

    @classmethod
    def fit(cls, catalog: DataFrame) -> Self:
        """Train on the catalog, fitting each feature to the residuals of the coarser features before it."""
        books, metrics = materialize_with_metrics(
            _with_features(catalog).select("book_no", "avg_rating", *DAMPING),
            "known-books",
            mean=F.avg("avg_rating"),
        )
        mean = NEUTRAL_RATING if metrics["mean"] is None else metrics["mean"]
        predictions = books.withColumn("predicted_rating", F.lit(mean))
        residual = (F.col("avg_rating") - F.col("predicted_rating")).alias("left_over")
        offsets = {}
        for feature, damping in DAMPING.items():
            offset = F.sum(F.col("share") * F.col("left_over")) / (
                F.sum("share") + damping
            )
            by_value = _explode_feature_weights(predictions, feature, residual).groupBy(
                feature
            )
            offsets[feature] = materialize(
                by_value.agg(offset.alias("offset")), "offsets"
            )
            predictions = _add_offset(predictions, feature, offsets[feature])
        return cls(mean, offsets)

    def predict(self, books: DataFrame) -> DataFrame:
        """Add ``predicted_rating`` to rows with ``title``, ``authors`` and ``year``, any of which may be null."""
        predictions = materialize(_with_features(books), "new-books").withColumn(
            "predicted_rating", F.lit(self.mean)
        )
        for feature, offsets in self.offsets.items():
            predictions = _add_offset(predictions, feature, offsets)
        clipped_rating = clip(F.col("predicted_rating"), MIN_RATING, MAX_RATING)
        return predictions.select(
            *books.columns, clipped_rating.alias("predicted_rating")
        )

    def save(self, path: str) -> None:
        """Publish the model to ``path``, fully replacing any previous version."""

        def write(folder: str) -> None:
            for feature, offsets in self.offsets.items():
                offsets.write.parquet(f"{folder}/{feature}")

        VersionedFolder(self.offsets["decade"].sparkSession, path).publish(
            write, mean=self.mean
        )

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        version = VersionedFolder(spark, path).current()
        offsets = {
            feature: spark.read.schema(f"{feature} string, offset double").parquet(
                f"{version.path}/{feature}"
            )
            for feature in DAMPING
        }
        return cls(version.notes["mean"], offsets)


def split_by_first_record(
    catalog: DataFrame, records: DataFrame, cutoff: datetime, min_ratings: int = 5
) -> tuple[DataFrame, DataFrame]:
    """Split books into those whose first record was received before ``cutoff`` and the rest.

    Books with fewer than ``min_ratings`` ratings are excluded because their mean is unreliable.
    """
    first_seen = records.groupBy("item_id").agg(
        (F.min("received_at") >= F.lit(cutoff)).alias("is_new")
    )
    books = materialize(
        catalog.filter(F.col("rating_count") >= min_ratings).join(
            first_seen, "item_id"
        ),
        "dated-books",
    )
    return books.filter(~F.col("is_new")).drop("is_new"), books.filter("is_new").drop(
        "is_new"
    )
