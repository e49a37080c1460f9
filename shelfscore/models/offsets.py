"""Baseline bias model: rating = global mean + reader offset + book offset."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfscore.functions.numbers import clip
from shelfscore.models.holdout import STARS
from shelfscore.operators.ratings import (
    filter_complete_ratings,
    deduplicate_ratings,
    rating_totals,
)
from shelfscore.operators.reader_blocks import ReaderBlocks
from shelfscore.plans.partitioning import partition_by
from shelfscore.plans.scratch import materialize, materialize_with_metrics
from shelfscore.plans.skew import HotKeys
from shelfscore.sources.versions import VersionedFolder

# Fallback prediction when the training set is empty.
NEUTRAL_RATING = 3.0
TOLERANCE = 1e-7
_MAX_ITERATIONS = 200


@dataclass(frozen=True)
class OffsetModel:
    """A global ``mean`` with two tables: ``(user_id, reader_offset)`` and ``(item_id, rating_count, book_offset)``."""

    mean: float
    readers: DataFrame
    books: DataFrame

    @classmethod
    def fit(
        cls, ratings: DataFrame, penalty: float, tolerance: float = TOLERANCE
    ) -> Self:
        """Fit offsets to ``(user_id, item_id, rating)`` by least squares with L2 regularization strength ``penalty``.

        Given the book offsets, each reader's offset is a damped mean. Substituting it into the normal
        equations leaves a linear system in the book offsets alone, which is solved iteratively until every
        book's preconditioned residual is within ``tolerance`` stars.
        """
        pairs = rating_totals(ratings, ["user_id", "item_id"]).withColumnRenamed(
            "rating_count", "weight"
        )
        edges, metrics = materialize_with_metrics(
            pairs, "rated", mean=F.sum("rating_sum") / F.sum("weight")
        )
        mean = NEUTRAL_RATING if metrics["mean"] is None else metrics["mean"]
        centered_sum = F.sum(F.col("rating_sum") - mean * F.col("weight")).alias(
            "surplus"
        )
        damped_count = F.col("weight") + penalty
        readers, books = (
            edges.groupBy(key).agg(centered_sum, F.sum("weight").alias("weight"))
            for key in ("user_id", "item_id")
        )

        with ReaderBlocks(edges) as graph:
            coupling = partial(graph.through_readers, damping=penalty)
            reader_effects = graph.sum_per_book(
                readers.withColumn("value", F.col("surplus") / damped_count)
            )
            equations = books.join(reader_effects, "item_id").select(
                "item_id",
                F.col("weight").alias("rating_count"),
                damped_count.alias("diagonal"),
                (F.col("surplus") - F.col("total")).alias("residual"),
            )
            solution = _conjugate_gradients(
                materialize(equations, "equations"), coupling, tolerance
            )
            book_effects = materialize(graph.sum_per_reader(solution), "reader-totals")
        reader_sums = readers.drop("weight").join(book_effects, "user_id")
        return cls(
            mean,
            reader_sums.select(
                "user_id",
                ((F.col("surplus") - F.col("total")) / damped_count).alias(
                    "reader_offset"
                ),
            ),
            solution.select(
                "item_id", "rating_count", F.col("value").alias("book_offset")
            ),
        )

    def predict(self, pairs: DataFrame) -> DataFrame:
        """Add ``predicted_rating``, clipped to [1, 5], to rows with ``user_id`` and ``item_id``.

        ``pairs`` must be materialized and deduplicated. Readers and books unseen in training get a zero offset.
        """
        joined = pairs
        for join_key, offsets in (
            ("user_id", self.readers),
            ("item_id", self.books.drop("rating_count")),
        ):
            joined = HotKeys.find(pairs, join_key).join(
                joined, offsets, scatter_by=pairs.columns, how="left"
            )
        prediction = (
            self.mean + F.zeroifnull("reader_offset") + F.zeroifnull("book_offset")
        )
        return joined.select(
            *pairs.columns,
            clip(prediction, STARS[0], STARS[-1]).alias("predicted_rating"),
        )

    def save(self, path: str) -> None:
        """Publish the model to ``path``, fully replacing any previous version."""

        def write(folder: str) -> None:
            self.readers.write.parquet(f"{folder}/readers")
            self.books.write.parquet(f"{folder}/books")

        VersionedFolder(self.books.sparkSession, path).publish(write, mean=self.mean)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Self:
        """Load the latest model version from ``path``."""
        version = VersionedFolder(spark, path).current()
        return cls(
            version.notes["mean"],
            spark.read.schema("user_id bigint, reader_offset double").parquet(
                f"{version.path}/readers"
            ),
            spark.read.schema(
                "item_id string, rating_count bigint, book_offset double"
            ).parquet(f"{version.path}/books"),
        )


def _conjugate_gradients(
    equations: DataFrame, coupling: Callable[[DataFrame], DataFrame], tolerance: float
) -> DataFrame:
    """Solve ``diagonal * value - coupling(value) = residual`` and add each book's solution as ``value``.

    Uses the Chronopoulos and Gear (1989) conjugate gradient variant with a Jacobi preconditioner. All inner products
    are computed in the same pass as the matrix-vector product, so each iteration is a single write of one row per book.
    """
    value, residual, matvec = map(F.col, ("value", "residual", "effect"))
    preconditioned_residual = residual / F.col("diagonal")
    state = equations.withColumns(
        {name: F.lit(0.0) for name in ("value", "direction", "direction_effect")}
    )
    previous_norm = previous_step_size = float("inf")
    for _ in range(_MAX_ITERATIONS):
        coupled = coupling(
            state.select("item_id", preconditioned_residual.alias("value"))
        ).select("item_id", "total")
        state, metrics = materialize_with_metrics(
            state.join(coupled, "item_id")
            .withColumn("effect", residual - F.col("total"))
            .drop("total"),
            "offsets",
            norm=F.sum(residual * preconditioned_residual),
            curvature=F.sum(matvec * preconditioned_residual),
            largest=F.zeroifnull(F.max(F.abs(preconditioned_residual))),
        )
        if metrics["largest"] <= tolerance:
            return state.withColumn("value", value + preconditioned_residual)
        momentum = metrics["norm"] / previous_norm
        step_size = 1 / (
            metrics["curvature"] / metrics["norm"] - momentum / previous_step_size
        )
        previous_norm = metrics["norm"]
        previous_step_size = step_size
        direction = preconditioned_residual + momentum * F.col("direction")
        direction_matvec = matvec + momentum * F.col("direction_effect")
        state = state.withColumns(
            {
                "direction": direction,
                "direction_effect": direction_matvec,
                "value": value + step_size * direction,
                "residual": residual - step_size * direction_matvec,
            }
        )
    raise RuntimeError(
        f"offsets did not converge to {tolerance} in {_MAX_ITERATIONS} steps"
    )


def prepare_training_ratings(ratings: DataFrame) -> DataFrame:
    """Partition and deduplicate ratings so that :meth:`OffsetModel.fit` aggregates them without another shuffle."""
    return deduplicate_ratings(
        partition_by(ratings, "user_id", "item_id"), "user_id", "item_id", "rating"
    )


def bias_adjusted_ratings(
    ratings: DataFrame, penalty: float = 10, tolerance: float = TOLERANCE
) -> DataFrame:
    """Return each book's mean rating adjusted for reader bias. Anonymous ratings are excluded."""
    training_ratings = prepare_training_ratings(
        filter_complete_ratings(ratings, "user_id")
    )
    model = OffsetModel.fit(training_ratings, penalty, tolerance)
    return model.books.select(
        "item_id",
        "rating_count",
        (model.mean + F.col("book_offset")).alias("adjusted_rating"),
    )
