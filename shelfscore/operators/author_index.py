"""Substring joins between search texts and author strings that scale to any number of either."""

from collections.abc import Sequence
from contextvars import copy_context
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfscore.operators.text_blocks import TextBlocks
from shelfscore.plans.lookup import MAX_LOOKUP_KEYS, narrowed_to
from shelfscore.plans.partitioning import partition_by, force_repartition
from shelfscore.plans.scratch import (
    materialize,
    materialize_with_count,
    materialize_with_metrics,
)
from shelfscore.plans.screening import apply_bloom_filter
from shelfscore.plans.skew import HotKeys, salted_join

# Up to this many texts, a full scan of the books is cheaper than splitting the author strings into n-grams.
MAX_SCANNED_TEXTS = 128
# Size limit for the texts in a full scan, since they are sent to every task.
MAX_BROADCAST_BYTES = 64 * 2**20

# N-gram lengths in bytes. A stored index covers only these, and looks up each text by the longest that fits in it.
_LONGEST_GRAM = 24
_GRAM_LENGTHS = [1, 2, 3, 4, 6, 8, 12, 16, _LONGEST_GRAM]
_GRAMS_PER_TEXT = 8


class AuthorIndex:
    """An exact substring join between search texts and the ``authors`` column of a table of books.

    Each distinct author string is routed with its books to the :class:`TextBlocks` that may hold a match, so
    (book, text) pairs are never shuffled or materialized. ``books`` is read several times and should be materialized.
    The distinct author strings are materialized lazily and reused by later calls.
    """

    def __init__(self, books: DataFrame):
        self.books = books
        self._strings: dict[tuple[str, ...], DataFrame] = {}

    def prepare(self, *columns: str) -> DataFrame:
        """Group books by author string, collecting each of ``columns`` (default: all others) into an array.

        The result is materialized on the first call. Hot author strings are split across several rows.
        """
        columns = columns or tuple(
            name for name in self.books.columns if name != "authors"
        )
        if columns not in self._strings:
            hot_keys = HotKeys.find(self.books, "authors")
            grouped = partition_by(
                hot_keys.scatter(self.books, ["item_id"]), *hot_keys.salted_key
            ).groupBy(*hot_keys.salted_key)
            strings = grouped.agg(F.collect_list(F.struct(*columns)).alias("books"))
            array_cols = (F.col("books")[name].alias(name) for name in columns)
            self._strings[columns] = materialize(
                strings.select("authors", *array_cols), "strings"
            )
        return self._strings[columns]

    def books_containing(self, texts: DataFrame) -> DataFrame:
        """Return one row per book and ``text`` found in its author string. Texts must be distinct and non-empty."""
        texts, count, can_broadcast = _materialize_with_stats(texts)
        if can_broadcast and count <= MAX_SCANNED_TEXTS:
            candidates = F.lit([row.text for row in texts.collect()]).cast(
                "array<string>"
            )
            matching_texts = F.filter(
                candidates, lambda text: F.contains("authors", text)
            )
            return self.books.withColumn("text", F.explode(matching_texts))
        matches, _ = self._matches(self.prepare(), texts, count)
        return matches.select(*self.books.columns, "text")

    def books_by_block(
        self, texts: DataFrame, *columns: str
    ) -> tuple[DataFrame, TextBlocks]:
        """Return the given columns of :meth:`books_containing` with ``text`` and ``block``, plus the blocks used."""
        return self._matches(
            self.prepare(*columns), *materialize_with_count(texts, "texts")
        )

    def texts_found(self, texts: DataFrame) -> DataFrame:
        """Return the texts found in at least one author string. Texts must be distinct and non-empty."""
        texts, count = materialize_with_count(texts, "texts")
        strings, num_strings = materialize_with_count(
            force_repartition(self.books.select("authors").distinct(), "authors"),
            "strings",
        )
        blocks = TextBlocks.plan(strings, "authors", texts, load=num_strings + count)
        return blocks.join(strings, "authors", texts).select("text").distinct()

    def _matches(
        self, strings: DataFrame, texts: DataFrame, count: int
    ) -> tuple[DataFrame, TextBlocks]:
        blocks = TextBlocks.plan(
            strings, "authors", texts, load=self.books.count() + count
        )
        book_cols = F.inline(F.arrays_zip(*strings.drop("authors").columns))
        return (
            blocks.join(strings, "authors", texts).select(
                "authors", "text", "block", book_cols
            ),
            blocks,
        )


class StoredAuthorIndex:
    """The :class:`AuthorIndex` join, optimized for many small sets of texts such as streaming micro-batches.

    A string that contains a text also contains all of its n-grams. Each text therefore uses one rare n-gram (its
    anchor) as a join key to find candidate strings, which are then verified with a full substring check.

    The first small set builds a sorted inverted index and the n-gram counts. Each lookup then reads only the n-grams
    of its own texts and the books of the candidate author strings. A large set, such as a backlog, would gain nothing
    from data skipping, so it falls back to an :class:`AuthorIndex`.
    """

    def __init__(self, books: DataFrame):
        keyed_books = books.withColumn("string_no", F.xxhash64("authors"))
        self._books = materialize(
            keyed_books.orderBy("string_no", "item_id"), "books-by-authors"
        )
        self._for_many = AuthorIndex(self._books.drop("string_no"))
        self._for_many.prepare()
        # Tie the n-gram tables to the index's lifetime, not to the scratch scope of the lookup that builds them.
        self._scope = copy_context()

    @cached_property
    def _postings(self) -> DataFrame:
        strings = force_repartition(
            self._books.select("string_no", "authors").distinct(), "authors"
        )
        return self._scope.run(
            materialize,
            _postings(strings, _GRAM_LENGTHS).orderBy("gram", "string_no"),
            "postings",
        )

    @cached_property
    def _occurrences(self) -> DataFrame:
        return self._scope.run(
            materialize,
            self._postings.groupBy("gram").count().orderBy("gram"),
            "gram-counts",
        )

    def books_containing(self, texts: DataFrame) -> DataFrame:
        """Return one row per book and ``text`` found in its author string. Texts must be distinct and non-empty."""
        texts, count = materialize_with_count(texts, "asked-texts")
        if not 0 < count <= MAX_LOOKUP_KEYS:
            return self._for_many.books_containing(texts)
        grams = _text_grams(texts, _stored_gram_length())
        gram_counts = apply_bloom_filter(
            narrowed_to(self._occurrences, grams.select("gram")), grams.select("gram")
        )
        anchors = _select_rarest_grams(
            salted_join(grams, gram_counts, ["gram"], scatter_by=["text"], how="left")
        )
        postings = narrowed_to(self._postings, anchors.select("gram"))
        candidates = _find_hot_grams(anchors).join(
            postings, anchors, scatter_by=["string_no"]
        )
        candidates = materialize(
            candidates.select("string_no", "text").distinct(), "candidates"
        )
        books = narrowed_to(self._books, candidates.select("string_no"))
        candidate_books = salted_join(
            books, candidates, ["string_no"], scatter_by=["item_id"]
        )
        return candidate_books.filter(F.contains("authors", "text")).drop("string_no")


def _materialize_with_stats(texts: DataFrame) -> tuple[DataFrame, int, bool]:
    """Materialize ``texts`` and return the DataFrame, its row count and whether it is small enough to broadcast."""
    total_bytes = F.zeroifnull(F.sum(F.octet_length("text")))
    materialized, metrics = materialize_with_metrics(
        texts, "texts", count=F.count("*"), size=total_bytes
    )
    return materialized, metrics["count"], metrics["size"] <= MAX_BROADCAST_BYTES


def _stored_gram_length() -> Column:
    return F.greatest(
        *(F.when(F.octet_length("text") >= length, length) for length in _GRAM_LENGTHS)
    )


def _gram_hash() -> Column:
    """Hash a byte n-gram. In UTF-8, substring matching by bytes is equivalent to matching by characters."""
    return F.xxhash64(F.substring("bytes", "start", "length")).alias("gram")


def _postings(strings: DataFrame, gram_lengths: Sequence[int]) -> DataFrame:
    """Build a posting for every n-gram of the given lengths in every author string."""
    length = F.explode(F.lit(gram_lengths).cast("array<int>")).alias("length")
    lengths = strings.select(
        "string_no", F.col("authors").cast("binary").alias("bytes"), length
    )
    last_start = F.octet_length("bytes") - F.col("length") + 1
    starts = lengths.withColumn(
        "start", F.explode(F.when(last_start >= 1, F.sequence(F.lit(1), last_start)))
    )
    return starts.select("string_no", _gram_hash())


def _text_grams(texts: DataFrame, gram_length: Column) -> DataFrame:
    """Extract evenly spaced n-grams from each text. Any one of them is enough to find all of the text's matches."""
    num_bytes = F.octet_length("text")
    lengths = texts.select(
        "text", F.col("text").cast("binary").alias("bytes"), gram_length.alias("length")
    )
    last_start = num_bytes - F.col("length") + 1
    step = F.ceil(last_start / _GRAMS_PER_TEXT).cast("int")
    return lengths.withColumn(
        "start", F.explode(F.sequence(last_start, F.lit(1), -step))
    ).select("text", _gram_hash())


def _select_rarest_grams(gram_counts: DataFrame) -> DataFrame:
    """Select each text's rarest n-gram. Texts with an n-gram missing from the index cannot match and are dropped."""
    count = F.zeroifnull("count")
    anchors = gram_counts.groupBy("text").agg(
        F.min_by("gram", count).alias("gram"), F.min(count).alias("count")
    )
    return materialize(anchors.filter(F.col("count") > 0), "anchors")


def _find_hot_grams(anchors: DataFrame) -> HotKeys:
    """Find the anchor n-grams that produce the most (text, author string) pairs in the join."""
    return HotKeys.from_sizes(
        anchors.groupBy("gram").agg(F.sum("count").alias("pairs")),
        F.col("pairs"),
        "gram",
    )
