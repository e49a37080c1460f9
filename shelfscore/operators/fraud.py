"""Rating fraud detection: flag coordinated campaigns, score accounts and compute book means without suspect ratings."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfscore.functions.dates import utc_day
from shelfscore.functions.numbers import rounded_mean
from shelfscore.operators.ratings import (
    filter_complete_ratings,
    deduplicate_ratings,
    rating_totals,
    summed_totals,
)
from shelfscore.plans.partitioning import force_repartition
from shelfscore.plans.projection import with_columns_no_pushdown
from shelfscore.plans.scratch import materialize
from shelfscore.plans.skew import HotKeys, salted_join, sharded_join

# A bloc is a group of identical ratings that reaches this count and this share of a book's ratings for one day.
MIN_BLOC_RATINGS = 15
MIN_BLOC_AGREEMENT = 0.75
# A bloc is a burst if the day's rating count exceeds this multiple of the book's average on recent non-bloc days.
BURST_FACTOR = 10
BASELINE_DAYS = 28
# Thresholds for flagging a burst. The book's other ratings are smoothed with a prior, in case it has none.
MIN_RATING_DEVIATION = 1.5
TYPICAL_RATINGS, TYPICAL_STARS = 5, 3.75
NEAR_UNANIMOUS_SHARE = 0.9
MIN_EVIDENCE_DAYS = 3
# A ring needs this many accounts with identical votes on this many books, covering this share of their frequent votes.
MIN_RING_ACCOUNTS = 5
MIN_RING_BOOKS = 5
MIN_RING_SHARE = 0.25
# Rating counts per day and per book that are implausible for a real user.
FLOOD_PER_DAY = 200
REPEATS_PER_BOOK = 5
SUSPECT_SCORE_THRESHOLD = 0.5

_VOTE_KEY = ["item_id", "rated_on", "rating"]


def mark_campaigns(ratings: DataFrame) -> DataFrame:
    """Return deduplicated ratings with their date (``rated_on``) and an ``in_campaign`` flag.

    A campaign is either a coordinated burst of ratings on one book or a ring of accounts colluding across books.
    """
    submissions = deduplicate_ratings(
        filter_complete_ratings(ratings), "item_id", "user_id", "rating", "rated_at"
    )
    submissions = materialize(
        submissions.withColumn("rated_on", utc_day("rated_at")).drop("rated_at"),
        "submissions",
    )
    votes = materialize(
        rating_totals(submissions.filter(F.col("rated_on").isNotNull()), _VOTE_KEY),
        "votes",
    )
    # Materializing gives Spark size statistics, so it shuffles the ratings only if these are too large to broadcast.
    burst_votes = materialize(
        _find_burst_votes(votes).withColumn("in_crowd", F.lit(True)), "crowds"
    )
    ring_votes = materialize(
        _find_ring_votes(submissions, votes).withColumn("in_ring", F.lit(True)), "rings"
    )
    marked = salted_join(
        submissions, burst_votes, _VOTE_KEY, scatter_by=["rating_id"], how="left"
    )
    marked = salted_join(
        marked,
        ring_votes,
        [*_VOTE_KEY, "user_id"],
        scatter_by=["rating_id"],
        how="left",
    )
    return marked.select(
        *submissions.columns,
        F.coalesce("in_crowd", "in_ring", F.lit(False)).alias("in_campaign"),
    )


def _find_burst_votes(votes: DataFrame) -> DataFrame:
    """Return the book, date and rating of each burst of identical ratings not explained by organic interest.

    A successful launch also causes a burst. To be flagged, a burst must deviate strongly from the book's other
    ratings, or be near-unanimous either on several days or on a book with a history of normal ratings.
    """
    daily = votes.groupBy("item_id", "rated_on").agg(
        *summed_totals(),
        F.max_by("rating", "rating_count").alias("rating"),
        F.max("rating_count").alias("agreeing"),
    )
    count = F.col("rating_count")
    mode_count = F.col("agreeing")
    book_window = Window.partitionBy("item_id")
    running_window = book_window.orderBy(F.unix_date("rated_on"))
    baseline_window = running_window.rangeBetween(-BASELINE_DAYS, -1)
    is_bloc = mode_count >= F.greatest(
        F.lit(MIN_BLOC_RATINGS), MIN_BLOC_AGREEMENT * count
    )
    normal_days = BASELINE_DAYS - F.count_if(is_bloc).over(baseline_window)
    normal_ratings = F.zeroifnull(F.sum(F.when(~is_bloc, count)).over(baseline_window))
    daily = daily.withColumn(
        "is_burst", is_bloc & (normal_days * count > BURST_FACTOR * normal_ratings)
    )

    def sum_excluding_bursts(total: Column, bloc_total: Column) -> Column:
        return F.sum(total - F.when(F.col("is_burst"), bloc_total).otherwise(0)).over(
            book_window
        )

    smoothed_sum = (
        sum_excluding_bursts(F.col("rating_sum"), mode_count * F.col("rating"))
        + TYPICAL_RATINGS * TYPICAL_STARS
    )
    smoothed_mean = smoothed_sum / (
        sum_excluding_bursts(count, mode_count) + TYPICAL_RATINGS
    )
    is_near_unanimous = F.col("is_burst") & (mode_count >= NEAR_UNANIMOUS_SHARE * count)
    evidence_days = F.greatest(
        F.count_if(is_near_unanimous).over(book_window),
        F.count_if(~is_bloc).over(running_window),
    )
    is_outlier = F.col("is_burst") & (
        F.abs(F.col("rating") - smoothed_mean) >= MIN_RATING_DEVIATION
    )
    is_coordinated = is_outlier | (
        is_near_unanimous & (evidence_days >= MIN_EVIDENCE_DAYS)
    )
    return (
        daily.withColumn("staged", is_coordinated).filter("staged").select(*_VOTE_KEY)
    )


def _find_ring_votes(submissions: DataFrame, votes: DataFrame) -> DataFrame:
    """Return the ``user_id``, book, date and rating of each vote cast as part of a ring.

    A ballot lists an account's votes that are frequent enough for a ring, rarest first. Ballots are deduplicated
    before comparison.
    """
    frequent_votes = votes.filter(F.col("rating_count") >= MIN_RING_ACCOUNTS).select(
        *_VOTE_KEY
    )
    user_ratings = submissions.filter(F.col("user_id").isNotNull())
    user_votes = salted_join(
        user_ratings,
        frequent_votes,
        _VOTE_KEY,
        scatter_by=["rating_id"],
        how="left_semi",
    )
    user_votes = materialize(
        user_votes.select(*_VOTE_KEY, "user_id").distinct(), "crowded-votes"
    )
    candidate_users = user_votes.groupBy("user_id").agg(
        F.count_distinct("item_id").alias("books")
    )
    candidate_users = candidate_users.filter(F.col("books") >= MIN_RING_BOOKS)
    user_votes = salted_join(
        user_votes, candidate_users, ["user_id"], scatter_by=_VOTE_KEY, how="left_semi"
    )
    # Encode votes as strings: Spark intersects string arrays in linear time but struct arrays in quadratic time.
    vote = F.concat_ws(" ", F.unix_date("rated_on"), "rating", "item_id")
    user_votes = materialize(user_votes.withColumn("vote", vote), "busy-votes")

    with_counts = salted_join(
        user_votes, user_votes.groupBy("vote").count(), ["vote"], scatter_by=["user_id"]
    )
    rarest_first = F.sort_array(F.collect_list(F.struct("count", "vote")))["vote"]
    accounts = materialize(
        with_counts.groupBy("user_id").agg(rarest_first.alias("votes")), "account-votes"
    )
    ballots = accounts.groupBy("votes").agg(
        F.min("user_id").alias("ballot"), F.count("*").alias("accounts")
    )
    ballots = materialize(ballots, "ballots")

    members = salted_join(accounts, ballots, ["votes"], scatter_by=["user_id"]).select(
        "user_id", "ballot"
    )
    ring_votes = salted_join(
        materialize(members, "members"),
        _find_shared_votes(ballots),
        ["ballot"],
        scatter_by=["user_id"],
    )
    return user_votes.join(ring_votes, ["user_id", "vote"], "left_semi").select(
        *_VOTE_KEY, "user_id"
    )


def _find_shared_votes(ballots: DataFrame) -> DataFrame:
    """Return each ``(ballot, vote)`` in a ring. Each ballot is the group ``leader`` of itself and similar ballots."""

    def build_membership(leader: str, member: str) -> Column:
        return F.struct(
            F.col(f"{leader}.ballot").alias("leader"),
            f"{member}.ballot",
            f"{member}.accounts",
        )

    both_directions = F.array_distinct(
        F.array(build_membership("one", "other"), build_membership("other", "one"))
    )
    memberships = materialize(_find_similar_ballots(ballots), "in-step").select(
        F.inline(both_directions), "together"
    )
    by_leader_vote = memberships.withColumn("vote", F.explode("together")).groupBy(
        "leader", "vote"
    )
    shared_votes = by_leader_vote.agg(F.sum("accounts").alias("accounts")).filter(
        F.col("accounts") >= MIN_RING_ACCOUNTS
    )
    shared_votes = materialize(
        shared_votes.groupBy("leader").agg(F.collect_list("vote").alias("joint")),
        "joint-votes",
    )
    joined = salted_join(memberships, shared_votes, ["leader"], scatter_by=["ballot"])
    return joined.select(
        "ballot", F.explode(F.array_intersect("together", "joint")).alias("vote")
    ).distinct()


def _find_similar_ballots(ballots: DataFrame) -> DataFrame:
    """Return ballot pairs (``one``, ``other``) that overlap enough for a ring, with shared votes in ``together``."""
    pairs = materialize(_find_candidate_pairs(ballots), "ballot-pairs")
    joined = force_repartition(pairs, "one_id", "other_id")
    for side in ("one", "other"):
        ballot_lookup = ballots.select(
            F.col("ballot").alias(f"{side}_id"), F.struct(*ballots.columns).alias(side)
        )
        joined = HotKeys.find(pairs, f"{side}_id").join(
            joined, ballot_lookup, scatter_by=pairs.columns
        )
    joined = with_columns_no_pushdown(
        joined, together=F.array_intersect("one.votes", "other.votes")
    )
    shared_books = F.array_distinct(
        F.transform("together", lambda vote: F.split(vote, " ", 3)[2])
    )
    min_overlap = _min_shared_votes(
        F.greatest(F.size("one.votes"), F.size("other.votes"))
    )
    joined = joined.filter(
        (F.size("together") >= min_overlap) & (F.size(shared_books) >= MIN_RING_BOOKS)
    )
    return joined.select(
        *(F.col(side).dropFields("votes").alias(side) for side in ("one", "other")),
        "together",
    )


def _find_candidate_pairs(ballots: DataFrame) -> DataFrame:
    """Use prefix filtering to find a superset of the similar ballot pairs, as ``one_id`` <= ``other_id``.

    Counting from their rarest shared vote, two similar ballots each have at least the required overlap ``left``.
    They always match on that vote, so a ballot's most frequent votes can be excluded from the join.
    """
    entries = ballots.select(
        "ballot",
        F.size("votes").alias("size"),
        F.posexplode("votes").alias("place", "vote"),
    )
    entries = entries.withColumn("left", F.col("size") - F.col("place"))
    entries = entries.filter(F.col("left") >= _min_shared_votes(F.col("size")))
    entries = materialize(
        entries.select("vote", F.struct("ballot", "size", "left").alias("one")),
        "rare-votes",
    )
    entries = salted_join(
        entries, entries.groupBy("vote").count(), ["vote"], scatter_by=["one"]
    )

    joined = sharded_join(
        entries,
        entries.withColumnRenamed("one", "other"),
        ["vote"],
        size="count",
        scatter_by=["one"],
    )
    can_reach_overlap = F.least("one.left", "other.left") >= _min_shared_votes(
        F.greatest("one.size", "other.size")
    )
    candidates = joined.filter(
        (F.col("one.ballot") <= F.col("other.ballot")) & can_reach_overlap
    )
    return candidates.select(
        F.col("one.ballot").alias("one_id"), F.col("other.ballot").alias("other_id")
    ).distinct()


def _min_shared_votes(ballot_size: Column) -> Column:
    """Return the minimum number of votes a ballot of this size must share with another to count as similar."""
    return F.greatest(F.lit(MIN_RING_BOOKS), MIN_RING_SHARE * ballot_size)


def score_accounts(marked: DataFrame) -> DataFrame:
    """Compute each account's evidence, ``fraud_score`` (0 to 1) and ``suspect`` flag from :func:`mark_campaigns`.

    The score increases with the share of the account's ratings that belong to campaigns, single-day floods
    or repeat ratings of one book, and compounds with each additional campaign. An account created for a
    campaign scores 1, while an established reader who happened to take part once scores near 0.
    """
    user_ratings = marked.filter(F.col("user_id").isNotNull())
    count = F.col("count")
    user_book_counts = user_ratings.groupBy("user_id", "item_id").agg(
        F.count("*").alias("count"), F.count_if("in_campaign").alias("campaign_ratings")
    )
    accounts = user_book_counts.groupBy("user_id").agg(
        F.sum(count).alias("rating_count"),
        F.count_if(F.col("campaign_ratings") > 0).alias("campaign_books"),
        F.sum("campaign_ratings").alias("campaign_ratings"),
        F.sum(F.when(count >= REPEATS_PER_BOOK, count).otherwise(0)).alias(
            "repeat_ratings"
        ),
    )
    daily_counts = (
        user_ratings.filter(F.col("rated_on").isNotNull())
        .groupBy("user_id", "rated_on")
        .count()
    )
    floods = (
        daily_counts.filter(count >= FLOOD_PER_DAY)
        .groupBy("user_id")
        .agg(F.sum(count).alias("flood_ratings"))
    )
    evidence = accounts.join(floods, "user_id", "left").fillna({"flood_ratings": 0})

    clean_shares = {
        name: 1 - F.col(f"{name}_ratings") / F.col("rating_count")
        for name in ("campaign", "repeat", "flood")
    }
    trust_score = (
        clean_shares["campaign"] ** F.col("campaign_books")
        * clean_shares["repeat"]
        * clean_shares["flood"]
    )
    scored = evidence.withColumn("fraud_score", 1 - trust_score)
    return scored.withColumn("suspect", F.col("fraud_score") >= SUSPECT_SCORE_THRESHOLD)


def means_without_suspects(marked: DataFrame, accounts: DataFrame) -> DataFrame:
    """Compute each book's rating count and mean over all deduplicated ratings and over clean ratings only.

    Clean ratings exclude everything from suspect accounts and all remaining campaign ratings, since anonymous or
    borrowed accounts would still bias the mean. ``clean_avg_rating`` is null if no clean ratings remain.
    """
    suspects = materialize(
        accounts.filter("suspect").select("user_id", "suspect"), "suspects"
    )
    joined = salted_join(
        marked, suspects, ["user_id"], scatter_by=["rating_id"], how="left"
    )
    by_book = joined.withColumn(
        "suspect", F.coalesce("suspect", "in_campaign")
    ).groupBy("item_id")
    clean_rating = F.when(~F.col("suspect"), F.col("rating"))
    return by_book.agg(
        F.count("*").alias("rating_count"),
        rounded_mean(F.sum("rating"), F.count("*")).alias("avg_rating"),
        F.count_if("in_campaign").alias("campaign_ratings"),
        F.count_if("suspect").alias("suspect_ratings"),
        F.count(clean_rating).alias("clean_rating_count"),
        rounded_mean(F.sum(clean_rating), F.count(clean_rating)).alias(
            "clean_avg_rating"
        ),
    )
