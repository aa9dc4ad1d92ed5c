"""Channel recommendations based on user subscriptions."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    sequence,
    struct,
)

from waypost.functions.events import happened_before
from waypost.operators.ranking import page_of, explode_pages_up_to, top_per_group
from waypost.operators.skew import HotKeys, join_in_blocks, join_lookup
from waypost.operators.timeline import SLICE_COLUMN, Timeline, running_count
from waypost.social.channels import memberships
from waypost.sources.scratch import materialize, materialize_with_count

# Added to the channel size so that a few members of a tiny channel do not produce a high similarity score.
SHRINKAGE = 5

# A user with this many subscriptions contributes half the full weight to each channel pair. Weights are integers so
# that their sums do not depend on summation order.
HALF_WEIGHT_CHANNELS = 20
FULL_WEIGHT = 1_000_000


def channel_recommendation(
    events: DataFrame, cutoff: date, top_k: int = 10
) -> DataFrame:
    """Recommend the ``top_k`` best unjoined channels to each user who has a membership at ``cutoff``.

    Uses item-based collaborative filtering. The similarity from a user's channel to a candidate is the total weight of
    their shared members divided by the source channel's size, and a candidate's score is its maximum similarity. Ties
    and unscored channels are ordered by size and then id, so every list is filled.

    A user with n channels only needs the top ``top_k + n`` candidates of each source channel. The rest are pruned,
    which does not change the result.
    """
    members = _enrich_memberships(events.filter(happened_before(cutoff)), top_k)
    similarities = _with_rank_and_page(
        _related_channel_scores(members),
        "channel_id",
        "weakness",
        "smallness",
        "related",
    )
    similarities = similarities.filter(
        col("place") <= members.agg(F.max("depth")).scalar()
    )
    member_pages = members.select(
        "user_id", "channel_id", "depth", explode_pages_up_to("depth").alias("page")
    )
    candidates = (
        HotKeys.find(members, "channel_id")
        .join(member_pages, similarities, ["channel_id", "page"])
        .filter(col("place") <= col("depth"))
        .selectExpr("user_id", "related AS channel_id", "smallness", "weakness")
    )
    scores = (
        candidates.unionByName(
            _popular_channel_candidates(members).withColumn("weakness", lit(0.0))
        )
        .groupBy("user_id", "channel_id")
        .agg(F.min("weakness").alias("weakness"), F.min("smallness").alias("smallness"))
        .join(members, ["user_id", "channel_id"], "left_anti")
    )
    top_channels = top_per_group(
        scores,
        ["user_id"],
        ["weakness", "smallness", "channel_id"],
        top_k,
        "suggestion_rank",
    )
    return top_channels.select("user_id", "suggestion_rank", "channel_id")


def _enrich_memberships(events: DataFrame, top_k: int) -> DataFrame:
    """Return memberships with each user's ``weight`` and ``depth``, the number of candidates to read per list.

    Also adds the channel's negated size (``smallness``) and its member with the most subscriptions (``busiest``).
    """
    members, member_count = materialize_with_count(memberships(events), "members")
    weight = ceil(
        FULL_WEIGHT * HALF_WEIGHT_CHANNELS / (HALF_WEIGHT_CHANNELS + count("*"))
    )
    user_stats = members.groupBy("user_id").agg(
        (count("*") + top_k).alias("depth"), weight.alias("weight")
    )
    members = materialize(
        HotKeys.find(members, "user_id", member_count).join(
            members, user_stats, "user_id"
        ),
        "members",
    )
    channel_stats = members.groupBy("channel_id").agg(
        (-count("*")).alias("smallness"),
        F.max(struct("depth", "user_id"))["user_id"].alias("busiest"),
    )
    hot_keys = HotKeys.find(members, "channel_id", member_count)
    return materialize(hot_keys.join(members, channel_stats, "channel_id"), "members")


def _related_channel_scores(members: DataFrame) -> DataFrame:
    """Compute each channel's negated similarity (``weakness``) to every ``related`` channel its members may need.

    Pairing a channel with every channel of its busiest member would be quadratic in that user's subscriptions.
    Channels related only through that member have equal scores, so only the largest are kept for the other members.
    """
    related = members.selectExpr(
        "user_id", "channel_id AS related", "smallness", "weight"
    )
    other_members = (
        members.filter("user_id != busiest")
        .withColumn("size", -col("smallness"))
        .drop("smallness", "weight")
    )
    source_key = ["channel_id", "busiest", "size"]
    other_pairs = join_in_blocks(
        other_members, related, ["user_id"], spread_by=["related"]
    )

    required_pages = (
        other_members.groupBy(*source_key)
        .agg(F.max("depth").alias("depth"))
        .withColumn("page", explode_pages_up_to("depth"))
    )
    busiest_memberships = related.withColumnRenamed("user_id", "busiest")
    busiest_pairs = required_pages.join(
        _with_rank_and_page(busiest_memberships, "busiest", "smallness", "related"),
        ["busiest", "page"],
    )

    pair_key = [*source_key, "related", "smallness"]
    pairs = (
        other_pairs.select(*pair_key, "weight")
        .union(
            busiest_pairs.filter(col("place") <= col("depth")).select(*pair_key, lit(0))
        )
        .groupBy(*pair_key)
        .agg(F.sum("weight").alias("shared"))
        .join(busiest_memberships.drop("smallness"), ["busiest", "related"], "left")
    )
    similarity = (col("shared") + coalesce("weight", lit(0))) / (
        col("size") + SHRINKAGE
    )
    return materialize(
        pairs.select(
            "channel_id", "related", "smallness", (-similarity).alias("weakness")
        ),
        "votes",
    )


def _popular_channel_candidates(members: DataFrame) -> DataFrame:
    """Return enough of the largest channels to fill each user's list after excluding those already joined."""
    sizes = materialize(
        members.selectExpr("channel_id", "smallness", "0 AS ranking").distinct(),
        "channel-sizes",
    )
    ranked_channels = _with_rank_and_page(sizes, "ranking", "smallness", "channel_id")
    user_depths = members.select("user_id", "depth").distinct()
    required_ranks = user_depths.select(
        "user_id", explode(sequence(lit(1), "depth")).alias("place")
    )
    top_channels = ranked_channels.filter(
        col("place") <= members.agg(F.max("depth")).scalar()
    )
    return join_lookup(required_ranks, top_channels, "place").select(
        "user_id", "channel_id", "smallness"
    )


def _with_rank_and_page(df: DataFrame, partition_key: str, *order_by: str) -> DataFrame:
    """Add each row's rank within its partition (``place``) and that rank's ``page``. Handles partitions of any size."""
    ranked = Timeline(df, partition_key, order_by).scan(
        df, place=running_count(lit(True))
    )
    return ranked.drop(SLICE_COLUMN).withColumn("page", page_of("place"))
