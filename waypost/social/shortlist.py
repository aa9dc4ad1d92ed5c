"""Top-k friend recommendations per user, without enumerating all pairs in dense areas.

Pairs that share a small channel or a non-hub contact are few enough to enumerate. Any other candidate's score depends
only on their large-channel and hub-account bitmasks. Users in one small spatial patch with identical bitmasks therefore
tie and are ranked by id, so only the lowest ids are needed from a patch that lies entirely within a user's radius.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, least, lit, when

from waypost.functions.geo import POSITION, distance_between
from waypost.functions.keys import PAIR
from waypost.operators.graph import symmetrize_edges
from waypost.operators.overlap import count_shared_bits
from waypost.operators.patches import Patches, may_be_within_radius, all_within_radius
from waypost.operators.ranking import page_of, explode_pages_up_to, top_per_group
from waypost.operators.skew import join_in_blocks
from waypost.operators.spatial import rename_for_side, radius_join
from waypost.operators.timeline import Timeline, running_count
from waypost.social.friends import Ties
from waypost.social.positions import NEARBY_KM
from waypost.sources.scratch import materialize

# Number of largest channels to encode in a bitmask.
LARGE_CHANNELS = 16


def friend_shortlist(
    events: DataFrame, k: int = 10, radius_km: float = NEARBY_KM
) -> DataFrame:
    """Return each user's top ``k`` candidates by most mutual contacts, then most shared channels, then lowest id."""
    features = Ties.of(events, LARGE_CHANNELS)
    metric_columns = ("mutual_contacts", "shared_channels", "distance_km")
    candidates = (
        symmetrize_edges(features.listed_pairs(radius_km), *PAIR)
        .unionByName(large_channel_candidates(features.users, k, radius_km))
        .groupBy(*PAIR)
        .agg(*(F.max(name).alias(name) for name in metric_columns))
        .join(symmetrize_edges(features.contacts, *PAIR), PAIR, "left_anti")
        .withColumnsRenamed({"user_left": "user_id", "user_right": "candidate_id"})
    )
    order = [desc("mutual_contacts"), desc("shared_channels"), "candidate_id"]
    top_candidates = top_per_group(candidates, ["user_id"], order, k, "suggestion_rank")
    return top_candidates.select(
        "user_id", "candidate_id", "suggestion_rank", *metric_columns
    )


def large_channel_candidates(users: DataFrame, k: int, radius_km: float) -> DataFrame:
    """Pair each user (``user_left``) with enough nearby members of their large channels to include the top ``k``."""
    users = users.filter(col("channels") != 0)
    patches = Patches.of(
        users.drop("contacts"), radius_km, alike_in=["channels", "hubs"]
    )
    ranked = Timeline(patches.members, "patch", ["user_id"]).scan(
        patches.members, place=running_count(lit(True))
    )
    paged_members = materialize(
        ranked.select(
            "patch", "place", page_of("place").alias("page"), "user_id", *POSITION
        ),
        "queue",
    )

    # Over-fetch, because a patch's lowest ids may include the user and all of their existing contacts.
    fetch_limit = least("right_users", col("left_contacts") + 1 + k)
    extent = col("right_extent_km")
    circles = rename_for_side(patches.circles, "right", keep=["patch"])
    shares_channel = count_shared_bits("channels") > 0
    patch_matches = (
        radius_join(
            rename_for_side(users, "left"),
            circles,
            radius_km + patches.reach_km,
            condition=shares_channel,
        )
        .filter(may_be_within_radius(extent, radius_km))
        .select(
            "user_left",
            "left_latitude",
            "left_longitude",
            "patch",
            count_shared_bits("hubs").alias("mutual_contacts"),
            count_shared_bits("channels").alias("shared_channels"),
            when(all_within_radius(extent, radius_km), fetch_limit)
            .otherwise(col("right_users"))
            .alias("depth"),
        )
        .withColumn("page", explode_pages_up_to("depth"))
    )
    return (
        join_in_blocks(
            patch_matches,
            rename_for_side(paged_members, "right", keep=["patch", "page"]),
            ["patch", "page"],
            ["user_right"],
        )
        .filter(
            (col("right_place") <= col("depth"))
            & (col("user_left") != col("user_right"))
        )
        .select(
            *PAIR,
            "mutual_contacts",
            "shared_channels",
            distance_between("left_", "right_").alias("distance_km")
        )
        .filter(col("distance_km") <= radius_km)
    )
