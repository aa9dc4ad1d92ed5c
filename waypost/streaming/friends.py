"""The live table of friend suggestions."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, desc, explode, lit, struct, when

from waypost.functions.events import (
    EVENT_ORDER,
    MESSAGE,
    SUBSCRIPTION,
    is_direct_message,
    is_type,
)
from waypost.functions.geo import POSITION, has_position
from waypost.functions.keys import PAIR
from waypost.operators.ranking import first_per_group
from waypost.operators.skew import HotKeys
from waypost.operators.spatial import radius_self_join
from waypost.social.channels import MEMBERSHIP_KEY, memberships, subscriptions
from waypost.social.contacts import uncontacted_pairs
from waypost.social.friends import FRIEND_COLUMNS
from waypost.social.positions import NEARBY_KM, last_positions
from waypost.sources.lake import Lake
from waypost.sources.scratch import materialize
from waypost.sources.upsert_table import Partitioning, by_bucket
from waypost.streaming.sinks import AggregatingLiveTable, UpsertLiveTable


class CompactedFriendEvents(AggregatingLiveTable):
    """A compacted event log that yields the same friend suggestions as the full log.

    Retains each user's latest geotagged message, one subscription per channel and one message per recipient.
    """

    name = "friend_evidence"
    key = ["user_id", "channel_id", "recipient_id"]

    def prepare(self, events: DataFrame) -> DataFrame:
        return events.filter(is_type(MESSAGE) | is_type(SUBSCRIPTION)).select(
            *FRIEND_COLUMNS
        )

    def rows(self, batch: DataFrame) -> DataFrame:
        def build_compaction_key(column: str | None) -> Column:
            """Build a key struct with only ``column`` set: a channel, a recipient, or neither for a position."""
            return struct(
                *(
                    (col(name) if name == column else lit(None).cast("long")).alias(
                        name
                    )
                    for name in self.key[1:]
                )
            )

        compaction_keys = array(
            when(is_type(MESSAGE) & has_position(), build_compaction_key(None)),
            when(
                is_type(SUBSCRIPTION) & col("channel_id").isNotNull(),
                build_compaction_key("channel_id"),
            ),
            when(is_direct_message(), build_compaction_key("recipient_id")),
        )
        passthrough_cols = [name for name in FRIEND_COLUMNS if name not in self.key[1:]]
        return (
            batch.select(*passthrough_cols, explode(compaction_keys).alias("fact"))
            .filter(col("fact").isNotNull())
            .select(*passthrough_cols, "fact.*")
        )

    def fold(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self.key, [desc(name) for name in EVENT_ORDER])


class MemberPositions(UpsertLiveTable):
    """Channel memberships joined to each user's last known position. Only users in the batch are recomputed."""

    name = "friend_seats"
    key = MEMBERSHIP_KEY

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        self.evidence = CompactedFriendEvents(spark, lake)

    def prepare(self, events: DataFrame) -> DataFrame:
        return self.evidence.prepare(events)

    def create(self, batch: DataFrame, batch_id: int) -> None:
        self.evidence.process(batch, batch_id)
        self.table.create(_build_member_positions(self.evidence.read()), batch_id)

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.evidence.process(batch, batch_id)
        batch_users = batch.select("user_id")
        events = materialize(self.evidence.table.read(batch_users), "evidence")
        self.table.revise(
            batch_id,
            _build_member_positions(events),
            replaced=self.table.read(batch_users),
        )


class FriendSuggestions(UpsertLiveTable):
    """Suggested friend pairs. Only pairs involving a user in the batch are recomputed."""

    name = "friend_suggestions"
    key = PAIR

    def __init__(self, spark: SparkSession, lake: Lake):
        super().__init__(spark, lake)
        self.seats = MemberPositions(spark, lake)

    def partitioning(self) -> Partitioning:
        return by_bucket(self.spark, "user_left")

    def prepare(self, events: DataFrame) -> DataFrame:
        return self.seats.prepare(events)

    def create(self, batch: DataFrame, batch_id: int) -> None:
        self.seats.process(batch, batch_id)
        self.table.create(
            uncontacted_pairs(
                _nearby_member_pairs(self.seats.read()), self.seats.evidence.read()
            ),
            batch_id,
        )

    def update(self, batch: DataFrame, batch_id: int) -> None:
        self.seats.process(batch, batch_id)
        batch_users = materialize(batch.select("user_id").distinct(), "touched-users")
        batch_members = materialize(self.seats.table.read(batch_users), "seats")
        peers = self.seats.table.read(batch_members.select("channel_id")).join(
            batch_users, "user_id", "left_anti"
        )
        members = batch_members.withColumn("acted", lit(True)).unionByName(
            peers.withColumn("acted", lit(False))
        )
        pairs = materialize(_nearby_member_pairs(members, wanted="acted"), "pairs")

        events = self.seats.evidence.table.read(
            pairs.select(explode(array(*PAIR)).alias("user_id"))
        )
        left_matches, right_matches = (
            self.table.read(batch_users.toDF(side)) for side in PAIR
        )
        self.table.revise(
            batch_id,
            uncontacted_pairs(pairs, events),
            replaced=left_matches.unionByName(right_matches),
        )


def _build_member_positions(events: DataFrame) -> DataFrame:
    positions = last_positions(events).select("user_id", *POSITION, "time_utc")
    return HotKeys.find(subscriptions(events), "user_id").join(
        memberships(events), positions, "user_id"
    )


def _nearby_member_pairs(
    member_positions: DataFrame, wanted: str | None = None
) -> DataFrame:
    pairs = radius_self_join(member_positions, NEARBY_KM, ["channel_id"], wanted)
    return pairs.select(
        *PAIR, "distance_km", "left_time_utc", "right_time_utc"
    ).dropDuplicates(PAIR)
