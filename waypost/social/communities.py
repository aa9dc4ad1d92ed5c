"""Community detection on the contact graph, using modularity-optimizing label propagation."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    least,
    lit,
    max_by,
    pmod,
    struct,
    when,
    xxhash64,
)

from waypost.functions.keys import PAIR
from waypost.operators.graph import (
    symmetrize_edges,
    connected_components,
    kept_by_sender,
)
from waypost.operators.overlap import find_hot_users, join_both_sides, with_shared_count
from waypost.operators.skew import HotKeys, with_shuffle_hint
from waypost.social.contacts import contact_pairs
from waypost.sources.scratch import materialize, materialize_with_count

# Fraction of users that may change community per pass. If all could, two neighbours would swap labels indefinitely.
MOVE_FRACTION = 0.75


def contact_communities(events: DataFrame, max_passes: int = 1000) -> DataFrame:
    """Return ``community_id`` (the lowest member id) and ``community_size`` for every user with a contact.

    Edges are weighted by mutual contacts relative to both users' degrees, so an account that messages everybody does
    not merge communities. The result is deterministic, every community is connected, and no user could increase
    modularity by moving to a contact's community. Raises ``RuntimeError`` instead of returning a partial result if
    label propagation does not converge within ``max_passes`` passes.
    """
    contacts, contact_count = materialize_with_count(contact_pairs(events), "contacts")
    hot_users = find_hot_users(contacts)
    edges = symmetrize_edges(
        materialize(_with_similarity_weights(contacts, hot_users), "ties"), *PAIR
    ).toDF("user_id", "contact_id", "weight")

    # Initialize each label to the lower of the user's id and the id of their highest-weight contact.
    closest = max_by("contact_id", struct("weight", "contact_id"))
    seeds = edges.groupBy("user_id").agg(
        least("user_id", closest).alias("circle"), F.sum("weight").alias("strength")
    )
    labels, user_count = materialize_with_count(seeds, "circles")
    total_strength = labels.agg(F.sum("strength")).first()[0] or 0

    # A zero-weight self-loop keeps each user's current community among their candidates.
    self_loops = labels.selectExpr(
        "user_id", "user_id AS contact_id", "0 AS weight", "strength"
    )
    edges = hot_users.join(
        edges, with_shuffle_hint(labels.drop("circle")), "user_id"
    ).unionByName(self_loops)
    with kept_by_sender(
        edges, "contact_id", hot_users, 2 * contact_count
    ) as partitioned_edges:
        graph = _Graph(partitioned_edges, hot_users, user_count, total_strength)
        # A community can become disconnected when a bridging user leaves. Each component then gets its own label.
        while True:
            labels = graph.settled(labels, max_passes)
            components = materialize(
                _split_disconnected_communities(contacts, labels, hot_users), "parts"
            )
            if (
                components.filter("node = component").count()
                == labels.select("circle").distinct().count()
            ):
                return components.selectExpr(
                    "node AS user_id",
                    "component AS community_id",
                    "size AS community_size",
                )
            relabelled = components.selectExpr("node AS user_id", "component AS circle")
            labels = materialize(
                relabelled.join(with_shuffle_hint(labels.drop("circle")), "user_id"),
                "circles",
            )


def _split_disconnected_communities(
    contacts: DataFrame, labels: DataFrame, hot_users: HotKeys
) -> DataFrame:
    labelled_edges = join_both_sides(
        contacts, with_shuffle_hint(labels.select("user_id", "circle")), hot_users
    )
    internal_edges = labelled_edges.filter("left_circle = right_circle").select(*PAIR)
    return connected_components(
        internal_edges.union(labels.select("user_id", "user_id"))
    )


def _with_similarity_weights(contacts: DataFrame, hot_users: HotKeys) -> DataFrame:
    """Weight each edge by the cosine similarity of its users' neighbourhoods, scaled by 1000 and rounded up."""
    edges = with_shuffle_hint(
        symmetrize_edges(contacts, *PAIR).toDF("user_id", "contact_id")
    )
    pair_counts = join_both_sides(
        with_shared_count(contacts, edges, "contact_id", "mutual"),
        edges.groupBy("user_id").count(),
        hot_users,
    )
    return pair_counts.selectExpr(
        *PAIR,
        "ceil(1000 * (mutual + 2) / sqrt((left_count + 1) * (right_count + 1))) AS weight",
    )


@dataclass(frozen=True)
class _Graph:
    """The symmetric weighted contact graph, with its hot keys and the totals needed to compute modularity.

    ``ties`` is the edge list, partitioned by ``contact_id`` and ``_salt``. Each edge carries the ``strength``
    (weighted degree) of its ``user_id``.
    """

    ties: DataFrame
    hot: HotKeys
    user_count: int
    total_strength: int

    def settled(self, labels: DataFrame, max_passes: int) -> DataFrame:
        """Run label propagation until no single move increases modularity.

        Simultaneous moves can conflict, so a pass that does not increase modularity is discarded and retried with
        fewer users. The user with the largest improvement always moves, and that move alone always increases
        modularity, which guarantees convergence.
        """
        (moves, stats), move_fraction = self._choices(labels), MOVE_FRACTION
        for step in range(max_passes):
            if stats.keenest is None:
                break
            is_sampled = (
                pmod(xxhash64("user_id", lit(step)), 2**30) < 2**30 * move_fraction
            )
            label = when(
                is_sampled | (col("user_id") == stats.keenest), col("best")
            ).otherwise(col("circle"))
            next_moves, next_stats = self._choices(
                moves.select("user_id", label.alias("circle"), "strength")
            )
            if next_stats.modularity > stats.modularity:
                moves = next_moves
                stats = next_stats
                move_fraction = min(2 * move_fraction, MOVE_FRACTION)
            else:
                move_fraction /= 2
        if stats.keenest is not None:
            raise RuntimeError(
                f"The circles have not settled after {max_passes} passes"
            )
        return moves.select("user_id", "circle", "strength")

    def _choices(self, labels: DataFrame) -> tuple[DataFrame, Row]:
        """Return each user's ``best`` community by modularity gain, and a row of summary statistics.

        The row holds the current ``modularity``, scaled and shifted to an exact integer, and ``keenest``, the id of
        the user whose move would increase it most (null if no move would).
        """
        community_strengths = labels.groupBy("circle").agg(
            F.sum("strength").alias("option_strength")
        )
        candidates = (
            HotKeys.find(labels, "circle", self.user_count)
            .join(labels, with_shuffle_hint(community_strengths), "circle")
            .selectExpr("user_id AS contact_id", "circle AS option", "option_strength")
        )
        candidate_edges = self.ties.join(
            with_shuffle_hint(self.hot.replicated(candidates, "contact_id")),
            ["contact_id", "_salt"],
        )
        # Co-locate each user's candidates in one partition so that only the best one is shuffled again.
        candidate_weights = (
            self.hot.salted_by(candidate_edges, "user_id", "option")
            .withColumn("stays", col("user_id") == col("contact_id"))
            .repartition("user_id", "_salt")
            .groupBy("user_id", "_salt", "strength", "option", "option_strength")
            .agg(
                F.sum("weight").cast("decimal(18)").alias("pull"),
                bool_or("stays").alias("stays"),
            )
        )
        is_current = col("stays")
        other_strength = (
            col("option_strength") - when(is_current, col("strength")).otherwise(0)
        ).cast("decimal(18)")
        gain = col("pull") * self.total_strength - other_strength * col("strength")
        moves = candidate_weights.groupBy("user_id", "strength").agg(
            F.max(when(is_current, col("option"))).alias("circle"),
            max_by("option", struct(gain, is_current, "option")).alias("best"),
            F.max(gain).alias("best_gain"),
            F.max(when(is_current, gain)).alias("own_gain"),
        )
        improvement = col("best_gain") - col("own_gain")
        best_move_user = F.max(when(improvement > 0, struct(improvement, "user_id")))[
            "user_id"
        ]
        moves = materialize(moves, "circles")
        return (
            moves,
            moves.agg(
                F.sum("own_gain").alias("modularity"), best_move_user.alias("keenest")
            ).first(),
        )
