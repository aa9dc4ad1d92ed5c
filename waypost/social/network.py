"""Contact graph analytics: connected components, PageRank and city inference."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, lit, when

from waypost.functions.events import is_direct_message
from waypost.functions.keys import PAIR, canonical_pair
from waypost.mobility.profile import current_city
from waypost.operators.graph import symmetrize_edges, connected_components, page_rank
from waypost.operators.ranking import first_per_group
from waypost.operators.skew import HotKeys
from waypost.sources.scratch import materialize, materialize_with_count


def _contacts_with_self_loops(events: DataFrame) -> DataFrame:
    """Return contact pairs, plus self-loops for events other than direct messages so that every user appears."""
    target_id = when(is_direct_message(), col("recipient_id")).otherwise(col("user_id"))
    return events.select(*canonical_pair("user_id", target_id)).distinct()


def contact_components(events: DataFrame) -> DataFrame:
    """Return the id (lowest user id) and size of each user's connected component in the contact graph."""
    return connected_components(_contacts_with_self_loops(events)).selectExpr(
        "node AS user_id", "component AS component_id", "size AS component_size"
    )


def contact_influence(
    events: DataFrame, damping: float = 0.85, iterations: int = 20
) -> DataFrame:
    """Compute PageRank over sender-to-recipient edges. Repeated messages along an edge add no weight."""
    edges = (
        events.filter(is_direct_message()).select("user_id", "recipient_id").distinct()
    )
    return page_rank(edges, damping, iterations).withColumnRenamed("node", "user_id")


def infer_city_from_contacts(events: DataFrame, cities: DataFrame) -> DataFrame:
    """Infer a city for every user reachable from a user with a known position.

    Users with a position keep their latest city (``round_no`` 0). Cities then propagate breadth-first, one hop per
    round: an unassigned user takes the most common city among their contacts, breaking ties by lowest name.
    """
    pairs, pair_count = materialize_with_count(
        _contacts_with_self_loops(events), "contacts"
    )
    edges = symmetrize_edges(pairs, *PAIR).toDF("user_id", "contact_id")
    hot_users = HotKeys.find(edges, "user_id", 2 * pair_count)

    frontiers = [
        materialize(
            current_city(events, cities).selectExpr("user_id", "act_city AS city"),
            "wave",
        )
    ]
    pending_edges = materialize(
        hot_users.join(edges, frontiers[0], "user_id", "left_anti"), "open-links"
    )
    while True:
        # A neighbour of the latest frontier is in that frontier, in the previous one, or still unassigned.
        recently_assigned = reduce(DataFrame.union, frontiers[-2:])
        votes = hot_users.join(
            pending_edges, frontiers[-1].toDF("contact_id", "city"), "contact_id"
        ).groupBy("user_id", "city")
        top_cities = first_per_group(
            votes.count(), ["user_id"], [desc("count"), "city"]
        ).drop("count")
        frontier, frontier_size = materialize_with_count(
            top_cities.join(recently_assigned, "user_id", "left_anti"), "wave"
        )
        if not frontier_size:
            break
        frontiers.append(frontier)
    assignments = reduce(
        DataFrame.union,
        (df.withColumn("round_no", lit(step)) for step, df in enumerate(frontiers)),
    )
    return edges.select("user_id").distinct().join(assignments, "user_id", "left")
