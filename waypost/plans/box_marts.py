"""User and zone marts under the strict box rule: an event belongs to a city only inside the box around its centre."""

from dataclasses import replace
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit

from waypost.locating.boxes import BOX_DEG
from waypost.operators.skew import with_shuffle_hint
from waypost.plans.marts import USER_PROFILE, ZONE_EVENTS
from waypost.sources.lake import Lake
from waypost.sources.readers import read_cities

BOX_USER_PROFILE, BOX_ZONE_EVENTS = BOX_MARTS = tuple(
    replace(
        mart, name=f"box_{mart.name}", compute=partial(mart.compute, box_deg=BOX_DEG)
    )
    for mart in (USER_PROFILE, ZONE_EVENTS)
)


def box_rule_marts(spark: SparkSession, lake: Lake) -> DataFrame:
    """Build both marts under the box and standard rules, and compare them for each listed city and the null city.

    For each rule, the result counts the city's events, the users last seen there and its residents. ``same_home``
    counts the users for whom it is the home city under both rules.
    """
    box_users, box_zones, users, zones = (
        mart.build(spark, lake.events, lake.cities, path)
        for mart, path in (
            (BOX_USER_PROFILE, lake.box_user_profile),
            (BOX_ZONE_EVENTS, lake.box_zone_events),
            (USER_PROFILE, lake.user_profile),
            (ZONE_EVENTS, lake.zone_events),
        )
    )
    join_conditions = [
        box_users[name].eqNullSafe(users[name]) for name in ("user_id", "home_city")
    ]
    same_home = box_users.join(with_shuffle_hint(users), join_conditions, "left_semi")
    metrics = {
        "box_events": box_zones.select("zone_id", "week_event"),
        "box_users": box_users.select("act_city", lit(1)),
        "box_residents": box_users.select("home_city", lit(1)),
        "standard_events": zones.select("zone_id", "week_event"),
        "standard_users": users.select("act_city", lit(1)),
        "standard_residents": users.select("home_city", lit(1)),
        "same_home": same_home.select("home_city", lit(1)),
    }
    all_cities = (
        read_cities(spark, lake.cities)
        .select("city")
        .union(spark.range(1).select(lit(None)))
    )
    unioned = reduce(
        partial(DataFrame.unionByName, allowMissingColumns=True),
        (metric_df.toDF("city", name) for name, metric_df in metrics.items()),
        all_cities,
    )
    return unioned.groupBy("city").agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in metrics)
    )
