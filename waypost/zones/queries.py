"""Predefined city activity and audience queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from waypost.sources.inputs import Inputs
from waypost.sources.lake import Lake, write_mart
from waypost.zones import audience, mart, rankings, reach, sites, traffic


def zone_weekly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count events of each type per zone, month and week."""
    inputs = Inputs(spark, data_dir)
    return mart.zone_weekly_counts(inputs.events, inputs.cities).drop(
        "week_active_user"
    )


def zone_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count distinct users per zone, month and week."""
    inputs = Inputs(spark, data_dir)
    return mart.zone_weekly_counts(inputs.events, inputs.cities).select(
        *mart.PERIOD_KEY, "week_active_user"
    )


def zone_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weekly counts with monthly totals added."""
    return mart.zone_month_totals(zone_weekly_counts(spark, data_dir))


def zone_running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute running totals of the weekly counts for each zone."""
    return mart.zone_running_totals(zone_weekly_counts(spark, data_dir))


def zone_events_imputed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the zone mart, imputing missing event locations from the user's last message location."""
    inputs = Inputs(spark, data_dir)
    return mart.zone_events(inputs.events, inputs.cities, impute=True)


def city_activity_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by total messages, reactions and subscriptions."""
    inputs = Inputs(spark, data_dir)
    return rankings.rank_cities_by_activity(inputs.events, inputs.cities)


def city_registration_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by registration count."""
    inputs = Inputs(spark, data_dir)
    return rankings.rank_cities_by_registrations(inputs.events, inputs.cities)


def activity_hotspots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 100 map cells by active user count."""
    return rankings.find_activity_hotspots(Inputs(spark, data_dir).events)


def local_hour_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each city's activity by local weekday and hour."""
    inputs = Inputs(spark, data_dir)
    return audience.local_hour_activity(inputs.events, inputs.cities)


def zone_rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count daily, 7-day and 28-day active users per city."""
    inputs = Inputs(spark, data_dir)
    return audience.zone_rolling_active_users(inputs.events, inputs.cities)


def zone_audience_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact audience sizes by city, month and event type, with all subtotals."""
    inputs = Inputs(spark, data_dir)
    return audience.zone_audience_totals(inputs.events, inputs.cities)


def registration_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute monthly retention for each city's registration cohorts."""
    inputs = Inputs(spark, data_dir)
    return audience.registration_cohorts(inputs.events, inputs.cities)


def intercity_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count messages by sender city and recipient city as of the send time."""
    inputs = Inputs(spark, data_dir)
    return traffic.intercity_messages(inputs.events, inputs.cities)


def zone_reach_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a sketch per city and month, then estimate monthly, yearly and all-time users from the stored sketches."""
    inputs = Inputs(spark, data_dir)
    sketches = reach.build_monthly_audience_sketches(inputs.events, inputs.cities)
    return reach.estimate_zone_reach(
        write_mart(sketches, Lake.scratch(spark).audience_sketches)
    )


def city_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of users shared by each pair of cities."""
    inputs = Inputs(spark, data_dir)
    return reach.estimate_city_audience_overlap(inputs.events, inputs.cities)


def ad_site_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to 25 map cells for ads, maximizing incremental reach at each step."""
    return sites.select_ad_sites(Inputs(spark, data_dir).events)
