"""User mobility queries over a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from waypost.functions.geo import POSITION
from waypost.mobility import homes, profile, routines, stays, travel
from waypost.mobility.trajectories import Trajectories
from waypost.operators.ranking import first_per_group
from waypost.sources.inputs import Inputs


def _load_trajectories(
    spark: SparkSession, data_dir: str, *detail_cols: str
) -> Trajectories:
    inputs = Inputs(spark, data_dir)
    return Trajectories.of(inputs.events, inputs.cities, detail_cols)


def previous_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each located event with the city and time of the user's previous one."""
    return stays.previous_event(_load_trajectories(spark, data_dir))


def city_change_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each located event with the previous one, plus the gap in days where the city changed."""
    return stays.city_change_gaps(_load_trajectories(spark, data_dir))


def city_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every move between cities with the distance covered."""
    return stays.city_changes(_load_trajectories(spark, data_dir, *POSITION))


def first_moves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's first move."""
    return first_per_group(
        city_changes(spark, data_dir), ["user_id"], ["change_no"]
    ).drop("change_no")


def city_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Segment each user's event history into single-city stays."""
    return stays.city_stays(_load_trajectories(spark, data_dir))


def long_stays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return stays of at least 27 days."""
    return stays.long_stays(_load_trajectories(spark, data_dir))


def stay_length_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the approximate median, 90th and 99th percentile duration of completed stays per city."""
    return stays.stay_length_quantiles(_load_trajectories(spark, data_dir))


def city_daily_presence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the users present per city and day, including those with no events that day."""
    return stays.city_daily_presence(_load_trajectories(spark, data_dir))


def home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city of each user's latest stay of at least 27 days."""
    return homes.home_city(_load_trajectories(spark, data_dir))


def first_move_home_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the origin of each user's first move, if the move follows an inactivity gap of at least 27 days."""
    return homes.first_move_home_city(_load_trajectories(spark, data_dir))


def home_with_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city with every city they have visited."""
    return homes.home_with_visits(_load_trajectories(spark, data_dir))


def home_city_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home city history with validity periods."""
    return homes.home_city_history(_load_trajectories(spark, data_dir))


def resident_visitor_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each city's monthly active users, split into residents, visitors and users with no known home."""
    return homes.resident_visitor_mix(_load_trajectories(spark, data_dir))


def current_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the city and local time of each user's latest located event."""
    inputs = Inputs(spark, data_dir)
    return profile.current_city(inputs.events, inputs.cities)


def visited_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per user and visited city."""
    inputs = Inputs(spark, data_dir)
    return profile.visited_cities(inputs.events, inputs.cities)


def travel_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the distinct cities each user has visited."""
    return profile.travel_count(visited_cities(spark, data_dir))


def travel_array(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the cities each user has visited, sorted by name."""
    return profile.travel_array(visited_cities(spark, data_dir))


def travel_array_running(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the user's cumulative set of visited cities as of each located event."""
    inputs = Inputs(spark, data_dir)
    return profile.travel_array_running(inputs.events, inputs.cities)


def travel_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's travel frequency and total distance."""
    return travel.travel_frequency(_load_trajectories(spark, data_dir, *POSITION))


def top_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by the number of arrivals from other cities."""
    return travel.top_destinations(_load_trajectories(spark, data_dir))


def city_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the monthly origin-destination table of moves."""
    return travel.city_flows(_load_trajectories(spark, data_dir))


def frequent_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return three-city routes travelled by at least two users."""
    return travel.frequent_routes(_load_trajectories(spark, data_dir))


def trips_from_home(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each trip away from home with its route and return time."""
    return travel.trips_from_home(_load_trajectories(spark, data_dir))


def home_work_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's home (night-time) and work (working-hours) map cells and the commute distance."""
    inputs = Inputs(spark, data_dir)
    return routines.home_work_places(inputs.events, inputs.cities)
