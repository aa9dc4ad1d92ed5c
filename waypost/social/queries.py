"""Predefined channel, contact and proximity queries over a directory of source tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from waypost.social import (
    backtest,
    channels,
    communities,
    contacts,
    crowds,
    friends,
    meetings,
    network,
    positions,
    shortlist,
    similarity,
)
from waypost.sources.inputs import Inputs
from waypost.sources.scratch import materialize


def last_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the position of each user's latest geotagged message."""
    return positions.last_positions(Inputs(spark, data_dir).events)


def nearby_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all pairs of users whose last positions are within 1 km of each other."""
    return positions.nearby_pairs(last_positions(spark, data_dir))


def nearest_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's five nearest neighbours, with no distance limit."""
    return positions.nearest_users(last_positions(spark, data_dir))


def position_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster users by their last positions using DBSCAN."""
    return crowds.position_clusters(last_positions(spark, data_dir))


def encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users with events within 1 km and 30 minutes of each other."""
    return meetings.encounters(Inputs(spark, data_dir).events)


def channel_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each channel's members with their first subscription time and subscription count."""
    return channels.channel_members(Inputs(spark, data_dir).events)


def channel_pair_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each channel's member pairs, and how many of them have never messaged each other."""
    return channels.channel_pair_counts(Inputs(spark, data_dir).events)


def channel_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of channels with members in common."""
    members = materialize(
        channels.memberships(Inputs(spark, data_dir).events), "members"
    )
    return channels.channel_overlap(members)


def city_top_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten channels by member count in each city."""
    inputs = Inputs(spark, data_dir)
    return channels.city_top_channels(inputs.events, inputs.cities)


def channel_peer_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many other users share a channel with each member."""
    return channels.channel_peer_estimate(Inputs(spark, data_dir).events)


def similar_subscribers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of users who share at least three channels and at least half of their combined channels."""
    return similarity.similar_subscribers(Inputs(spark, data_dir).events)


def contact_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the symmetric contact edge list with message counts and timestamps."""
    return contacts.contact_edges(Inputs(spark, data_dir).events)


def pair_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each contact pair's last positions and the distance between them."""
    return contacts.pair_positions(Inputs(spark, data_dir).events)


def uncontacted_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of nearby users who have never messaged each other."""
    events = Inputs(spark, data_dir).events
    return contacts.uncontacted_pairs(
        positions.nearby_pairs(positions.last_positions(events)), events
    )


def channel_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of nearby users who share a channel."""
    return friends.channel_pairs(Inputs(spark, data_dir).events)


def friend_recommendation_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return friend recommendations, counting a channel only if both users subscribed to it more than once."""
    return friends.recommended_pairs(Inputs(spark, data_dir).events, min_events=2)


def friend_shortlist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten friend recommendations for each user."""
    return shortlist.friend_shortlist(Inputs(spark, data_dir).events)


def friend_backtest(
    spark: SparkSession, data_dir: str, cutoff: date = date(2024, 11, 1)
) -> DataFrame:
    """Compare later contact rates of nearby uncontacted pairs with and without a shared channel at ``cutoff``."""
    return backtest.friend_backtest(Inputs(spark, data_dir).events, cutoff)


def contact_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the connected components of the contact graph."""
    return network.contact_components(Inputs(spark, data_dir).events)


def contact_influence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each user's PageRank in the directed message graph."""
    return network.contact_influence(Inputs(spark, data_dir).events)


def contact_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities in the contact graph."""
    return communities.contact_communities(Inputs(spark, data_dir).events)


def infer_city_from_contacts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer a city for users with no known position from their contacts' cities."""
    inputs = Inputs(spark, data_dir)
    return network.infer_city_from_contacts(inputs.events, inputs.cities)
