"""Test graph algorithms against brute-force references and graphs with known structure."""

import itertools
import random

import numpy as np
import pytest

from tests.rows import make_cities_df, event, make_events_df, values
from tests.workload import scratch_plans
from waypost.social.communities import contact_communities
from waypost.social.network import (
    contact_components,
    contact_influence,
    infer_city_from_contacts,
)


def messages(pairs) -> list[dict]:
    return [event(sender, recipient_id=recipient) for sender, recipient in pairs]


def test_connected_components_of_chain_star_and_isolated_users(spark):
    chain = [(user, user + 1) for user in range(1000, 1300)]
    star = [(50, leaf) for leaf in range(-5, 40)]
    isolated_events = [
        event(7000, recipient_id=7000),
        event(7001, event_type="reaction", recipient_id=50),
    ]
    expected = [(user, -5, 46) for user in (*range(-5, 40), 50)] + [
        (user, 1000, 301) for user in range(1000, 1301)
    ]
    result_df = contact_components(
        make_events_df(spark, messages(chain + star + star) + isolated_events)
    )
    assert values(result_df) == [*expected, (7000, 7000, 1), (7001, 7001, 1)]


@pytest.mark.usefixtures("tight_limits")
def test_influence_matches_dense_power_iteration(spark):
    rng, num_users = random.Random(3), 90
    edges = {(0, user) for user in range(1, num_users)} | {
        tuple(rng.sample(range(60), 2)) for _ in range(150)
    }
    adjacency = np.zeros((num_users, num_users))
    adjacency[tuple(zip(*edges))] = 1
    out_degree = adjacency.sum(axis=1, keepdims=True)
    transition_matrix = np.where(
        out_degree > 0, adjacency / np.maximum(out_degree, 1), 1 / num_users
    )
    scores = np.full(num_users, 1 / num_users)
    for _ in range(20):
        scores = 0.15 / num_users + 0.85 * scores @ transition_matrix

    actual = np.array(
        values(
            contact_influence(
                make_events_df(spark, messages([*edges, *edges, (5, 5), (500, None)]))
            )
        )
    )
    np.testing.assert_allclose(
        actual,
        np.column_stack([range(num_users), scores, adjacency.sum(axis=0), out_degree]),
        rtol=1e-10,
    )


def test_inferred_cities_propagate_one_hop_at_a_time(spark):
    seed_events = [
        event(1, 0, "C"),
        event(1, 1, "B"),
        event(2, at="B"),
        event(3, at="A", event_type="reaction"),
        event(9),
    ]
    contacts = [
        (4, 1),
        (2, 4),
        (4, 3),
        (3, 4),
        (4, 3),
        (5, 2),
        (5, 3),
        (5, 4),
        (6, 4),
        (6, 7),
        (10, 11),
    ]
    result_df = infer_city_from_contacts(
        make_events_df(spark, seed_events + messages(contacts)), make_cities_df(spark)
    )
    assert values(result_df) == [
        (1, "B", 0),
        (2, "B", 0),
        (3, "A", 0),
        (4, "B", 1),
        (5, "A", 1),
        (6, "B", 2),
        (7, "B", 3),
        (9, None, None),
        (10, None, None),
        (11, None, None),
    ]


@pytest.mark.usefixtures("tight_limits")
def test_recovers_planted_communities_despite_hub_user(spark):
    rng = random.Random(5)
    communities = [range(start, start + 10) for start in range(0, 120, 10)]
    intra_edges = [
        pair
        for members in communities
        for pair in itertools.combinations(members, 2)
        if rng.random() < 0.7
    ]
    noise_edges = [tuple(rng.sample(range(120), 2)) for _ in range(40)]
    hub_edges = [(999, user) for user in range(120)]
    actual = values(
        contact_communities(
            make_events_df(spark, messages(intra_edges + noise_edges + hub_edges))
        ),
        "user_id",
        "community_id",
    )
    assert actual[:-1] == [
        (user, members[0]) for members in communities for user in members
    ]


def test_communities_converge_to_local_modularity_optimum(spark):
    rng, num_users = random.Random(8), 300
    pairs = [
        (user, (user + rng.randint(1, 12)) % num_users)
        for user in range(num_users)
        for _ in range(3)
    ]
    events_df = make_events_df(spark, messages(pairs))
    community_ids = np.array(
        values(contact_communities(events_df), "user_id", "community_id")
    )[:, 1]

    adjacency = np.zeros((num_users, num_users))
    adjacency[tuple(zip(*pairs))] = 1
    adjacency = np.maximum(adjacency, adjacency.T)
    neighbourhood_sizes = adjacency.sum(axis=1) + 1
    weights = adjacency * np.ceil(
        1000
        * (adjacency @ adjacency + 2)
        / np.sqrt(np.outer(neighbourhood_sizes, neighbourhood_sizes))
    )
    modularity_matrix = weights * weights.sum() - np.outer(
        weights.sum(axis=1), weights.sum(axis=1)
    )
    np.fill_diagonal(modularity_matrix, 0)
    gains = modularity_matrix @ (community_ids[:, None] == np.arange(num_users))
    assert (gains[range(num_users), community_ids] == gains.max(axis=1)).all()

    with pytest.raises(RuntimeError, match="not settled"):
        contact_communities(events_df, max_passes=1)


def test_community_detection_does_not_broadcast_intermediate_results(spark):
    triangles = [(1, 2), (2, 3), (3, 1), (3, 4), (4, 5), (5, 6), (6, 4)]
    with scratch_plans() as plans:
        result_df = contact_communities(make_events_df(spark, messages(triangles)))
    assert values(result_df) == [
        (user, 1 if user < 4 else 4, 3) for user in range(1, 7)
    ]
    assert not any(
        "Broadcast" in plan
        for label in ("circles", "edges", "roots", "parts")
        for plan in plans[label]
    )


def test_influence_iterations_do_not_broadcast_scores(spark):
    with scratch_plans() as plans:
        contact_influence(
            make_events_df(spark, messages([(1, 2), (2, 3), (3, 1), (3, 4)])),
            iterations=3,
        )
    assert len(plans["scores"]) == 3 and not any(
        "Broadcast" in plan for plan in plans["scores"]
    )
