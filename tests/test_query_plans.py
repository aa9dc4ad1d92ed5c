"""Test the physical plan properties that job performance depends on."""

import re
from unittest import mock

import pytest

from waypost.mobility.trajectories import Trajectories
from waypost.operators.nearest_city import locate_events, with_city
from waypost.plans.landing import land_events
from waypost.plans.marts import MARTS, USER_PROFILE
from waypost.social.positions import last_positions
from waypost.sources.inputs import Inputs
from waypost.sources.lake import Lake
from waypost.sources.upsert_table import UpsertTable

JIT_LIMIT_BYTES = 8000


@pytest.fixture
def inputs(spark, samples) -> Inputs:
    return Inputs(spark, str(samples / "sf0.001"))


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df, mode: str = "formatted") -> str:
        df.explain(mode)
        return capsys.readouterr().out

    return capture_plan


def count_shuffles(plan: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan, re.MULTILINE))


@pytest.mark.parametrize("mart", MARTS, ids=lambda mart: mart.name)
def test_marts_avoid_python_udfs_and_nested_loop_joins(inputs, plan_of, mart):
    assert not re.search(
        "Python|InPandas|InArrow|Cartesian|NestedLoop",
        plan_of(mart.compute(inputs.events, inputs.cities)),
    )


def test_city_lookup_does_not_shuffle(inputs, plan_of):
    assert count_shuffles(plan_of(with_city(inputs.events, inputs.cities))) == 0


def test_user_mart_shuffles_once_without_skew(inputs, plan_of):
    assert (
        count_shuffles(plan_of(USER_PROFILE.compute(inputs.events, inputs.cities))) == 1
    )


def test_landing_shuffles_events_once(spark, inputs, plan_of):
    with mock.patch.object(
        UpsertTable, "_write", autospec=True, side_effect=UpsertTable._write
    ) as write_spy:
        land_events(spark, inputs.path("geo_events"), Lake.scratch(spark))
    assert [
        count_shuffles(plan_of(call.args[1])) for call in write_spy.call_args_list
    ] == [1]


def test_last_positions_use_pushdown_and_partial_window_limit(inputs, plan_of):
    plan = plan_of(last_positions(inputs.events))
    assert (
        "EqualTo(event_type,message)" in plan
        and "LessThanOrEqual(latitude,90.0)" in plan
    )
    assert "channel_id" not in plan
    assert "row_number(), 1, Partial" in plan


@pytest.mark.usefixtures("tight_limits")
def test_codegen_methods_stay_below_jit_limit(inputs, plan_of, configure):
    configure("spark.sql.adaptive.enabled", "false")
    trajectories = Trajectories.of(inputs.events, inputs.cities)
    filtered_df = locate_events(inputs.events, inputs.cities).where("city > 'M'")
    for df in (
        filtered_df,
        trajectories.timeline.run_ends(trajectories.points, "city"),
    ):
        assert (
            max(
                map(int, re.findall(r"maxMethodCodeSize:(\d+)", plan_of(df, "codegen")))
            )
            < JIT_LIMIT_BYTES
        )
