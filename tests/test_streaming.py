"""Tests that live tables match their batch definitions regardless of micro-batch boundaries and failure points."""

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest

from tests import rows
from tests.comparison import assert_tables_equal, run_sql_definition
from tests.rows import event, values
from tests.stops import MESSAGE, stopped_at
from waypost.operators import limits
from waypost.sources import schemas
from waypost.sources.change_log import ChangeLog
from waypost.sources.inputs import Inputs
from waypost.sources.lake import Lake
from waypost.sources.upsert_table import DEFAULT_BUCKETS, UpsertTable
from waypost.streaming import tables
from waypost.streaming.friends import FriendSuggestions
from waypost.streaming.sinks import UpsertLiveTable
from waypost.streaming.source import read_event_stream
from waypost.streaming.stays import CityStays

LIVE_TABLES = {
    "stream_locate_events": tables.LocatedEvents,
    "stream_zone_counts": tables.ZoneCounts,
    "stream_current_city": tables.CurrentCities,
    "stream_city_stays": CityStays,
    "stream_first_contacts": tables.FirstContacts,
    "stream_friend_recommendation": FriendSuggestions,
    "stream_offer_alerts": tables.OfferAlerts,
    "stream_zone_sessions": tables.ZoneSessions,
}


@pytest.mark.parametrize("name", LIVE_TABLES)
def test_out_of_order_and_replayed_batches_match_sql_definition(
    spark, odd_dir, tmp_path, name
):
    class FailAfterWriteTable(LIVE_TABLES[name]):
        def process(self, batch_df, batch_id):
            super().process(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError(MESSAGE)

    inputs = Inputs(spark, odd_dir)
    lake = inputs.scratch_lake()
    event_log = pq.read_table(inputs.path("geo_events"))
    # The last file contains late events for only a few users, so most existing rows must remain unchanged.
    in_last_batch = (pc.field("user_id") < 12) & (pc.field("event_id") > 6000)
    pq.write_table(event_log.filter(~in_last_batch)[:1500], tmp_path / "first.parquet")
    pq.write_table(event_log.filter(~in_last_batch)[1500:], tmp_path / "second.parquet")
    events = read_event_stream(spark, str(tmp_path), files_per_batch=1)
    with pytest.raises(Exception, match=MESSAGE):
        FailAfterWriteTable(spark, lake).catch_up(events)

    pq.write_table(event_log.filter(in_last_batch), tmp_path / "third.parquet")
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(urlparse(lake.root).path).rglob("*.parquet")
    }
    assert_tables_equal(
        LIVE_TABLES[name](spark, lake).catch_up(events),
        run_sql_definition(name, odd_dir),
    )
    if issubclass(LIVE_TABLES[name], UpsertLiveTable):
        assert mtimes and all(
            path.stat().st_mtime_ns == mtime for path, mtime in mtimes.items()
        )


@pytest.mark.parametrize(
    "compact_batches, stop",
    [(1, (UpsertTable, "_mark_finished")), (8, (ChangeLog, "_mark_done"))],
    ids=["base", "log"],
)
def test_late_event_splits_stay_and_clears_home_flag(
    spark, configure, tmp_path, compact_batches, stop
):
    configure(limits.COMPACT_BATCHES.setting, compact_batches)
    lake = Lake(
        tmp_path / "lake",
        cities=rows.write(tmp_path / "geo.parquet", rows.city_rows(), schemas.CITIES),
    )
    stays = CityStays(spark, lake)
    input_dir = tmp_path / "inbox"

    def ingest_events(*events: dict) -> list[tuple]:
        for record in events:
            rows.write(
                input_dir / f"{record['event_id']}.parquet", [record], schemas.EVENTS
            )
        return values(
            stays.catch_up(read_event_stream(spark, str(input_dir))),
            "first_event_id",
            "city",
            "is_home",
        )

    assert ingest_events(
        event(1, 0, "A", event_id=1),
        event(1, 20, "A", event_id=2),
        event(1, 40, "A", event_id=3),
    ) == [(1, "A", True)]
    assert ingest_events(event(1, 5, event_id=4)) == [(1, "A", True)]
    with stopped_at(*stop):
        ingest_events(event(1, 15, "B", event_id=5))
    assert ingest_events() == [(1, "A", False), (2, "A", False), (5, "B", False)]


def test_small_stateful_batch_writes_one_file_per_bucket(spark, odd_dir):
    inputs = Inputs(spark, odd_dir)
    sessions = tables.ZoneSessions(spark, inputs.scratch_lake())
    assert (
        len(
            sessions.catch_up(
                read_event_stream(spark, inputs.path("geo_events"))
            ).inputFiles()
        )
        <= DEFAULT_BUCKETS
    )


def test_stream_fails_to_start_when_required_column_is_missing(spark, tmp_path):
    rows.write(tmp_path / "first.parquet", [{"event_id": 1}], {"event_id": "bigint"})
    with pytest.raises(schemas.SchemaError, match="user_id is missing"):
        read_event_stream(spark, str(tmp_path))
