"""End-to-end pipeline: exports, track, topics, landing zone, warehouse and dashboard."""

from pyspark.sql import DataFrame

from waylake.feeds import FEEDS
from waylake.plans import events, marts, track, warehouse
from waylake.sources.bus import ParquetBus
from waylake.sources.catalog import Database
from waylake.streaming import landing


def run_all_stages(
    exports: DataFrame,
    vehicles: DataFrame,
    weather_hourly: DataFrame,
    weather_codes: DataFrame,
    database: Database,
) -> DataFrame:
    """Run every stage under the database location and return the ``daily_overview`` table.

    Each stage is idempotent: it either overwrites its output or appends only missing data, so an
    interrupted run can safely be restarted.
    """
    spark, root = database.spark, database.location
    points = track.to_publishable_points(track.store_track(exports, database))

    bus = ParquetBus(spark, f"{root}/topics")
    events.publish(points, vehicles, weather_hourly, weather_codes, bus)
    landing.land(bus, f"{root}/lake")

    landed_feeds = {
        feed.name: landing.read_landed(spark, f"{root}/lake", feed) for feed in FEEDS
    }
    # Do not require device_id: exports without one must still appear on the dashboard.
    warehouse.load(landed_feeds, database, required=["event_id", "event_time"])

    warehouse_tables = {feed.name: database.table(feed.table) for feed in FEEDS}
    return database.save("daily_overview", marts.daily_overview(warehouse_tables))
