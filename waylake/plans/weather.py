"""Build the weather code dimension and enrich track points with archived weather."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, count_if, greatest, least, struct

from waylake.functions import clock, geo, measures
from waylake.functions.columns import ColumnOrName
from waylake.operators.ranges import explode_range
from waylake.operators.salting import lookup_join, salted_join
from waylake.operators.series import Series, with_row_number
from waylake.records.track import weather_span
from waylake.session import checkpoint
from waylake.sources.catalog import Database
from waylake.sources.tables import SCHEMAS

# Maps each weather event measure to its name in the archive and the weather API.
MEASURES = {
    "temperature": "temperature_2m",
    "humidity": "relative_humidity_2m",
    "precipitation": "precipitation",
    "wind_speed": "wind_speed_10m",
    "wind_direction": "wind_direction_10m",
}

_SPAN_KEY = [*geo.CELL_KEYS, "first_hour", "last_hour"]


def read_code_lists(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Read the published code lists, one Parquet file or folder each, into a single DataFrame."""
    return spark.read.schema(SCHEMAS["weather_codes"]).parquet(*paths)


def store_code_dimension(code_lists: DataFrame, database: Database) -> DataFrame:
    """Write the code lists to the ``weather_codes`` table, with rows numbered by list and code.

    Raises ``ValueError`` on a duplicate code, which would duplicate every row joined to it.
    """
    duplicate = (
        code_lists.groupBy("weather_code").count().filter(col("count") > 1).first()
    )
    if duplicate:
        raise ValueError(
            f"Weather code {duplicate.weather_code} is listed more than once."
        )
    published_order = Series([], ["list_no", "weather_code"], slice_by=col("list_no"))
    numbered = with_row_number(code_lists, published_order, "row_no", start=0)
    return database.save(
        "weather_codes", numbered.select("weather_code", "description", "row_no")
    )


def with_weather_type(
    df: DataFrame, weather_codes: DataFrame, row_id: ColumnOrName
) -> DataFrame:
    """Add ``weather_type``, the description of ``weather_code``, or null for an unknown code."""
    type_lookup = weather_codes.select(
        "weather_code", col("description").alias("weather_type")
    )
    return lookup_join(df, type_lookup, ["weather_code"], spread_by=row_id)


def _aggregate_span_weather(spans: DataFrame, weather_hourly: DataFrame) -> DataFrame:
    """Aggregate archived weather per span, omitting spans with no matching hours.

    Spans are clamped to the archive's time range before they are exploded into hours.
    """
    archive = weather_hourly.withColumn(
        "hour", clock.slot_number("hour_utc", clock.HOUR)
    )
    bounds = archive.agg(
        struct(F.min("hour").alias("first"), F.max("hour").alias("last"))
    )
    span_hours = explode_range(
        spans.withColumn("_archived", bounds.scalar()).filter(
            col("_archived.last").isNotNull()
        ),
        greatest("first_hour", "_archived.first"),
        least("last_hour", "_archived.last"),
        "hour",
    )
    return (
        span_hours.join(archive, [*geo.CELL_KEYS, "hour"])
        .groupBy(*_SPAN_KEY)
        .agg(
            count("*").alias("hours_matched"),
            *[
                avg(measures.finite(source)).alias(name)
                for name, source in MEASURES.items()
            ],
            measures.most_frequent("weather_code").alias("weather_code"),
        )
    )


def count_points_per_span(points: DataFrame) -> DataFrame:
    """Return the checkpointed ``count`` of points per distinct cell and hour range."""
    return checkpoint(points.select(*weather_span()).groupBy(*_SPAN_KEY).count())


def with_point_weather(
    points: DataFrame,
    weather_hourly: DataFrame,
    weather_codes: DataFrame,
    span_counts: DataFrame | None = None,
) -> DataFrame:
    """Add the mean measures and most frequent condition for each point's cell and hour range.

    Most points share a span with many others, so weather is aggregated once per distinct span, using
    an equi-join on cell and hour, and then joined back to the points. Pass ``span_counts`` to reuse
    an existing result of ``count_points_per_span``.
    """
    points_with_span = points.select("*", *weather_span())
    if span_counts is None:
        span_counts = count_points_per_span(points)
    span_weather = _aggregate_span_weather(span_counts, weather_hourly)
    joined = salted_join(
        points_with_span, span_weather, _SPAN_KEY, "point_id", counts=span_counts
    )
    enriched = with_weather_type(joined, weather_codes, "point_id")
    return enriched.fillna({"hours_matched": 0}).drop(*_SPAN_KEY)


def count_unmatched_points(weather_events: DataFrame) -> DataFrame:
    """Count all points, those with no matching weather, and those with an unknown weather code."""
    has_unknown_code = col("weather_code").isNotNull() & col("weather_type").isNull()
    return weather_events.agg(
        count("*").alias("points"),
        count_if(col("hours_matched") == 0).alias("without_weather"),
        count_if(has_unknown_code).alias("with_unlisted_code"),
    )
