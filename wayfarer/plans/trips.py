"""Jobs on the trips that users make away from their home cities."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wayfarer.operators.nearest import assign_nearest_city
from wayfarer.operators.paths import with_utc_time
from wayfarer.operators.trips import find_trips, home_cities
from wayfarer.sources.sinks import saved_table
from wayfarer.sources.tables import load_checkins, load_cities


def user_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """When and where to each user travelled: unbroken runs of check-ins outside the home city.

    The home city counts all rows with a valid point, a trip only those with a
    valid time too. The check-ins are placed once and saved, as both steps need them.
    """
    rows = with_utc_time(load_checkins(spark, data_dir)).select("user_id", "checkin_id", "utc_ts", "utc_s", "lat", "lon")
    placed = saved_table(assign_nearest_city(spark, rows, load_cities(spark, data_dir)), "placed")
    return find_trips(placed.where(F.col("utc_ts").isNotNull()), home_cities(placed))
