"""Home cities, and the trips that lead away from them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wayfarer.operators.paths import DEFAULT_BUCKET_SECONDS, ORDER_KEY


def visited_cities(placed: DataFrame, keys: list[str], spans: tuple[str, ...] = ()) -> DataFrame:
    """``keys, at, n, n_new``: for each visited city, its distinct check-in ids.

    ``at`` is the struct of city and country. An id may have rows in several
    cities; ``n_new`` counts it in one of them only, so that it adds up to the
    distinct ids over all cities. For each column in ``spans``, its least and
    greatest value are added as ``first_<column>`` and ``last_<column>``.
    """
    first, last = [f"first_{c}" for c in spans], [f"last_{c}" for c in spans]
    ids = placed.groupBy(*keys, "checkin_id").agg(
        F.collect_set(F.struct("city", "country")).alias("cities"),  # no more than there are cities
        *[F.min(c).alias(name) for c, name in zip(spans, first)],
        *[F.max(c).alias(name) for c, name in zip(spans, last)],
    )
    return (
        ids.select(*keys, *first, *last, F.posexplode("cities").alias("pos", "at"))
        .groupBy(*keys, "at")
        .agg(
            F.count(F.lit(1)).alias("n"),
            F.count(F.when(F.col("pos") == 0, 1)).alias("n_new"),
            *[F.min(c).alias(c) for c in first],
            *[F.max(c).alias(c) for c in last],
        )
    )


def most_visited() -> Column:
    """The city with most ids of a group from :func:`visited_cities`, as ``neg`` (minus the count) and ``at``."""
    return F.min(F.struct((-F.col("n")).alias("neg"), "at"))


def home_cities(placed: DataFrame) -> DataFrame:
    """``user_id, city, country, n_home, n_total, share``: where most of a user's distinct check-in ids are.

    Ties go to the smaller city, then country. ``placed`` is read once.
    """
    home = visited_cities(placed, ["user_id"]).groupBy("user_id").agg(most_visited().alias("h"), F.sum("n_new").alias("n_total"))
    n_home = -F.col("h.neg")
    return home.select(
        "user_id", "h.at.city", "h.at.country", n_home.alias("n_home"), "n_total", (n_home / F.col("n_total")).alias("share")
    )


def number_runs(
    rows: DataFrame, key: str, flag: str, name: str = "run_no", bucket_seconds: int = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """The rows with a true ``flag``, numbered by unbroken run: 1 for a key's first run, and so on.

    Rows are ordered by time, then ``checkin_id``, ``lat``, ``lon``; rows equal
    in all of these must have the same flag. ``flag`` is never null.

    Each key's rows are cut into slices of time that are numbered separately,
    so that one very active key is spread over tasks. A run that goes on from
    one slice into the next keeps its number: one summary row for each slice
    says how many runs began before it and whether the last one was still open.
    """
    rows = rows.withColumn("_bucket", F.floor(F.col("utc_s") / F.lit(bucket_seconds)))
    w = Window.partitionBy(key, "_bucket").orderBy(*ORDER_KEY)
    begins = F.col(flag) & ~F.lag(flag, 1, False).over(w)
    local = rows.withColumn("_begins", begins.cast("long")).withColumn("_run", F.sum("_begins").over(w))

    record = F.struct(*ORDER_KEY, flag)
    slices = local.groupBy(key, "_bucket").agg(
        F.sum("_begins").alias("_n"), F.min(record)[flag].alias("_first"), F.max(record)[flag].alias("_last")
    )
    wb = Window.partitionBy(key).orderBy("_bucket")
    slices = slices.withColumn("_open", (F.col("_first") & F.lag("_last", 1, False).over(wb)).cast("long"))
    before = F.sum(F.col("_n") - F.col("_open")).over(wb.rowsBetween(Window.unboundedPreceding, -1))
    slices = slices.select(key, "_bucket", (F.coalesce(before, F.lit(0)) - F.col("_open")).alias("_before"))

    numbered = local.where(flag).join(slices, [key, "_bucket"])
    return numbered.withColumn(name, F.col("_run") + F.col("_before")).drop("_bucket", "_begins", "_run", "_before")


def find_trips(placed: DataFrame, home: DataFrame) -> DataFrame:
    """One row per unbroken run of check-ins outside the user's home city.

    ``placed`` has ``user_id``, ``checkin_id``, ``utc_ts``, ``utc_s``, ``lat``,
    ``lon``, ``city`` and ``country``, with a time in every row; ``home`` names
    the ``city`` and ``country`` of each ``user_id``. The trip's destination is
    the city with most distinct ids; ties go to the smaller city, then country.
    """
    homes = home.select("user_id", F.struct("city", "country").alias("_home"))
    rows = placed.join(homes, "user_id").withColumn("_away", F.struct("city", "country") != F.col("_home")).drop("_home")
    keys = ["user_id", "trip_no"]
    cities = visited_cities(number_runs(rows, "user_id", "_away", "trip_no"), keys, spans=("utc_ts",))
    trips = cities.groupBy(*keys).agg(
        F.min("first_utc_ts").alias("start_utc"),
        F.max("last_utc_ts").alias("end_utc"),
        F.sum("n_new").alias("n_checkins"),
        F.count(F.lit(1)).alias("n_cities"),
        most_visited().alias("d"),
    )
    return trips.select(
        *keys, "start_utc", "end_utc", "n_checkins", "n_cities", F.col("d.at.city").alias("dest_city"), F.col("d.at.country").alias("dest_country")
    )
