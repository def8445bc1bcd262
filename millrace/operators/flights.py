"""Aircraft report transformations. Each report populates only the fields of its message type."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    lag,
    least,
    lit,
    struct,
    trim,
    when,
)

from millrace.functions.numbers import parse_number
from millrace.functions.text import has_text
from millrace.functions.times import day_of, add_seconds, window_start

REPORTED_AT = "timestamp_verbose"
FLIGHT_DAY_KEY = ("w_start", "flight")

# A gap between reports longer than this ends a flight leg.
LEG_GAP_SECONDS = 30 * 60

# Aircraft state fields. Fields grouped together always come from the same report.
STATE_FIELDS = (("altitude",), ("speed",), ("track",), ("vr",), ("lat", "lon"))


def altitude_feet() -> Column:
    """Parse the altitude as an integer, returning null for non-numeric values such as ``ground``."""
    return parse_number(trim("altitude"), "-?[0-9]{1,9}", "int")


def filter_with_altitude(reports: DataFrame) -> DataFrame:
    """Return the reports with a timestamp and a non-blank altitude."""
    return reports.filter(has_text(col("altitude")) & col(REPORTED_AT).isNotNull())


def filter_known_aircraft(reports: DataFrame) -> DataFrame:
    """Return the reports with a timestamp and a non-blank ICAO address."""
    return reports.filter(has_text(col("icao")) & col(REPORTED_AT).isNotNull())


def daily_max_altitude(reports: DataFrame, numeric: bool = False) -> DataFrame:
    """Compute the maximum altitude per flight and UTC day, for batch or streaming input.

    Unless ``numeric`` is set, altitudes are compared lexicographically, so "9000" is greater than "35000".
    """
    return (
        filter_with_altitude(reports)
        .groupBy("flight", F.window(REPORTED_AT, "1 day"))
        .agg(F.max(altitude_feet() if numeric else "altitude").alias("max_altitude"))
        .select("flight", col("window.start").alias("w_start"), "max_altitude")
    )


def merge_daily_maxima(maxima: DataFrame) -> DataFrame:
    """Merge partial ``daily_max_altitude`` results into one row per flight and day."""
    return maxima.groupBy("flight", "w_start").agg(
        F.max("max_altitude").alias("max_altitude")
    )


def daily_peak_altitudes(reports: DataFrame) -> DataFrame:
    """Find the peak numeric altitude per flight and UTC day and when it was first reached, ignoring duplicates."""
    feet = col("feet")
    first_peak = F.min(
        when(feet.isNotNull(), struct((-feet).alias("depth"), REPORTED_AT))
    )
    return (
        filter_with_altitude(reports)
        .distinct()
        .withColumn("feet", altitude_feet())
        .groupBy("flight", day_of(col(REPORTED_AT)).alias("flight_day"))
        .agg(
            F.max(feet).alias("max_altitude"),
            first_peak[REPORTED_AT].alias("reached_at"),
            count("*").alias("reports"),
            count_if(feet.isNull()).alias("unreadable"),
        )
    )


def sightings(reports: DataFrame) -> DataFrame:
    """Extract the populated aircraft state fields from each report, pairing each with the report's timestamp."""
    timestamped_cols = []
    for fields in STATE_FIELDS:
        is_populated = least(lit(True), *[has_text(col(name)) for name in fields])
        timestamped_cols.append(
            when(is_populated, struct(REPORTED_AT, *fields)).alias("_".join(fields))
        )
    return filter_known_aircraft(reports).select(
        "icao", col(REPORTED_AT).alias("last_seen"), *timestamped_cols
    )


def merge_sightings(seen: DataFrame) -> DataFrame:
    """Keep the latest value of each field per aircraft, so late-arriving reports never overwrite newer values."""
    return seen.groupBy("icao").agg(
        *[F.max(name).alias(name) for name in seen.columns if name != "icao"]
    )


def aircraft_states(merged: DataFrame) -> DataFrame:
    """Flatten merged sightings into one row of state fields per aircraft."""
    return merged.select(
        "icao",
        "last_seen",
        *[f"{'_'.join(fields)}.{name}" for fields in STATE_FIELDS for name in fields],
    )


def leg_pieces(reports: DataFrame, gap_seconds: int = LEG_GAP_SECONDS) -> DataFrame:
    """Convert each report to a partial leg in a time bucket (``slot``) too short to contain a leg-ending gap."""
    return filter_known_aircraft(reports).select(
        "icao",
        window_start(col(REPORTED_AT), gap_seconds).alias("slot"),
        col(REPORTED_AT).alias("leg_start"),
        col(REPORTED_AT).alias("leg_end"),
        lit(1).cast("bigint").alias("reports"),
        altitude_feet().alias("max_altitude"),
    )


def merge_leg_pieces(pieces: DataFrame, by: str = "slot") -> DataFrame:
    """Aggregate partial legs into one row per aircraft and value of the ``by`` column."""
    return pieces.groupBy("icao", by).agg(
        F.min("leg_start").alias("leg_start"),
        F.max("leg_end").alias("leg_end"),
        F.sum("reports").alias("reports"),
        F.max("max_altitude").alias("max_altitude"),
    )


def legs(pieces: DataFrame, gap_seconds: int = LEG_GAP_SECONDS) -> DataFrame:
    """Sessionize merged partial legs. The input has one row per aircraft and slot, regardless of report rate."""
    window = Window.partitionBy("icao").orderBy("slot")
    is_new_leg = col("leg_start") > add_seconds(
        lag("leg_end").over(window), gap_seconds
    )
    numbered_df = pieces.withColumn("after_gap", is_new_leg).withColumn(
        "leg_no", count_if("after_gap").over(window)
    )
    return merge_leg_pieces(numbered_df, by="leg_no").drop("leg_no")
