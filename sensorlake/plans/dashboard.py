"""Data behind the monitoring dashboard, computed over bronze: headline figures, comfort
shares, the room-by-hour heatmap, building filters, trend points, exports, previews and
the data dictionary."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sensorlake.functions.numeric import exact_mean, exact_std, ratio_half_even
from sensorlake.schemas import BRONZE, BRONZE_COLUMNS, TS_TEXT_FORMAT
from sensorlake.sources.readers import read_csv
from sensorlake.sources.sinks import write_csv

HOURS = list(range(24))
CO2_GOOD_BELOW = 1000

# Plain-language descriptions of the bronze columns, in column order (ingest_seq aside).
BRONZE_DESCRIPTIONS = [
    "Sensor identifier derived from the room and the sensor model",
    "Time of the measurement (UTC)",
    "Room code from the catalogue",
    "Room name from the catalogue version in effect",
    "Building of the room",
    "Floor of the room",
    "Type of the room",
    "Air temperature in degrees Celsius",
    "Relative humidity in percent",
    "CO2 concentration in parts per million",
    "Illuminance in lux",
    "Number of people counted in the room",
    "Seats or work places of the room",
    "Occupancy as a percentage of capacity",
    "Expected air-conditioner state",
    "Alert level: NORMAL, WARNING or CRITICAL",
    "Warning limits the reading passed",
    "Clinical thermal comfort label",
    "Energy efficiency score from the set points (0-100)",
    "Weekday name of the measurement",
    "Whether the measurement fell on a weekend (Yes/No)",
    "Calendar date of the measurement",
    "Hour of day of the measurement",
    "Date partition key",
]


def dashboard_kpis(bronze: DataFrame) -> DataFrame:
    """One row: mean and spread of temperature and humidity (1 dp), mean CO2 (whole
    number) with 'Good' below 1000 ppm else 'High', and the WARNING count (CRITICAL rows
    are not warnings)."""
    co2_units = F.sum("co2_ppm")
    co2_n = F.count("co2_ppm")
    return bronze.agg(
        exact_mean("temperature", dp=1).alias("avg_temperature"),
        exact_std("temperature", dp=1).alias("std_temperature"),
        exact_mean("humidity", dp=1).alias("avg_humidity"),
        exact_std("humidity", dp=1).alias("std_humidity"),
        ratio_half_even(co2_units, co2_n).cast("double").alias("avg_co2"),
        F.when(co2_units < co2_n * F.lit(CO2_GOOD_BELOW), F.lit("Good"))
        .otherwise(F.lit("High")).alias("co2_label"),
        F.count_if(F.col("alert_status") == "WARNING").alias("warning_count"))


def comfort_distribution(bronze: DataFrame) -> DataFrame:
    """Readings per clinical comfort label and each label's share of them."""
    counts = (bronze.where(F.col("thermal_comfort").isNotNull())
              .groupBy("thermal_comfort").agg(F.count(F.lit(1)).alias("reading_count")))
    # A handful of labels: the share window runs over the aggregated rows only.
    share = F.col("reading_count") / F.sum("reading_count").over(Window.partitionBy())
    return counts.withColumn("share", share).orderBy(F.desc("reading_count"), "thermal_comfort")


def room_hour_heatmap(bronze: DataFrame, hours: Sequence[int] | None = HOURS) -> DataFrame:
    """Mean temperature per room (rows) and hour of day (columns ``h0`` … ``h23``),
    pooled over dates; an empty cell is null."""
    grid = (bronze.where(F.col("room_id").isNotNull())
            .groupBy("room_id").pivot("hour", list(hours) if hours is not None else None)
            .agg(F.avg("temperature")))
    return grid.select("room_id", *[F.col(str(h)).alias(f"h{h}") for h in
                                    (hours if hours is not None else
                                     sorted(int(c) for c in grid.columns if c != "room_id"))])


def distinct_buildings(bronze: DataFrame) -> DataFrame:
    """Building names offered as filter choices (exact text)."""
    return bronze.where(F.col("building").isNotNull()).select("building").distinct()


def filter_buildings(bronze: DataFrame, buildings: Sequence[str]) -> DataFrame:
    """Rows whose building is one of ``buildings`` exactly; an empty list keeps none."""
    if not buildings:
        return bronze.where(F.lit(False))
    return bronze.where(F.col("building").isin(list(buildings)))


def building_readings(bronze: DataFrame, buildings: Sequence[str]) -> DataFrame:
    """Bronze readings of the selected buildings."""
    return filter_buildings(bronze, buildings).select(
        "ingest_seq", "building", "room_id", "timestamp", "temperature", "humidity", "co2_ppm",
        "alert_status")


def temperature_series(bronze: DataFrame, buildings: Sequence[str]) -> DataFrame:
    """Unaggregated (building, timestamp, temperature) points in time order."""
    return (filter_buildings(bronze, buildings)
            .select("building", "timestamp", "temperature").orderBy("timestamp"))


def export_filtered_readings(bronze: DataFrame, buildings: Sequence[str], path: str) -> DataFrame:
    """Write every bronze column of the selected buildings' rows as CSV with a header and
    return the rows read back from that file (nulls as empty fields, microseconds kept)."""
    write_csv(filter_buildings(bronze, buildings).select(*BRONZE_COLUMNS), path, TS_TEXT_FORMAT)
    return read_csv(bronze.sparkSession, path, BRONZE, TS_TEXT_FORMAT, multi_line=True)


def selected_dashboard(bronze: DataFrame, buildings: Sequence[str]) -> DataFrame:
    """All figures of the dashboard for the chosen buildings, one row each: ``panel`` ('kpi', 'room',
    'comfort' or 'heatmap'), ``item`` (a room, a comfort label or 'all'), ``hour`` (heatmap only),
    ``measure``, ``value``, and the ``label`` of the mean CO2. Without any readings, only the headline
    figures are left, and all but the warning count are null.

    Rooms, labels and room hours come from one aggregation over grouping sets.
    """
    chosen = filter_buildings(bronze, buildings)
    figure = lambda item, hour, measure, value, label=None: F.struct(
        item.alias("item"), hour.cast("long").alias("hour"), F.lit(measure).alias("measure"),
        value.cast("double").alias("value"), F.lit(label).cast("string").alias("label"))
    none = F.lit(None)

    kpis = dashboard_kpis(chosen)
    label = F.when(F.col("avg_co2").isNotNull(), F.col("co2_label"))
    headline = kpis.select(F.lit("kpi").alias("panel"), F.inline(F.array(*(
        figure(F.lit("all"), none, name, F.col(name), label if name == "avg_co2" else None)
        for name in kpis.columns if name != "co2_label"))))

    rooms, labels, cells = ["room_id"], ["thermal_comfort"], ["room_id", "hour"]
    grouped = (chosen.groupingSets([rooms, labels, cells], "room_id", "hour", "thermal_comfort")
               .agg(F.grouping_id().alias("_set"), F.count(F.lit(1)).alias("n"), F.avg("temperature").alias("unrounded"),
                    *(exact_mean(c).alias(c) for c in ("temperature", "humidity", "co2_ppm"))))
    # The labels' rows have no room, so their window holds them alone.
    share = F.col("n") / F.sum("n").over(Window.partitionBy("_set", "room_id"))
    # Bits of the set's number stand for room, hour and label; a bit is set where it isn't grouped by.
    panel = F.when(F.col("_set") == 0b011, "room").when(F.col("_set") == 0b110, "comfort").otherwise("heatmap")
    room, comfort = F.col("room_id"), F.col("thermal_comfort")
    figures = (F.when(F.col("panel") == "room", F.array(*(figure(room, none, c, F.col(c))
                                                          for c in ("temperature", "humidity", "co2_ppm"))))
               .when(F.col("panel") == "comfort", F.array(figure(comfort, none, "reading_count", F.col("n")),
                                                          figure(comfort, none, "share", F.col("share"))))
               .when(F.col("unrounded").isNotNull(), F.array(figure(room, F.col("hour"), "temperature", F.col("unrounded")))))
    rest = grouped.withColumn("share", share).withColumn("panel", panel).select("panel", F.inline(figures))
    return headline.unionByName(rest.where(F.col("item").isNotNull()))


def preview_rows(bronze: DataFrame, n: int = 10) -> DataFrame:
    """The first ``n`` rows by ingest_seq, numbered 1 … n (a top-n, not a full sort)."""
    first = bronze.orderBy("ingest_seq").limit(n)
    return first.select(F.row_number().over(Window.orderBy("ingest_seq")).cast("long")
                        .alias("row_number"), *first.columns)


def _as_text(field) -> F.Column:
    kind = field.dataType.typeName()
    col = F.col(field.name)
    if kind == "timestamp":
        return F.date_format(col, "yyyy-MM-dd HH:mm:ss")
    return col.cast("string")


def data_dictionary(bronze: DataFrame, descriptions: Sequence[str] = BRONZE_DESCRIPTIONS,
                    order: str = "ingest_seq") -> DataFrame:
    """One row per bronze column (``order`` aside): position, name, type, description and
    the value in the first row by ``order``, as text. The description list must match
    the columns one for one, otherwise nothing is produced."""
    fields = [f for f in bronze.schema.fields if f.name != order]
    if len(descriptions) != len(fields):
        raise ValueError(f"{len(descriptions)} descriptions for {len(fields)} columns")
    sample = F.min_by(F.struct(*[_as_text(f).alias(f.name) for f in fields]), F.col(order))
    first = bronze.agg(sample.alias("s"))
    entries = F.array(*[
        F.struct(F.lit(i + 1).cast("long").alias("column_order"),
                 F.lit(f.name).alias("column_name"),
                 F.lit(f.dataType.simpleString()).alias("data_type"),
                 F.lit(descriptions[i]).alias("description"),
                 F.col(f"s.{f.name}").alias("sample_value"))
        for i, f in enumerate(fields)])
    return first.select(F.inline(entries))


def dictionary_totals(bronze: DataFrame) -> DataFrame:
    """Total records and distinct rooms, reported with the dictionary."""
    return bronze.agg(F.count(F.lit(1)).alias("total_records"),
                      F.count_distinct("room_id").alias("distinct_rooms"))
