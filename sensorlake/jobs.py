"""Runnable jobs over a folder of source tables (``rooms``, ``readings``,
``room_events`` as ``<name>.parquet``). Each takes a session and that folder and returns
a DataFrame; jobs that land data write below ``out`` (by default a fresh folder under
the session's checkpoint root) and return what they wrote, read back."""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sensorlake import functions as R
from sensorlake import schemas
from sensorlake.operators import series
from sensorlake.operators.stats import describe_columns
from sensorlake.plans import analytics as A
from sensorlake.plans import bronze as B
from sensorlake.plans import dashboard as D
from sensorlake.plans import events as E
from sensorlake.plans import gold as G
from sensorlake.plans import maintenance as M
from sensorlake.plans import quality as Q
from sensorlake.plans import reports as P
from sensorlake.plans import silver as S
from sensorlake.plans.forecast import predictive_alerts as forecast_alerts
from sensorlake.plans.incremental import Warehouse
from sensorlake.plans.landing import land_multi_format as land_formats
from sensorlake.plans.landing import storage_footprint as format_sizes
from sensorlake.plans.layers import Layers
from sensorlake.plans.reprocess import reprocess_late_dates as rebuild_late_dates
from sensorlake.session import configure, work_dir
from sensorlake.sources import readers, sinks
from sensorlake.sources.tables import load_readings, load_room_events, load_rooms, table_path
from sensorlake.streaming import time_windows as T
from sensorlake.streaming.alerts import AlertNotifier, start_alerts
from sensorlake.streaming.common import read_stream, run_available
from sensorlake.streaming.count_windows import CountWindowWriter, start_count_windows
from sensorlake.streaming.enrich import read_event_log, start_enrichment
from sensorlake.streaming.land import start_bronze_landing

MEASURES = ["temperature", "humidity", "co2_ppm", "light_lux", "occupancy_count"]
DEFAULT_BUILDINGS = ("Paviliun Ébano", "Gedung Flamboyan")
LATE_CUTOFF = dt.datetime(2026, 3, 20, 0, 0, 0)
RETENTION_AS_OF = dt.date(2026, 4, 15)


def _out(spark: SparkSession, out: str | None, name: str) -> str:
    return out or work_dir(spark, name)


def layers(spark: SparkSession, root: str, warehouse: str | None = None) -> Layers:
    """Batch layers over the source tables below ``root``, or the tables that
    ``batch_layer_run`` stored in the folder ``warehouse``. Without one, layers stay lazy
    plans but for the small room dimension, which is written when first used."""
    configure(spark)
    ly = Layers(load_readings(spark, root), load_rooms(spark, root), stage_dir=work_dir(spark, "stage"))
    if warehouse:
        ly.use(warehouse)
    return ly


# Bronze and its rules -------------------------------------------------------------------

def build_bronze(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land bronze (Snappy Parquet by ``date_str``) and return it read back."""
    configure(spark)
    path = B.land_bronze(load_readings(spark, root), load_rooms(spark, root), _out(spark, out, "bronze"))
    return readers.read_partitioned(spark, path, schemas.BRONZE)


def build_bronze_clamped(spark: SparkSession, root: str) -> DataFrame:
    """Bronze with the simulator's clamping switched on."""
    configure(spark)
    df = B.build_bronze(load_readings(spark, root), load_rooms(spark, root), clamped=True)
    return df.select("ingest_seq", "sensor_id", "timestamp", "room_id", "temperature",
                     "humidity", "co2_ppm", "occupancy_count", "occupancy_pct", "ac_status",
                     "alert_status", "alert_details", "thermal_comfort", "energy_efficiency")


def attach_rooms_asof(spark: SparkSession, root: str) -> DataFrame:
    """Each reading with its room's catalogue version in effect at the reading's time."""
    configure(spark)
    readings = load_readings(spark, root).select("ingest_seq", "timestamp", "room_id")
    return B.attach_rooms_asof(readings, load_rooms(spark, root))


def sensor_calendar_features(spark: SparkSession, root: str) -> DataFrame:
    """Sensor id, calendar labels and hour keys per reading."""
    configure(spark)
    df = B.calendar_columns(load_readings(spark, root))
    return df.select("ingest_seq", "sensor_id", "day_of_week", "is_weekend", "date", "hour",
                     "time_key", "hour_start")


def occupancy_and_ac_status(spark: SparkSession, root: str) -> DataFrame:
    """Occupancy percent and expected AC state per reading."""
    return layers(spark, root).bronze.select("ingest_seq", "room_type", "room_capacity",
                                             "occupancy_pct", "ac_status")


def bronze_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Alert level and warning details per reading."""
    return layers(spark, root).bronze.select("ingest_seq", "alert_status", "alert_details")


def clinical_comfort(spark: SparkSession, root: str) -> DataFrame:
    """Device-side comfort label per reading."""
    return layers(spark, root).bronze.select("ingest_seq", "thermal_comfort")


def setpoint_efficiency(spark: SparkSession, root: str) -> DataFrame:
    """Set-point efficiency score per reading (needs no room attributes)."""
    configure(spark)
    df = B.clean_measures(load_readings(spark, root))
    return df.select("ingest_seq", R.efficiency_setpoint().alias("energy_efficiency"))


def clamp_measures(spark: SparkSession, root: str) -> DataFrame:
    """Measures clipped into the simulator's ranges, per reading."""
    configure(spark)
    df = B.clamp(B.attach_rooms_asof(B.clean_measures(load_readings(spark, root)),
                                     load_rooms(spark, root)))
    return df.select("ingest_seq", "temperature", "humidity", "co2_ppm", "occupancy_count")


def event_envelope(spark: SparkSession, root: str) -> DataFrame:
    """Landed readings wrapped as producer events."""
    configure(spark)
    return E.event_envelope(load_readings(spark, root))


# Silver ---------------------------------------------------------------------------------

def build_silver(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land silver (Snappy Parquet by ``date``) with a one-row report of the duplicate
    rows its first step removed; return silver read back."""
    ly = layers(spark, root)
    base = _out(spark, out, "silver")
    path = S.land_silver(ly.silver, os.path.join(base, "silver"))
    report = (ly.bronze.groupBy("sensor_id", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
              .agg(F.sum("_n").cast("long").alias("bronze_rows"),
                   F.sum(F.col("_n") - 1).cast("long").alias("duplicates_removed")))
    sinks.write_parquet(report.coalesce(1), os.path.join(base, "dedup_report"))
    return readers.read_parquet(spark, path).select(*schemas.SILVER_COLUMNS)


def dedup_first_readings(spark: SparkSession, root: str) -> DataFrame:
    """First landed copy per room and measurement time."""
    configure(spark)
    return S.dedup_first(load_readings(spark, root), ["room_id", "timestamp"])


def valid_range_readings(spark: SparkSession, root: str) -> DataFrame:
    """Readings inside the valid sensor ranges."""
    configure(spark)
    return S.filter_valid_ranges(load_readings(spark, root))


def silver_labels(spark: SparkSession, root: str) -> DataFrame:
    """Silver comfort, air quality and AC efficiency per reading."""
    df = S.silver_labels(layers(spark, root).bronze)
    return df.select("ingest_seq", "thermal_comfort", "air_quality", "energy_efficiency")


def hot_readings(spark: SparkSession, root: str, threshold: float = A.HOT_THRESHOLD) -> DataFrame:
    """Landed readings hotter than ``threshold``."""
    configure(spark)
    return A.hot_readings(load_readings(spark, root), threshold)


def room_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-room means over all landed readings."""
    configure(spark)
    return A.room_means(load_readings(spark, root))


def describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Exact descriptive statistics of the five measures."""
    configure(spark)
    return describe_columns(load_readings(spark, root), MEASURES)


def approx_describe_measures(spark: SparkSession, root: str) -> DataFrame:
    """Descriptive statistics with sketch-based quartiles."""
    configure(spark)
    return describe_columns(load_readings(spark, root), MEASURES, approx=True)


# Gold -----------------------------------------------------------------------------------

def build_dim_room(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land and return the room dimension."""
    path = G.land_dimension(layers(spark, root).dim_room, _out(spark, out, "dim_room"))
    return readers.read_parquet(spark, path)


def build_dim_time(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land and return the time dimension."""
    path = G.land_dimension(layers(spark, root).dim_time, _out(spark, out, "dim_time"))
    return readers.read_parquet(spark, path)


def build_fact_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land dim_room, then the fact table by ``partition_date``; return the fact."""
    ly = layers(spark, root)
    base = _out(spark, out, "gold")
    G.land_dimension(ly.dim_room, os.path.join(base, "dim_room"))
    path = G.land_fact(ly.fact, os.path.join(base, "fact_sensor_readings"))
    return readers.read_parquet(spark, path).select(*G.FACT_COLUMNS)


def build_summary_hourly(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land and return the hourly per-room summary."""
    path = G.land_dimension(layers(spark, root).summary_hourly,
                            _out(spark, out, "summary_hourly"))
    return readers.read_parquet(spark, path)


def daily_summary(spark: SparkSession, root: str) -> DataFrame:
    """Daily per-room statistics."""
    return G.daily_summary(layers(spark, root).keyed)


def weekly_summary(spark: SparkSession, root: str) -> DataFrame:
    """Weekly per-room statistics."""
    return G.weekly_summary(layers(spark, root).keyed)


def building_reports(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store each day's results per building and measure by date, and report days, weeks and the whole
    span from them."""
    path = os.path.join(_out(spark, out, "building_reports"), "daily_results")
    sinks.write_partitioned(P.daily_results(layers(spark, root).silver), path, "date")
    return P.building_reports(readers.read_parquet(spark, path))


def ac_schedule_plan(spark: SparkSession, root: str) -> DataFrame:
    """The hours of each weekday in which each room has usually needed its air conditioner."""
    return P.cooling_schedule(layers(spark, root).silver)


def sensor_agreement(spark: SparkSession, root: str) -> DataFrame:
    """How far each room's live events are from its logged readings of the same minutes."""
    configure(spark)
    readings = S.filter_valid_ranges(S.dedup_first(load_readings(spark, root), ["room_id", "timestamp"]))
    return P.sensor_agreement(readings, S.filter_valid_ranges(E.dedup_event_log(load_room_events(spark, root))))


def batch_layer_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run every batch layer in order, writing each, and report row counts per layer."""
    ly = layers(spark, root)
    base = _out(spark, out, "warehouse")
    ly.land(base)
    counts = [(name, getattr(ly, attr)) for name, attr in
              [("bronze", "bronze"), ("silver", "silver"), ("dim_room", "dim_room"),
               ("dim_time", "dim_time"), ("dim_alert", "dim_alert"),
               ("fact_sensor_readings", "fact"), ("summary_hourly", "summary_hourly")]]
    parts = [df.agg(F.lit(name).alias("layer"), F.count(F.lit(1)).alias("row_count"))
             for name, df in counts]
    # Rows beyond the first per (sensor_id, timestamp): one combining aggregate per key.
    dup = (ly.bronze.groupBy("sensor_id", "timestamp").agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.lit("duplicates_removed").alias("layer"),
                F.sum(F.col("_n") - 1).cast("long").alias("row_count")))
    out_df = parts[0]
    for p in parts[1:] + [dup]:
        out_df = out_df.unionByName(p)
    return out_df


def building_climate(spark: SparkSession, root: str, out: str | None = None,
                     warehouse: str | None = None) -> DataFrame:
    """Query 1, saved as CSV with a header."""
    ly = layers(spark, root, warehouse)
    return _save_report(A.building_climate(ly.fact, ly.dim_room).coalesce(1), _out(spark, out, "query1"))


def hot_rooms(spark: SparkSession, root: str, out: str | None = None,
              warehouse: str | None = None) -> DataFrame:
    """Query 2 (all rows), saved as CSV with a header."""
    ly = layers(spark, root, warehouse)
    return _save_report(A.hot_rooms(ly.fact, ly.dim_room), _out(spark, out, "query2"))


def top_hot_rooms(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """The ten rooms with most readings above 28 °C."""
    ly = layers(spark, root, warehouse)
    return A.top_hot_rooms(ly.fact, ly.dim_room)


def trailing_day_readings(spark: SparkSession, root: str,
                          warehouse: str | None = None) -> DataFrame:
    """Fact readings of the last 24 hours of data."""
    return A.trailing_day_readings(layers(spark, root, warehouse).fact)


def hourly_trend(spark: SparkSession, root: str, out: str | None = None,
                 warehouse: str | None = None) -> DataFrame:
    """Query 3, saved as CSV with a header."""
    return _save_report(A.hourly_trend(layers(spark, root, warehouse).fact).coalesce(1),
                        _out(spark, out, "query3"))


def efficiency_by_room_type(spark: SparkSession, root: str,
                            warehouse: str | None = None) -> DataFrame:
    """Query 4."""
    ly = layers(spark, root, warehouse)
    return A.efficiency_by_room_type(ly.fact, ly.dim_room)


def daily_alert_counts(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Warnings and critical alerts per building and day."""
    ly = layers(spark, root, warehouse)
    return A.daily_alert_counts(ly.fact, ly.dim_room)


def incremental_warehouse_load(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the readings day by day, by the date they landed, into the warehouse stored at ``out``,
    and save the four reports after every load. Returns the climate per building after each load."""
    warehouse = _loaded(spark, root, _out(spark, out, "daily_warehouse"), reports=True)
    return warehouse.climate_by_load()


def hourly_summary_changes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the readings day by day, and return which hourly summaries each load added or changed."""
    return _loaded(spark, root, _out(spark, out, "daily_warehouse"), reports=False).changes()


def _loaded(spark: SparkSession, root: str, path: str, reports: bool) -> Warehouse:
    configure(spark)
    warehouse = Warehouse(load_readings(spark, root), load_rooms(spark, root), path)
    warehouse.load_all(reports)
    return warehouse


def building_mean_temperature(spark: SparkSession, root: str) -> DataFrame:
    """Unrounded mean temperature per building over bronze."""
    return A.building_mean_temperature(layers(spark, root).bronze)


def _save_report(df: DataFrame, path: str) -> DataFrame:
    """Write a query result as CSV with a header; return it read back with its schema."""
    sinks.write_csv(df, path)
    return readers.read_csv(df.sparkSession, path, df.schema, multi_line=True)


def query_suite_run(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land the star schema, run the four queries over the stored tables, save each
    report as CSV and list the reports with their row counts."""
    ly = layers(spark, root)
    base = _out(spark, out, "query_suite")
    ly.land(os.path.join(base, "warehouse"))
    parts = []
    for name, query in A.QUERY_SUITE.items():
        df = query(ly.fact, ly.dim_room)
        path = os.path.join(base, "reports", name)
        saved = _save_report(df, path)
        parts.append(saved.agg(F.lit(name).alias("report"), F.lit(path).alias("path"),
                               F.count(F.lit(1)).alias("row_count")))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


# Dashboard ------------------------------------------------------------------------------

def dashboard_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Headline dashboard figures over bronze."""
    return D.dashboard_kpis(layers(spark, root).bronze)


def comfort_distribution(spark: SparkSession, root: str) -> DataFrame:
    """Clinical comfort label counts and shares."""
    return D.comfort_distribution(layers(spark, root).bronze)


def room_hour_heatmap(spark: SparkSession, root: str) -> DataFrame:
    """Mean temperature per room and hour of day."""
    return D.room_hour_heatmap(layers(spark, root).bronze)


def distinct_buildings(spark: SparkSession, root: str) -> DataFrame:
    """Building filter choices."""
    return D.distinct_buildings(layers(spark, root).bronze)


def building_readings(spark: SparkSession, root: str,
                      buildings: Sequence[str] = DEFAULT_BUILDINGS) -> DataFrame:
    """Bronze readings of the selected buildings."""
    return D.building_readings(layers(spark, root).bronze, buildings)


def temperature_series(spark: SparkSession, root: str,
                       buildings: Sequence[str] = DEFAULT_BUILDINGS) -> DataFrame:
    """Trend-chart points of the selected buildings."""
    return D.temperature_series(layers(spark, root).bronze, buildings)


def export_filtered_readings(spark: SparkSession, root: str,
                             buildings: Sequence[str] = DEFAULT_BUILDINGS,
                             out: str | None = None) -> DataFrame:
    """CSV export of the selected buildings' bronze rows, read back."""
    df = D.export_filtered_readings(layers(spark, root).bronze, buildings,
                                    _out(spark, out, "export"))
    return df.select("ingest_seq", "sensor_id", "timestamp", "room_id", "building", "temperature",
                     "humidity", "co2_ppm", "alert_status", "alert_details", "thermal_comfort",
                     "date_str")


def selected_buildings_dashboard(spark: SparkSession, root: str,
                                 buildings: Sequence[str] = DEFAULT_BUILDINGS) -> DataFrame:
    """Every figure of the dashboard for the selected buildings, one row each."""
    return D.selected_dashboard(layers(spark, root).bronze, buildings)


def preview_rows(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """First bronze rows in landing order."""
    df = D.preview_rows(layers(spark, root).bronze, n)
    return df.select("row_number", "ingest_seq", "sensor_id", "timestamp", "room_id",
                     "temperature", "humidity", "co2_ppm", "alert_status")


def data_dictionary(spark: SparkSession, root: str, out: str | None = None,
                    descriptions: Sequence[str] = D.BRONZE_DESCRIPTIONS) -> DataFrame:
    """Data dictionary of bronze, written as CSV next to a totals file; returned read back."""
    bronze = layers(spark, root).bronze
    dictionary = D.data_dictionary(bronze, descriptions)
    base = _out(spark, out, "data_dictionary")
    sinks.write_csv(D.dictionary_totals(bronze).coalesce(1), os.path.join(base, "totals"))
    return _save_report(dictionary.coalesce(1), os.path.join(base, "dictionary"))


def dashboard_refresh(spark: SparkSession, root: str,
                      buildings: Sequence[str] = DEFAULT_BUILDINGS,
                      out: str | None = None) -> DataFrame:
    """Refresh every dashboard dataset for a building selection: KPIs, comfort shares,
    heatmap, means per room, trend points and the CSV export, all of the selected buildings
    only, each written as Parquet (the export as CSV). Bronze is landed once and read by all of them. Returns one row per dataset
    with its row count and location."""
    configure(spark)
    base = _out(spark, out, "dashboard")
    bronze_path = B.land_bronze(load_readings(spark, root), load_rooms(spark, root), os.path.join(base, "bronze"))
    bronze = readers.read_partitioned(spark, bronze_path, schemas.BRONZE)
    selected = D.filter_buildings(bronze, buildings)
    sets = {
        "kpis": D.dashboard_kpis(selected),
        "comfort_distribution": D.comfort_distribution(selected),
        "room_hour_heatmap": D.room_hour_heatmap(selected),
        "room_means": A.room_means(selected),
        "temperature_series": D.temperature_series(bronze, buildings),
    }
    parts = []
    for name, df in sets.items():
        path = sinks.write_parquet(df, os.path.join(base, name))
        parts.append(readers.read_parquet(spark, path).agg(
            F.lit(name).alias("dataset"), F.count(F.lit(1)).alias("row_count"),
            F.lit(path).alias("path")))
    export_path = os.path.join(base, "export")
    exported = D.export_filtered_readings(bronze, buildings, export_path)
    parts.append(exported.agg(F.lit("export").alias("dataset"),
                              F.count(F.lit(1)).alias("row_count"),
                              F.lit(export_path).alias("path")))
    out_df = parts[0]
    for p in parts[1:]:
        out_df = out_df.unionByName(p)
    return out_df


# Quality and repairs --------------------------------------------------------------------

def quarantine_readings(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write bronze rows that must not reach silver, with reasons, to their own table and
    the clean rows to another; return the quarantined rows read back."""
    configure(spark)
    readings = load_readings(spark, root).withColumn("_uid", F.monotonically_increasing_id())
    bronze = B.build_bronze(readings, load_rooms(spark, root), extra=("_uid",))
    base = _out(spark, out, "quarantine")
    bad = sinks.write_parquet(Q.quarantine(bronze), os.path.join(base, "quarantine"))
    sinks.write_parquet(Q.clean_rows(bronze).drop("_uid"), os.path.join(base, "clean"))
    return readers.read_parquet(spark, bad)


def quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Quality checks over bronze."""
    return Q.quality_report(layers(spark, root).bronze)


def _first_readings(spark: SparkSession, root: str) -> DataFrame:
    configure(spark)
    return B.clean_measures(S.dedup_first(load_readings(spark, root), ["room_id", "timestamp"]))


def impute_median(spark: SparkSession, root: str) -> DataFrame:
    """Missing temperature and humidity filled with the room's median."""
    readings, columns = _first_readings(spark, root), ["temperature", "humidity"]
    path = sinks.write_parquet(series.medians(readings, columns), work_dir(spark, "medians"))
    df = series.impute_median(readings, columns, known=readers.read_parquet(spark, path))
    return df.select("ingest_seq", "room_id", "timestamp", "temperature", "humidity",
                     "temperature_imputed", "humidity_imputed")


def fill_forward(spark: SparkSession, root: str) -> DataFrame:
    """Last known temperature, humidity and CO2 carried forward per room."""
    df = _first_readings(spark, root).select("room_id", "timestamp", "temperature", "humidity",
                                             "co2_ppm")
    return series.fill_forward(df, ["temperature", "humidity", "co2_ppm"])


def interpolate_gaps(spark: SparkSession, root: str, max_gap_minutes: float = 30.0) -> DataFrame:
    """Short runs of missing temperature and humidity interpolated in time."""
    df = _first_readings(spark, root).select("room_id", "timestamp", "temperature", "humidity")
    return series.interpolate_gaps(df, ["temperature", "humidity"], max_gap_minutes)


def detect_gaps(spark: SparkSession, root: str, minutes: float = 5.0) -> DataFrame:
    """Gaps of ``minutes`` or more between a sensor's consecutive silver readings."""
    return series.detect_gaps(layers(spark, root).silver, minutes)


# Maintenance ----------------------------------------------------------------------------

def apply_retention(spark: SparkSession, root: str, as_of: dt.date = RETENTION_AS_OF) -> DataFrame:
    """Rows kept and removed per layer under the retention periods."""
    ly = layers(spark, root)
    return M.retention_report({
        "raw": (ly.readings, F.to_date("timestamp")),
        "bronze": (ly.bronze, F.to_date("date_str")),
        "silver": (ly.silver, F.col("date")),
        "gold": (ly.fact, F.col("partition_date")),
    }, as_of)


def late_data_dates(spark: SparkSession, root: str) -> DataFrame:
    """Dates touched by readings that landed over an hour late."""
    configure(spark)
    return M.late_data_dates(load_readings(spark, root))


def partition_skew(spark: SparkSession, root: str, warehouse: str | None = None) -> DataFrame:
    """Fact rows per partition date and their ratio to the mean."""
    return M.partition_skew(layers(spark, root, warehouse).fact)


def upsert_dim_room(spark: SparkSession, root: str, cutoff: dt.datetime = LATE_CUTOFF,
                    out: str | None = None) -> DataFrame:
    """Add the rooms seen in silver over all readings to the stored dim_room, and return the
    table as stored. Where ``out`` holds none yet, it is first built from the readings landed
    by ``cutoff``."""
    configure(spark)
    readings, rooms = load_readings(spark, root), load_rooms(spark, root)
    path = os.path.join(_out(spark, out, "dim_room_upsert"), "dim_room")
    if not readers.exists(spark, os.path.join(path, "_SUCCESS")):
        on_time = readings.where(F.col("received_at") <= F.lit(cutoff))
        G.land_dimension(Layers(on_time, rooms).dim_room, path)
    return G.merge_dim_room(path, Layers(readings, rooms).silver)


def reprocess_late_dates(spark: SparkSession, root: str, cutoff: dt.datetime = LATE_CUTOFF,
                         out: str | None = None) -> DataFrame:
    """Rebuild stored silver, fact and hourly summary only for the dates that rows received
    after ``cutoff`` touched; new rooms join the stored dimension. Where ``out`` holds no
    layers yet, they are first landed from the readings received by then. Returns the rebuilt
    fact partitions."""
    configure(spark)
    return rebuild_late_dates(load_readings(spark, root), load_rooms(spark, root), cutoff,
                              _out(spark, out, "reprocess"))


# Event log ------------------------------------------------------------------------------

def dedup_event_log(spark: SparkSession, root: str) -> DataFrame:
    """One row per event, its first delivery."""
    configure(spark)
    return E.dedup_event_log(load_room_events(spark, root))


def event_room_means(spark: SparkSession, root: str) -> DataFrame:
    """Per-room means over the whole event log."""
    configure(spark)
    return E.event_room_means(load_room_events(spark, root))


def approx_daily_event_rooms(spark: SparkSession, root: str) -> DataFrame:
    """Approximate distinct rooms per day, exact event counts."""
    configure(spark)
    return E.approx_daily_event_rooms(load_room_events(spark, root))


def merge_stream_into_bronze(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land bronze, append the deduplicated stream events whose sensor and minute it
    lacks (columns that either side's files lack are null), and return the merged view:
    one row per sensor and timestamp, batch rows winning. Rerunning lands the same batch
    partitions and appends the same stream rows once."""
    configure(spark)
    rooms = load_rooms(spark, root)
    path = os.path.join(_out(spark, out, "bronze_merged"), "bronze")
    B.land_bronze(load_readings(spark, root), rooms, path, extra=("received_at",))
    stored = readers.read_partitioned(spark, path, E.MERGED_BRONZE)
    extra = E.stream_rows_to_append(stored, load_room_events(spark, root), rooms)
    staged = sinks.write_parquet(extra, os.path.join(os.path.dirname(path), "append_staging"))
    (readers.read_parquet(spark, staged).write.mode("append").partitionBy("date_str")
     .option("compression", "snappy").parquet(path))
    return E.merged_view(readers.read_partitioned(spark, path, E.MERGED_BRONZE))


def room_status_board(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Current state of every catalogue room from readings and live events together."""
    base = _out(spark, out, "status_board")
    states = E.room_states(merge_stream_into_bronze(spark, root, base))
    stored = readers.read_parquet(spark, sinks.write_parquet(states, os.path.join(base, "room_states")))
    return E.status_board(stored, load_rooms(spark, root))


def land_multi_format(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land bronze as CSV, JSON arrays, Parquet and partitioned Parquet."""
    return land_formats(layers(spark, root).bronze, _out(spark, out, "landing"))[1]


def storage_footprint(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """On-disk size of each landed format against CSV."""
    paths, _ = land_formats(layers(spark, root).bronze, _out(spark, out, "landing"))
    return format_sizes(spark, paths)


def scan_bronze_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bronze landed by ``date_str`` and read back with the partition column as text."""
    configure(spark)
    path = B.land_bronze(load_readings(spark, root), load_rooms(spark, root), _out(spark, out, "bronze"))
    df = readers.read_partitioned(spark, path, schemas.BRONZE)
    return df.select("ingest_seq", "sensor_id", "timestamp", "room_id", "temperature",
                     "alert_status", "date", "date_str")


# Streams --------------------------------------------------------------------------------

def _stream_dirs(spark: SparkSession, out: str | None, name: str) -> tuple[str, str]:
    base = _out(spark, out, name)
    return os.path.join(base, "output"), os.path.join(base, "checkpoint")


def stream_enrich_events(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Run the enrichment stream over the event log to the end of its input; return the
    appended JSON Lines log."""
    configure(spark)
    log_path, ckpt = _stream_dirs(spark, out, "event_log")
    run_available(start_enrichment(spark, table_path(root, "room_events"), log_path, ckpt))
    return read_event_log(spark, log_path)


def event_log_summary(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Totals over the enriched event log, read from its JSON Lines files."""
    return E.event_log_summary(stream_enrich_events(spark, root, out))


def stream_land_bronze(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Land readings as bronze with a stream; return the landed rows."""
    configure(spark)
    bronze_path, ckpt = _stream_dirs(spark, out, "bronze_stream")
    run_available(start_bronze_landing(spark, table_path(root, "readings"),
                                       load_rooms(spark, root), bronze_path, ckpt))
    df = readers.read_partitioned(spark, bronze_path, schemas.BRONZE)
    return df.select("ingest_seq", "sensor_id", "timestamp", "room_id", "building", "room_type",
                     "temperature", "humidity", "co2_ppm", "occupancy_pct", "ac_status",
                     "alert_status", "thermal_comfort", "energy_efficiency", "date_str")


def stream_count_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summarise the event stream in windows of ten events per run and room; flush the
    partial windows at the end of input; return every window summary written."""
    configure(spark)
    base = _out(spark, out, "count_windows")
    writer = CountWindowWriter(spark, os.path.join(base, "state"), os.path.join(base, "windows"))
    events = read_stream(spark, table_path(root, "room_events"), schemas.ROOM_EVENTS)
    run_available(start_count_windows(spark, events, writer, os.path.join(base, "checkpoint")))
    writer.flush()
    return writer.read()


def live_alert_notifications(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Follow the event stream and notify once when a room goes into alert and once when it
    recovers; return all notifications. A restart on the same ``out`` goes on where it stopped."""
    configure(spark)
    base = _out(spark, out, "alerts")
    notifier = AlertNotifier(spark, os.path.join(base, "state"), os.path.join(base, "notifications"))
    events = read_stream(spark, table_path(root, "room_events"), schemas.ROOM_EVENTS)
    run_available(start_alerts(events, notifier, os.path.join(base, "checkpoint")))
    return notifier.read()


def stream_time_windows(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Summarise the event stream in ten-minute windows per room; windows still open
    when the input ends are completed from the same rules; return all windows."""
    configure(spark)
    sink, ckpt = _stream_dirs(spark, out, "time_windows")
    source = table_path(root, "room_events")
    events = read_stream(spark, source, schemas.ROOM_EVENTS)
    query = (T.streaming_time_windows(events).writeStream.format("parquet")
             .option("checkpointLocation", ckpt).outputMode("append")
             .trigger(availableNow=True).start(sink))
    run_available(query)
    # Windows are emitted in the order they close, so the stored ones tell which are left,
    # also after a restart without new input.
    emitted = readers.read_parquet(spark, sink) if readers.exists(spark, f"{sink}/_spark_metadata") else None
    closed = emitted.agg(F.max("close_at")).first()[0] if emitted is not None else None
    rest = T.remaining_windows(load_room_events(spark, root), closed)
    if emitted is None:
        return rest
    return emitted.select(*T.SUMMARY_COLUMNS).unionByName(rest)


def predictive_alerts(spark: SparkSession, root: str) -> DataFrame:
    """Projected alert status per room one hour past its newest clean reading."""
    return forecast_alerts(layers(spark, root).silver)


def alert_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Stretches of consecutive alert readings per sensor in silver."""
    return Q.alert_episodes(layers(spark, root).silver)


def event_building_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Event-log totals per building, producer spellings folded onto the catalogue's."""
    configure(spark)
    return E.event_building_rollup(load_room_events(spark, root), load_rooms(spark, root))
