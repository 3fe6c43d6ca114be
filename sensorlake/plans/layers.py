"""The batch layers over one input, composed lazily: bronze → silver → dim_room → fact.

Each property is a DataFrame plan; nothing runs until an action. ``land`` writes every
layer in dependency order (a failed layer raises and stops the later ones) and swaps the
plans for scans of what was written; ``use`` reads the tables of an earlier run instead.
"""

from __future__ import annotations

import os
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake import schemas
from sensorlake.plans import bronze as B
from sensorlake.plans import gold as G
from sensorlake.plans import silver as S
from sensorlake.sources.readers import read_parquet, read_partitioned
from sensorlake.sources.sinks import write_parquet

#: The layers in dependency order, and the folder that each is landed in.
TABLES = {"bronze": "bronze", "silver": "silver", "dim_room": "dim_room", "dim_time": "dim_time",
          "dim_alert": "dim_alert", "fact": "fact_sensor_readings", "summary_hourly": "summary_hourly"}


class Layers:
    """Bronze, silver and gold plans over ``readings`` and ``rooms``."""

    def __init__(self, readings: DataFrame, rooms: DataFrame, processed_at: Column | None = None,
                 stage_dir: str | None = None):
        self.readings = readings
        self.rooms = rooms
        self.measured = readings.select(*B.MEASURED)
        # The run's stamp defaults to its as-of time, the latest arrival in the input:
        # one value per run, and the same value when the same input is processed again,
        # so reruns leave identical tables.
        self.processed_at = (processed_at if processed_at is not None
                             else readings.select(F.max("received_at")).scalar())
        self.stage_dir = stage_dir
        self.spark = readings.sparkSession

    @cached_property
    def bronze(self) -> DataFrame:
        return B.build_bronze(self.readings, self.rooms)

    @cached_property
    def silver(self) -> DataFrame:
        """Stays a plan, so that a query computes only the columns it asks for. First copies are
        found among the measured columns of bronze, and get their room's attributes and labels after
        that, so that only measured columns are shuffled. A room has one sensor."""
        first = S.first_copies(self.measured, ["room_id", "timestamp"])
        return S.clean_first_copies(B.build_bronze(first, self.rooms), self.processed_at)

    @cached_property
    def dim_room(self) -> DataFrame:
        """With a ``stage_dir``, written there and read back: Spark then knows how small it is,
        and joins it without shuffling silver."""
        rooms = G.build_dim_room(self.silver)
        if not self.stage_dir:
            return rooms
        return read_parquet(self.spark, write_parquet(rooms, os.path.join(self.stage_dir, "dim_room")))

    @cached_property
    def dim_time(self) -> DataFrame:
        return G.build_dim_time(self.silver)

    @cached_property
    def dim_alert(self) -> DataFrame:
        return G.build_dim_alert(self.spark)

    @cached_property
    def keyed(self) -> DataFrame:
        return G.keyed_silver(self.silver, self.dim_room)

    @cached_property
    def fact(self) -> DataFrame:
        return G.build_fact_readings(self.silver, self.dim_room)

    @cached_property
    def summary_hourly(self) -> DataFrame:
        return G.build_summary_hourly(self.keyed)

    def use(self, root: str, *names: str) -> None:
        """Read the named layers, or all, from the tables that ``land`` wrote below ``root``.
        Layers after them are planned anew on top."""
        names = names or tuple(TABLES)
        order = list(TABLES)
        for later in (*order[order.index(names[0]):], "keyed"):
            self.__dict__.pop(later, None)
        for name in names:
            path = os.path.join(root, TABLES[name])
            if name == "bronze":
                table = read_partitioned(self.spark, path, schemas.BRONZE)
                self.measured = table.select(*B.MEASURED)
            else:
                table = read_parquet(self.spark, path)
            columns = {"silver": schemas.SILVER_COLUMNS, "fact": G.FACT_COLUMNS}.get(name, table.columns)
            self.__dict__[name] = table.select(*columns)

    def land(self, root: str) -> dict[str, str]:
        """Write all layers below ``root`` in order and point the plans at the written
        tables."""
        self.stage_dir = None  # the landed room dimension serves the later layers
        writers = {"bronze": lambda _, path: B.land_bronze(self.readings, self.rooms, path),
                   "silver": S.land_silver, "fact": G.land_fact}
        for name, folder in TABLES.items():
            writers.get(name, G.land_dimension)(getattr(self, name), os.path.join(root, folder))
            self.use(root, name)
        return {folder: os.path.join(root, folder) for folder in TABLES.values()}
