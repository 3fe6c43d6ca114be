"""Landing of sensor records whose form changes with updates of the devices.

A device sends JSON records. An update may add fields or write a value in another way, for
instance as text with a decimal comma. Each form is declared with the time from which it holds.
A landing keeps its records as they were sent, reads each by its form, and adds it to one table
that has the columns of all forms. Values that can't be read are null, and named in ``bad_fields``.
"""

from __future__ import annotations

import datetime as dt
import os
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType

from sensorlake.schemas import ISO_TS_FORMAT
from sensorlake.sources import readers, sinks

#: What ``bad_fields`` names if the text isn't a JSON object at all.
WHOLE = "record"
# NaN isn't a reading: as a value of a numeric field it counts as unreadable.
_JSON = {"mode": "PERMISSIVE", "timestampFormat": ISO_TS_FORMAT, "allowNonNumericNumbers": "false"}
_NUMBER = r"^[+-]?[0-9]+([.,][0-9]+)?([eE][+-]?[0-9]+)?$"


@dataclass(frozen=True)
class Form:
    """The fields of records received from ``since`` on; those in ``comma_text`` are sent as text
    with a decimal comma. The first form has no ``since``."""

    version: int
    fields: StructType
    since: dt.datetime | None = None
    comma_text: tuple[str, ...] = ()


def table_schema(forms: Sequence[Form]) -> StructType:
    """The columns of all forms in order of appearance, the form's number and the unreadable fields."""
    fields = {f.name: f for form in forms for f in form.fields.fields}
    return StructType([*fields.values(), StructField("schema_version", LongType()),
                       StructField("bad_fields", StringType())])


def _version(text: Column, forms: Sequence[Form]) -> Column:
    """The number of the form that held when the record was received. A record without a readable
    time of receipt is taken for the newest form."""
    received = F.from_json(text, "received_at timestamp", _JSON)["received_at"]
    out = F.lit(forms[-1].version)
    for form, later in zip(reversed(forms[:-1]), reversed(forms[1:]), strict=True):
        out = F.when(received < F.lit(later.since), form.version).otherwise(out)
    return out.cast("long")


def read_form(records: DataFrame, form: Form) -> DataFrame:
    """Columns of a form from the texts in ``value``, with ``bad_fields``: the fields that were sent
    but can't be read, in the form's order, joined by commas, or null."""
    sent_as = StructType([StructField(f.name, StringType() if f.name in form.comma_text else f.dataType)
                          for f in form.fields.fields])
    rows = records.select("value", F.from_json("value", sent_as, _JSON).alias("r"))
    values, bad = {}, []
    for f in form.fields.fields:
        value = F.col("r")[f.name]
        if f.name in form.comma_text:
            value = F.when(value.rlike(_NUMBER), F.replace(value, F.lit(","), F.lit("."))).try_cast(f.dataType)
        if isinstance(f.dataType, DoubleType):  # digits beyond the range of doubles
            value = F.when(F.abs(value) < float("inf"), value)
        values[f.name] = value
        sent = F.get_json_object("value", f"$.{f.name}").isNotNull()
        bad.append(F.when(value.isNull() & sent, F.lit(f.name)))  # the text is searched for missing values only
    named = F.array_compact(F.array(*bad))
    # Only an object has fields to look at.
    whole = F.coalesce(F.ltrim("value").startswith("{"), F.lit(False)) & F.try_parse_json("value").isNotNull()
    return rows.select(*[v.alias(name) for name, v in values.items()],
                       F.when(~whole, F.lit(WHOLE)).when(F.size(named) > 0, F.array_join(named, ",")).alias("bad_fields"))


def land_records(spark: SparkSession, records: DataFrame, forms: Sequence[Form], base: str, landing: str) -> DataFrame:
    """Add one landing of records, a JSON text each in ``value``, to the tables below ``base``; returns
    the whole table.

    ``sent`` keeps the texts, ``records`` one row per text, and ``quarantine`` a copy of the rows with
    unreadable fields. Each landing has folders of its own, named by ``landing``, so a repeated
    landing replaces itself and rows of earlier ones aren't rewritten when a form adds columns.
    """
    folder = f"landing={landing}"
    sent = os.path.join(base, "sent", folder)
    sinks.write_parquet(records.select("value", _version(F.col("value"), forms).alias("schema_version")), sent)
    kept = spark.read.schema("value string, schema_version long").parquet(sent)
    schema = table_schema(forms)
    table = None
    for form in forms:
        rows = read_form(kept.where(F.col("schema_version") == form.version), form)
        rows = rows.withColumn("schema_version", F.lit(form.version).cast("long"))
        table = rows if table is None else table.unionByName(rows, allowMissingColumns=True)
    target = os.path.join(base, "records", folder)
    sinks.write_parquet(table.select(*schema.names), target)
    bad = readers.read_parquet(spark, target, schema).where(F.col("bad_fields").isNotNull())
    sinks.write_parquet(bad, os.path.join(base, "quarantine", folder))
    return read_records(spark, forms, base)


def read_records(spark: SparkSession, forms: Sequence[Form], base: str, table: str = "records") -> DataFrame:
    """All landings of ``records`` or ``quarantine``. Columns that an earlier landing lacks are null."""
    schema = table_schema(forms)
    return readers.read_parquet(spark, os.path.join(base, table), schema).select(*schema.names)
