"""Marked stretches of texts: their column type, and how jobs run over texts to find them."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sensorlake.llm.batches import bound_batches

#: (kind, start, end) in code points, the end exclusive.
Span = tuple[str, int, int]

SPAN_ARROW = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
ROWS = 512


def in_order(spans: list[Span], kinds: tuple[str, ...]) -> list[Span]:
    """By start, then by the order of ``kinds``."""
    return sorted(spans, key=lambda s: (s[1], kinds.index(s[0]), s[2]))


def find_spans(docs: DataFrame, finders: dict[str, Callable[[str], list[Span]]], id_col: str,
               text_col: str) -> DataFrame:
    """Per row: the id column, and a column of what each finder marks in its whole text."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for at in range(0, len(whole), ROWS):
                batch = whole.slice(at, ROWS)
                texts = [text or "" for text in batch["text"].to_pylist()]
                found = [pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find(text)]
                                   for text in texts], SPAN_ARROW) for find in finders.values()]
                yield pa.record_batch([batch["id"], *found], ["id", *finders])

    bound_batches(docs.sparkSession)
    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
            .mapInArrow(run, f"id {kind}" + "".join(
                f", {name} array<struct<kind: string, start: long, end: long>>" for name in finders))
            .withColumnRenamed("id", id_col))


def replace_spans(docs: DataFrame, find: Callable[[str], list[Span]], text_col: str) -> DataFrame:
    """``docs`` with each marked stretch replaced by its kind in brackets. Other columns and
    null texts stay as they are."""
    def replace(text: str | None) -> str | None:
        out, end = [], 0
        for kind, a, b in find(text or ""):
            if a >= end:
                out += [text[end:a], f"[{kind}]"]
            end = max(end, b)
        return "".join([*out, text[end:]]) if out else text

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            at = whole.schema.get_field_index(text_col)
            for row in range(0, len(whole), ROWS):
                batch = whole.slice(row, ROWS)
                texts = pa.array(map(replace, batch.column(at).to_pylist()), batch.schema.field(at).type)
                yield batch.set_column(at, batch.schema.field(at), texts)

    bound_batches(docs.sparkSession)
    return docs.mapInArrow(run, docs.schema)


def written(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def of_kinds(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s.kind.isin(*kinds))
