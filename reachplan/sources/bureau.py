"""Outreach lists delivered the way the bureau keeps them: its list names and its roster's own headers.

Spark takes column names that differ in case only for the same, and changes or refuses some
others. So a roster's values travel as one array here, and its headers as plain text beside it.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan import config
from reachplan.sources.inputs import CSV_HEADER_NAMES, ROSTER_COLUMNS, InputError
from reachplan.sources.outputs import CSV_READ_OPTIONS, CSV_WRITE_OPTIONS

READ_OPTIONS = CSV_READ_OPTIONS | {"emptyValue": ""}


def read_header(spark: SparkSession, path: str) -> list[str]:
    """The first row of a CSV file, or of a folder of such files, exactly as it is."""
    first = spark.read.options(**READ_OPTIONS | {"header": False}).csv(path).first()
    if first is None:
        raise InputError(f"{path} has no header")
    return [value or "" for value in first]


def read_fields(spark: SparkSession, path: str, header: list[str]) -> DataFrame:
    """The rows below the header, as one array ``fields`` in the header's order."""
    schema = ", ".join(f"c{i} string" for i in range(len(header)))
    rows = spark.read.options(**READ_OPTIONS).schema(schema).csv(path)
    return rows.select(F.array(*rows.columns).alias("fields"))


def read_roster(spark: SparkSession, path: str) -> tuple[DataFrame, list[str]]:
    """A roster file as (person_id, first_flag, fields), and its headers."""
    header = read_header(spark, path)
    names = [CSV_HEADER_NAMES.get(name, name) for name in header]
    missing = [name for name in ROSTER_COLUMNS if name not in names]
    if missing:
        raise InputError(f"invite_roster lacks required column(s): {', '.join(missing)}")
    keys = [F.col("fields")[names.index(name)].alias(name) for name in ROSTER_COLUMNS]
    return read_fields(spark, path, header).select(*keys, "fields"), header


def write_named_lists(assigned: DataFrame, header: list[str], out_dir: str) -> None:
    """Write the six lists under the bureau's names, each with ``header``, empty ones too.

    ``assigned`` are materialized roster rows with fields, list and state. The list of wrong
    numbers has the call code, ``state``, as its last column.
    """
    for name, title in config.BUREAU_LIST_NAMES.items():
        extra = ["state"] if name == "unreachable" else []
        text = io.StringIO()
        csv.writer(text, lineterminator="").writerow(header + extra)
        columns = [F.col("fields")[i].alias(f"c{i}") for i in range(len(header))] + [F.col(c) for c in extra]
        options = {key: str(value).lower() if isinstance(value, bool) else value for key, value in CSV_WRITE_OPTIONS.items()}
        lines = assigned.where(F.col("list") == name).select(F.to_csv(F.struct(*columns), options).alias("value"))
        with_header = lines.mapInArrow(_header_first(text.getvalue()), "value string")
        with_header.write.mode("overwrite").text(f"{out_dir}/{title}")


def _header_first(header: str):
    """Puts the header before the rows of each file; without any rows, one file has it alone."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        head, started = pa.RecordBatch.from_pydict({"value": [header]}), False
        for batch in batches:
            if len(batch) and not started:
                started = True
                yield head
            yield batch
        if not started and TaskContext.get().partitionId() == 0:
            yield head

    return add


def read_named_lists(spark: SparkSession, out_dir: str) -> DataFrame:
    """Every row of the delivered lists: file, header and values, empty fields as null."""
    found = []
    for title in config.BUREAU_LIST_NAMES.values():
        header = read_header(spark, f"{out_dir}/{title}")
        rows = read_fields(spark, f"{out_dir}/{title}", header)
        found.append(rows.select(
            F.lit(title).alias("file"), F.array(*map(F.lit, header)).alias("header"),
            F.transform("fields", lambda value: F.nullif(value, F.lit(""))).alias("values"),
        ))
    return reduce(DataFrame.union, found)
