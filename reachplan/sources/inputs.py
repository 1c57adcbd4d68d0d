"""Read and validate the four raw inputs of an outreach round.

The inputs are a screening history, a socio-economic status table, an
invitation-call history and the roster of people to invite this round. They
arrive as Parquet tables with English column names, or as headed CSV files as
the bureau exports them (Chinese headers are mapped to the same names). Every
column is read as given and cast explicitly; nothing is cleaned here.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.functions.columns import quoted

# Required columns of each input, with their types after reading.
SCREENING_COLUMNS = {
    "person_id": "string",
    "age": "int",
    "address": "string",
    "exam_date": "string",
    "result": "int",
}
SOCIO_COLUMNS = {"person_id": "string", "edu": "int", "eco": "int"}
CALL_COLUMNS = {
    "person_id": "string",
    "area": "string",
    "invite_items": "string",
    "trace_time": "string",
    "state": "string",
}
ROSTER_COLUMNS = {"person_id": "string", "first_flag": "string"}

# Headers of the bureau's CSV exports and the column names used here. The
# district header comes in two spellings.
CSV_HEADER_NAMES = {
    "ID": "person_id",
    "年齡": "age",
    "現住行政區": "address",
    "現住地行政區": "address",
    "篩檢日期": "exam_date",
    "篩檢結果": "result",
    "EDUCATION": "edu",
    "ECONMIC": "eco",
    "未篩含首篩名單": "first_flag",
}

TABLE_NAMES = ("screenings", "socio_status", "invite_calls", "invite_roster")
# Tables with free text in some column.
FREE_TEXT = ("screenings", "invite_roster")
REQUIRED = {
    "screenings": SCREENING_COLUMNS,
    "socio_status": SOCIO_COLUMNS,
    "invite_calls": CALL_COLUMNS,
    "invite_roster": ROSTER_COLUMNS,
}


class InputError(ValueError):
    """An input is missing or lacks a required column."""


@dataclass(frozen=True)
class OutreachInputs:
    """The four raw inputs of one outreach round."""

    screenings: DataFrame
    socio_status: DataFrame
    invite_calls: DataFrame
    invite_roster: DataFrame

    def table(self, name: str) -> DataFrame:
        """The input with the given table name."""
        return getattr(self, name)


class FolderInputs:
    """The Parquet inputs of one folder, each read and checked when a job first needs it."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark, self.folder = spark, folder.rstrip("/")

    def table(self, name: str) -> DataFrame:
        """The input with the given table name."""
        return getattr(self, name)

    def _read(self, name: str) -> DataFrame:
        return conform_table(self.spark.read.parquet(f"{self.folder}/{name}.parquet"), name)

    @cached_property
    def screenings(self) -> DataFrame:
        """The screening history."""
        return self._read("screenings")

    @cached_property
    def socio_status(self) -> DataFrame:
        """Education and economic status."""
        return self._read("socio_status")

    @cached_property
    def invite_calls(self) -> DataFrame:
        """The invitation calls."""
        return self._read("invite_calls")

    @cached_property
    def invite_roster(self) -> DataFrame:
        """The persons to invite in this round."""
        return self._read("invite_roster")


def _typed(df: DataFrame, name: str, keep_extra: bool) -> DataFrame:
    required = REQUIRED[name]
    missing = [c for c in required if c not in df.columns]
    if missing:
        raise InputError(f"{name} lacks required column(s): {', '.join(missing)}")
    cols: list[Column] = []
    for col, dtype in required.items():
        c = F.col(col)
        if dict(df.dtypes)[col] != dtype:
            c = c.try_cast(dtype) if dtype != "string" else c.cast("string")
        cols.append(c.alias(col))
    if keep_extra:
        cols += [F.col(quoted(c)).cast("string").alias(c) for c in df.columns if c not in required]
    return df.select(*cols)


def _rename_headers(df: DataFrame) -> DataFrame:
    """English column names; where two headers mean one column, the first filled one counts."""
    sources: dict[str, list[str]] = {}
    for c in df.columns:
        sources.setdefault(CSV_HEADER_NAMES.get(c, c), []).append(c)
    return df.select(
        *[F.coalesce(*[F.col(quoted(c)) for c in own]).alias(name) for name, own in sources.items()]
    )


def conform_table(df: DataFrame, name: str) -> DataFrame:
    """One input with its columns checked and typed; extra roster columns are kept."""
    return _typed(_rename_headers(df), name, keep_extra=name == "invite_roster")


def conform(tables: dict[str, DataFrame]) -> OutreachInputs:
    """Check and type the four inputs; extra roster columns are kept."""
    absent = [t for t in TABLE_NAMES if tables.get(t) is None]
    if absent:
        raise InputError(f"missing input(s): {', '.join(absent)}")
    return OutreachInputs(
        **{name: conform_table(tables[name], name) for name in TABLE_NAMES}
    )


def read_inputs(
    spark: SparkSession,
    screenings: str,
    socio_status: str,
    invite_calls: str,
    invite_roster: str,
    fmt: str = "parquet",
) -> OutreachInputs:
    """Read the four inputs from the given paths.

    ``fmt`` is ``parquet`` or ``csv``. CSV files must have a header row; every
    field is read as text (keys keep their leading zeros) and multi-line
    quoted fields such as caseworker notes are supported. An empty path is an
    error, so nothing runs on a partial set of inputs.
    """
    paths = {
        "screenings": screenings,
        "socio_status": socio_status,
        "invite_calls": invite_calls,
        "invite_roster": invite_roster,
    }
    empty = [name for name, path in paths.items() if not path]
    if empty:
        raise InputError(f"no path given for: {', '.join(empty)}")
    tables = {}
    for name, path in paths.items():
        if fmt == "csv":
            reader = (
                spark.read.option("header", True)
                # Addresses and notes may hold line breaks; the other files can be split over tasks.
                .option("multiLine", name in FREE_TEXT)
                .option("escape", '"')
                .option("inferSchema", False)
            )
            tables[name] = reader.csv(path)
        elif fmt == "parquet":
            tables[name] = spark.read.parquet(path)
        else:
            raise ValueError(f"unknown input format {fmt!r}")
    return conform(tables)


def load_inputs(spark: SparkSession, folder: str) -> OutreachInputs:
    """Read the four Parquet inputs named after their tables from one folder."""
    return read_inputs(
        spark,
        *(f"{folder.rstrip('/')}/{name}.parquet" for name in TABLE_NAMES),
        fmt="parquet",
    )


def input_row_counts(inputs: OutreachInputs) -> DataFrame:
    """One row per input: its name and every row read, nulls and repeats included.

    The four counts run as one job: the scans are unioned after each is reduced
    to a tagged count, so each table is read once with no columns.
    """
    parts = [
        inputs.table(name).groupBy().agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "rows")
        for name in TABLE_NAMES
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
