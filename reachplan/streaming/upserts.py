"""Stored summaries that arriving batches are merged into.

Each batch is summarised by key with the same associative aggregate as the
batch job (max, min, sum, greatest ordered key), and readers reduce the stored
summaries with it once more. So after every batch has arrived, in any split and
any order, the table equals the batch result. Summaries of maxima bear repeated
rows; screening counts add up, so their batches carry a token and count once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, LongType, StringType, StructField, StructType

from reachplan.operators import cleaning
from reachplan.streaming.store import SummaryTable

_TYPES = {"string": StringType(), "int": IntegerType(), "bigint": LongType()}


def _schema(ddl: str) -> StructType:
    """A struct type from "name type, ..." text, built without a session."""
    fields = [part.split() for part in ddl.split(",")]
    return StructType([StructField(name, _TYPES[dtype], True) for name, dtype in fields])


SOCIO_SCHEMA = _schema("person_id string, edu int, eco int")

CALL_YEARS_SCHEMA = _schema(
    "person_id string, call_year int, state int, invite_item int, call_area string, area_trace_time string"
)
SCREENING_STATE_SCHEMA = _schema(
    "person_id string, exam_count bigint, age int, latest_exam_date string, district string, "
    "latest_result int, first_exam_year int, last_exam_year int"
)
CALL_STATE_SCHEMA = _schema(
    "person_id string, call_year int, state int, invite_item int, area_time string, area string, "
    "blank_state int, blank_item int, blank_time string, first_year int, last_year int"
)

CALL_CODE_SCHEMA = _schema("person_id string, state int")


def merge_call_years(summaries: DataFrame) -> DataFrame:
    """One row per person and call year: higher state and item, greatest (time, area)."""
    return (
        summaries.groupBy("person_id", "call_year")
        .agg(
            F.max("state").alias("state"),
            F.max("invite_item").alias("invite_item"),
            F.max(F.struct(F.col("area_trace_time").alias("t"), F.col("call_area").alias("a"))).alias("k"),
        )
        .select(
            "person_id", "call_year", "state", "invite_item",
            F.col("k.a").alias("call_area"), F.col("k.t").alias("area_trace_time"),
        )
    )


def socio_table(spark: SparkSession, path: str) -> SummaryTable:
    """One (edu, eco) per person."""
    return SummaryTable(spark, path, SOCIO_SCHEMA, cleaning.socio_per_person)


def call_year_table(spark: SparkSession, path: str) -> SummaryTable:
    """Clean calls per person and call year."""
    return SummaryTable(spark, path, CALL_YEARS_SCHEMA, merge_call_years)


def screening_table(spark: SparkSession, path: str) -> SummaryTable:
    """Screenings per person."""
    return SummaryTable(
        spark, path, SCREENING_STATE_SCHEMA, lambda rows: cleaning.merge_screenings(rows, "person_id")
    )


def call_code_table(spark: SparkSession, path: str) -> SummaryTable:
    """Highest call code per person."""
    return SummaryTable(spark, path, CALL_CODE_SCHEMA,
                        lambda rows: rows.groupBy("person_id").agg(F.max("state").alias("state")))


def upsert_socio(table: SummaryTable, batch: DataFrame) -> None:
    """Take a batch of raw socio rows into the stored socio table."""
    table.add(cleaning.socio_per_person(batch))


def upsert_call_years(table: SummaryTable, batch: DataFrame, districts: DataFrame) -> None:
    """Clean a batch of raw call rows and take it into the stored call-year table."""
    table.add(cleaning.collapsed_calls(cleaning.call_summary(batch), districts))


def upsert_screenings(table: SummaryTable, batch: DataFrame, token: str) -> bool:
    """Take in a batch of raw screening rows once; False when the token was applied already."""
    return table.add(cleaning.screening_summary(batch), token)


def with_socio(summary: DataFrame, socio_status: DataFrame) -> DataFrame:
    """Stored screening summary with edu and eco, in the person-feature layout."""
    socio = cleaning.socio_per_person(socio_status)
    features = cleaning.screening_features(summary, socio, "person_id", "latest_exam_date")
    return features.select(*[c for c in features.columns if c != "latest_exam_date"], "latest_exam_date")


class StoredHistory:
    """Summaries of every screening, socio and call row that has arrived, kept at ``path``.

    Later processes take them up again. Calls keep rows with a blank area
    apart, as whether those count depends on the latest screening known when
    the roster is routed.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.screenings = screening_table(spark, f"{path}/screenings")
        self.socio = socio_table(spark, f"{path}/socio_status")
        self.calls = SummaryTable(spark, f"{path}/invite_calls", CALL_STATE_SCHEMA, cleaning.merge_calls)

    def add_screenings(self, batch: DataFrame, token: str) -> None:
        """Take in raw screening rows; a batch sent again under its token changes nothing."""
        upsert_screenings(self.screenings, batch, token)

    def add_socio(self, batch: DataFrame, token: str | None = None) -> None:
        """Take in raw socio rows; repeats change nothing, as the greatest pair stays."""
        self.socio.add(cleaning.socio_per_person(batch), token)

    def add_calls(self, batch: DataFrame, token: str | None = None) -> None:
        """Take in raw call rows; repeats change nothing, as only maxima are kept."""
        self.calls.add(cleaning.call_summary(batch), token)

    def withdraw(self, token: str) -> None:
        """Take back all rows that came under a token, as if they had never come.

        Stopped half-way, it is finished by calling it again. Rows that other batches hold
        too still count, and a corrected batch may come under the same token afterwards.
        """
        for table in (self.screenings, self.socio, self.calls):
            table.withdraw(token)
