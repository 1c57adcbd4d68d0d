"""Structured Streaming jobs that keep the summaries current as rows arrive.

Each job reads an input table as a file stream and applies every
micro-batch with ``foreachBatch`` to a stored table:

* call rows are cleaned and merged into the per-(person, year) call summary
  (max-based, so a batch replayed after a restart changes nothing);
* unusable call rows are written to a quarantine table, one folder per
  micro-batch id, so a replayed batch replaces its own folder;
* screening rows are merged into the per-person screening summary, each
  micro-batch id applied once;
* calls of the current round change the routes of roster persons, and every
  micro-batch reports the persons whose reason it changes.

No watermark is set: late rows, however far out of order, still count.
The stream's progress lives in its checkpoint folder, so a restarted query
continues where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.operators import cleaning, features, routing
from reachplan.session import materialize
from reachplan.sources.outputs import exists
from reachplan.streaming import upserts


def _schema(columns: dict[str, str]) -> str:
    return ", ".join(f"{name} {dtype}" for name, dtype in columns.items())


def read_stream(spark: SparkSession, folder: str, table: str, columns: dict[str, str],
                files_per_batch: int = 1000) -> DataFrame:
    """Stream the Parquet files of one input table: a single file, or a folder of part files."""
    return (
        spark.readStream.schema(_schema(columns))
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(f"{folder.rstrip('/')}/{table}*.parquet")
        .select(*columns)
    )


def _run(stream: DataFrame, apply_batch, checkpoint: str) -> None:
    query = (
        stream.writeStream.foreachBatch(apply_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def stream_call_years(calls: DataFrame, districts: DataFrame, store_path: str, checkpoint: str) -> DataFrame:
    """Merge a stream of raw call rows into the stored call-year summary; return it."""
    spark = calls.sparkSession
    table = upserts.call_year_table(spark, store_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert_call_years(table, batch, districts)

    _run(calls, apply_batch, checkpoint)
    return table.read().drop("area_trace_time")


def stream_quarantine_bad_calls(calls: DataFrame, districts: DataFrame, store_path: str,
                                checkpoint: str) -> DataFrame:
    """Append unusable call rows of a stream to a quarantine table; return it."""
    spark = calls.sparkSession

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        bad = cleaning.quarantine_bad_calls(batch, districts)
        bad.write.mode("overwrite").parquet(f"{store_path}/batch_id={batch_id}")

    _run(calls, apply_batch, checkpoint)
    schema = "person_id string, area string, invite_items string, trace_time string, state string, reason string"
    if not exists(spark, store_path):  # no batch has arrived yet
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema + ", batch_id long").parquet(store_path).drop("batch_id")


def stream_person_screening_features(screenings: DataFrame, socio_status: DataFrame, store_path: str,
                                     checkpoint: str) -> DataFrame:
    """Merge a stream of screening rows into the stored per-person features; return them."""
    spark = screenings.sparkSession
    table = upserts.screening_table(spark, store_path)

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        upserts.upsert_screenings(table, batch, f"stream-batch-{batch_id}")

    _run(screenings, apply_batch, checkpoint)
    return upserts.with_socio(table.read(), socio_status).drop("latest_exam_date")



def highest_codes(calls: DataFrame, latest_year: DataFrame) -> DataFrame:
    """Highest code per person over the usable calls of the latest year on, blank areas included."""
    current = features.with_scalar(cleaning.call_summary(calls), latest_year).where("call_year >= latest_year")
    return current.groupBy("person_id").agg(F.max(F.greatest("state", "blank_state")).alias("state"))


def stream_route_changes(calls: DataFrame, watched: DataFrame, latest_year: DataFrame, store_path: str,
                         checkpoint: str) -> DataFrame:
    """Follow how a stream of this round's calls changes the routes of ``watched`` persons.

    ``watched`` comes from :func:`routing.watched_persons`, with the codes of earlier calls.
    Each micro-batch appends to ``store_path``/changes the persons whose reason it changes, with
    the reasons before and after. Only the highest code per person is kept, so repeats and the
    order of arrival make no difference, and a batch that is replayed writes the same changes
    in the same place. Returns the net changes so far: persons who changed and changed back are not among them.
    """
    table = upserts.call_code_table(calls.sparkSession, f"{store_path}/codes")
    before, after = (routing.reason_by_calls(F.col(c), F.col("otherwise")) for c in ("old", "new"))

    def changes(persons: DataFrame) -> DataFrame:
        return persons.select("person_id", before.alias("previous_reason"), after.alias("reason"), "new").where(
            F.col("previous_reason") != F.col("reason")
        ).withColumnRenamed("new", "recent_state")

    def apply_batch(batch: DataFrame, batch_id: int) -> None:
        token = f"stream-batch-{batch_id}"
        if table.has(token):  # its changes were written before it was stored
            return
        arrived = materialize(highest_codes(batch, latest_year).join(watched, "person_id"))
        known = table.read().withColumnRenamed("state", "state_known")
        old = F.greatest("state_before", "state_known")
        persons = arrived.join(known, "person_id", "left").withColumns({"old": old, "new": F.greatest(old, "state")})
        changes(persons).write.mode("overwrite").parquet(f"{store_path}/changes/batch_id={batch_id}")
        table.add(arrived, token)

    _run(calls, apply_batch, checkpoint)
    persons = watched.join(table.read(), "person_id")
    return changes(persons.withColumns({"old": F.col("state_before"), "new": F.greatest("state_before", "state")}))
