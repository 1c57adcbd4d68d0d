"""Writing the six outreach lists as headed CSV folders, and reading them back.

Lists are written with RFC 4180 quoting (quotes doubled, fields with commas,
quotes or line breaks quoted), with leading and trailing spaces kept, as
UTF-8. A null is written as an empty field and an empty text as ``""``, so
:func:`read_list` gives back exactly the rows written. A list without rows
is still written, with its header.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachplan import config
from reachplan.functions.columns import quoted
from reachplan.operators.lists import RESULT_COLUMNS, ROSTER
from reachplan.session import checkpoint_root, materialize

CSV_WRITE_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "encoding": "UTF-8",
    "lineSep": "\n",
}
# A quoted empty field is read as this marker and turned back into "".
_EMPTY_MARK = "\u0001"
CSV_READ_OPTIONS = {
    "header": True,
    "quote": '"',
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "emptyValue": _EMPTY_MARK,
    "encoding": "UTF-8",
}


def list_columns(assigned: DataFrame, name: str) -> list[str]:
    """Columns of a written list: the roster columns, plus state on the unreachable list."""
    roster = [c for c in assigned.columns if c not in RESULT_COLUMNS]
    return roster + ["state"] if name == "unreachable" else roster


def write_list(rows: DataFrame, path: str) -> None:
    """Write one list as a headed CSV folder, replacing what was there."""
    rows.write.mode("overwrite").options(**CSV_WRITE_OPTIONS).csv(path)


def read_list(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read a written list back with its schema; text comes back unchanged."""
    df = spark.read.options(**CSV_READ_OPTIONS).schema(schema).csv(path)
    return df.select(
        *[
            F.when(F.col(quoted(f.name)) == _EMPTY_MARK, F.lit("")).otherwise(F.col(quoted(f.name))).alias(f.name)
            if f.dataType.simpleString() == "string"
            else F.col(quoted(f.name))
            for f in schema.fields
        ]
    )


def write_lists(assigned: DataFrame, out_dir: str) -> DataFrame:
    """Write the six lists under ``out_dir`` and return rows written per list.

    The assigned roster is materialized once; each list is then a filtered
    write of it, so the routing and scoring run once for all six.
    """
    return publish_lists(materialize(assigned), out_dir)


def publish_lists(table: DataFrame, out_dir: str) -> DataFrame:
    """Write the six lists from an already materialized assignment table."""
    for name in config.LISTS:
        write_list(list_rows(table, name), f"{out_dir}/{name}")
    return list_row_counts(table)


def list_rows(table: DataFrame, name: str) -> DataFrame:
    """The rows of one list as they are written, roster columns under their own names.

    The call code of the unreachable list is named ``call_state`` if the roster
    has a column ``state`` itself.
    """
    columns = list_columns(table, name)
    own = [c.removeprefix(ROSTER) for c in columns]
    if [c.lower() for c in own].count("state") > 1:
        own[-1] = "call_state"
    rows = table.where(F.col("list") == name)
    return rows.select(*[F.col(quoted(c)).alias(new) for c, new in zip(columns, own)])


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Write rows as a Parquet table of their own, in place of an earlier one, and return it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def list_row_counts(assigned: DataFrame) -> DataFrame:
    """Rows per list, all six present."""
    spark = assigned.sparkSession
    names = spark.createDataFrame([(n,) for n in config.LISTS], "list string")
    counts = assigned.groupBy("list").agg(F.count(F.lit(1)).alias("rows"))
    return names.join(counts, "list", "left").select(
        "list", F.coalesce("rows", F.lit(0)).cast("long").alias("rows")
    )


def _files(spark: SparkSession, path: str):
    """The file system of a path, and a function that makes its path objects."""
    make = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    return make(path).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), make


def exists(spark: SparkSession, path: str) -> bool:
    """True when a file or folder is there."""
    files, make = _files(spark, path)
    return files.exists(make(path))


def file_names(spark: SparkSession, path: str) -> set[str]:
    """Names of the files and folders in a folder; none when it isn't there."""
    files, make = _files(spark, path)
    return {status.getPath().getName() for status in files.listStatus(make(path))} if files.exists(make(path)) else set()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """A small file that appears whole: it is written under another name and then moved."""
    files, make = _files(spark, path)
    folder, name = path.rsplit("/", 1)
    beside = f"{folder}/.{name}-{uuid.uuid4().hex[:12]}"
    stream = files.create(make(beside))
    stream.write(bytearray(text, "utf-8"))
    stream.close()
    if files.exists(make(path)) or not files.rename(make(beside), make(path)):
        raise OSError(f"cannot move {beside} to {path}")


def stamp(spark: SparkSession, path: str) -> str:
    """What changes when the files at a path do: a digest of their names, sizes and times."""
    files, make = _files(spark, path)
    found, listed = [], files.listFiles(make(path), True)
    while listed.hasNext():
        status = listed.next()
        found.append(f"{status.getPath()} {status.getLen()} {status.getModificationTime()}")
    return hashlib.sha256("\n".join(sorted(found)).encode()).hexdigest()[:16]


def fingerprint(df: DataFrame) -> str:
    """A content fingerprint of a DataFrame's rows, independent of row order.

    Two sums of 31-bit row hashes plus the row count, so the same rows give
    the same value on any partitioning and repeated rows are counted.
    """
    cols = [F.col(quoted(c)) for c in df.columns]
    h1 = F.pmod(F.xxhash64(F.lit(1), *cols), F.lit(1 << 31))
    h2 = F.pmod(F.xxhash64(F.lit(2), *cols), F.lit(1 << 31))
    row = df.agg(F.count(F.lit(1)), F.sum(h1), F.sum(h2)).first()
    return "-".join(str(v or 0) for v in row)


def write_lists_resumable(assigned: DataFrame, out_dir: str) -> DataFrame:
    """Write the six lists so that a stopped run, started again, ends as one clean run.

    The run is named after a fingerprint of the rows to write:

    1. The assigned roster is staged once as Parquet in the checkpoint folder;
       a restart reuses a staged copy that finished.
    2. Each list is written beside its place, gets a hidden file with the run's
       name, and is then moved into place as a whole. What was there before is
       moved aside to a hidden folder, so readers see one complete list or,
       for a moment, none.
    3. A restart skips the lists in place that carry this run's name. A later
       round replaced them, or replaces them, whatever was written before.

    Returns the rows of each list.
    """
    spark = assigned.sparkSession
    key = hashlib.sha256(fingerprint(assigned).encode("utf-8")).hexdigest()[:16]
    staged_path = f"{checkpoint_root(spark)}/outreach-lists-{key}/assigned"
    if not exists(spark, f"{staged_path}/_SUCCESS"):
        assigned.write.mode("overwrite").parquet(staged_path)
    staged = spark.read.parquet(staged_path)
    files, make = _files(spark, out_dir)
    for name in config.LISTS:
        place, mark = f"{out_dir}/{name}", f"_run-{key}"
        if exists(spark, f"{place}/{mark}"):
            continue
        beside = f"{out_dir}/.{name}-{uuid.uuid4().hex[:12]}"
        write_list(list_rows(staged, name), beside)
        files.create(make(f"{beside}/{mark}")).close()
        if files.exists(make(place)):
            files.rename(make(place), make(f"{beside}-before"))
        if not files.rename(make(beside), make(place)):
            raise OSError(f"cannot move {beside} to {place}")
    return list_row_counts(staged)
