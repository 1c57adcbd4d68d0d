"""A summary table that grows batch by batch, and from which batches can be taken back.

Every batch is stored as its own summary in its own folder, so taking it in
costs as much as the batch and leaves earlier ones alone. A batch counts once its
``_SUCCESS`` marker is there: one that stops half-way is never read, and is written
anew when it is sent again.

Small batches are put together as they pile up: ``FAN_IN`` batches become one folder,
as many of those a larger one, and so on, so readers open few folders and each row is
copied a few times only. A numbered manifest names the folders that replace others. It
appears in one step, after all that it names, so a stop at any point loses and
repeats nothing, and readers that started before go on with the folders they know.
Those folders are left for the owner of the store to remove. One process may write at
a time; any number may read.

Rows keep the name of their batch. Taking a batch back leaves a mark that readers respect
at once; its rows go when its folder is next put together with others.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from reachplan.sources.outputs import exists, file_names, write_text

# Folders of one size that are put together.
FAN_IN = 16
WITHDRAWN = "withdrawn-"


class SummaryTable:
    """Batch summaries at ``path``; ``merge`` reduces rows of several batches to one per key."""

    def __init__(self, spark: SparkSession, path: str, schema: StructType, merge: Callable[[DataFrame], DataFrame]):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.merge = merge

    def _manifest(self, names: set[str]) -> tuple[int, dict[str, dict]]:
        """Number and content of the latest manifest: joined folders with their level and batches."""
        number = max((int(name.split("-")[1]) for name in names if name.startswith("manifest-")), default=0)
        if not number:
            return 0, {}
        text = self.spark.read.text(f"{self.path}/manifest-{number}", wholetext=True).first()[0]
        return number, json.loads(text)

    def _state(self) -> tuple[set[str], dict[str, dict], list[str]]:
        """Names in the folder, the joined folders, and the complete batches in none of them."""
        names = file_names(self.spark, self.path)
        joined = self._manifest(names)[1]
        known = {batch for folder in joined.values() for batch in folder["batches"]}
        single = [name for name in sorted(names) if name.startswith("batch-") and name not in known
                  and WITHDRAWN + name not in names and exists(self.spark, f"{self.path}/{name}/_SUCCESS")]
        return names, joined, single

    def _rows(self, joined: list[str], single: list[str], withdrawn: list[str]) -> DataFrame:
        """All rows of some folders with the batch of each, without withdrawn batches."""
        name = F.regexp_extract(F.col("_metadata.file_path"), r"/(batch-[^/]+)/[^/]*$", 1)
        parts = [self.spark.read.schema(self.schema).parquet(*[f"{self.path}/{batch}" for batch in single])
                 .select("*", name.alias("batch"))] if single else []
        if joined:
            rows = self.spark.read.schema(StructType([*self.schema.fields]).add("batch", "string"))
            rows = rows.parquet(*[f"{self.path}/{folder}" for folder in joined])
            parts.append(rows.where(~F.col("batch").isin(withdrawn)) if withdrawn else rows)
        return parts[0].unionByName(parts[1]) if len(parts) == 2 else parts[0]

    def folders(self) -> list[str]:
        """The folders that a reader opens now."""
        _, joined, single = self._state()
        return [*joined, *single]

    def read(self) -> DataFrame:
        """One row per key over all batches; an empty table before the first."""
        names, joined, single = self._state()
        if not joined and not single:
            return self.spark.createDataFrame([], self.schema)
        return self.merge(self._rows([*joined], single, self._withdrawn(names, joined)).drop("batch"))

    def _withdrawn(self, names: set[str], joined: dict[str, dict]) -> list[str]:
        inside = {batch for folder in joined.values() for batch in folder["batches"]}
        return sorted(batch for batch in inside if WITHDRAWN + batch in names)

    def _name(self, token: str, names: set[str]) -> str:
        """The folder name of a token's batch; one that comes after a withdrawal gets a new name."""
        base, number = f"batch-{uuid.uuid5(uuid.NAMESPACE_URL, token)}", 0
        while WITHDRAWN + (name := f"{base}.{number}" if number else base) in names:
            number += 1
        return name

    def has(self, token: str) -> bool:
        """True when the batch of this token is stored and counts."""
        names, joined, single = self._state()
        name = self._name(token, names)
        return name in single or any(name in folder["batches"] for folder in joined.values())

    def add(self, summary: DataFrame, token: str | None = None) -> bool:
        """Store a batch's summary; False when a batch of that ``token`` is stored already."""
        token = str(uuid.uuid4()) if token is None else token
        if self.has(token):
            return False
        name = self._name(token, file_names(self.spark, self.path))
        summary.select(*self.schema.names).write.mode("overwrite").parquet(f"{self.path}/{name}")
        self.join_small_folders()
        return True

    def withdraw(self, token: str) -> bool:
        """Take the batch of this token back; False when there is none, as after an earlier withdrawal.

        A batch sent later under the same token counts again.
        """
        if not self.has(token):
            return False
        name = self._name(token, file_names(self.spark, self.path))
        write_text(self.spark, f"{self.path}/{WITHDRAWN}{name}", token)
        return True

    def join_small_folders(self) -> None:
        """Put folders of one size together while there are ``FAN_IN`` of them."""
        while True:
            names, joined, single = self._state()
            levels = {0: single}
            for folder, content in joined.items():
                levels.setdefault(content["level"], []).append(folder)
            level = next((level for level, own in sorted(levels.items()) if len(own) >= FAN_IN), None)
            if level is None:
                return
            own = levels[level]
            new = f"joined-{uuid.uuid4()}"
            old = {folder: joined[folder] for folder in own} if level else {}
            rows = self._rows([*old], [] if level else own, self._withdrawn(names, old))
            # About as many files as one of the folders has, not as all of them.
            files = max(1, rows.rdd.getNumPartitions() // FAN_IN)
            rows.coalesce(files).write.parquet(f"{self.path}/{new}")
            batches = sorted(batch for content in old.values() for batch in content["batches"]) if level else own
            kept = {folder: content for folder, content in joined.items() if folder not in old}
            number = self._manifest(names)[0] + 1
            content = json.dumps(kept | {new: {"level": level + 1, "batches": batches}})
            write_text(self.spark, f"{self.path}/manifest-{number}", content)
