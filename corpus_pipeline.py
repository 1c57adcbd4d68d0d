"""From raw documents to a training mix: five stages, each over all that the one before kept.

Every stage takes (spark, docs, folder of the input tables) and returns rows
with the columns of ``docs``. ``run`` applies them in turn.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reachplan.llm import decontamination, exact_copies, language, mixing, near_copies
from reachplan.llm.queries import MOST_BITS, SHINGLE_WORDS, read
from reachplan.session import scratch_folder


def keep_known_languages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents mainly in one of the labelled languages; mixed texts and those without words are dropped."""
    return language.keep_languages(docs, language.fit_language_model(docs))


def keep_one_of_each_text(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group whose texts are equal but for white space."""
    return exact_copies.drop_copies(docs)


def keep_one_of_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_copies.drop_near_copies(docs, SHINGLE_WORDS, MOST_BITS)


def keep_clean_of_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents that contain no item of the benchmark, edited or not."""
    return decontamination.drop_leaks(docs, read(spark, folder, "benchmark"))


def mix_by_weight(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """The training mix: documents repeated or left out until sources meet their weights."""
    return mixing.mixed_documents(docs)


STAGES = [
    ("language identification", keep_known_languages),
    ("exact deduplication", keep_one_of_each_text),
    ("near-duplicate removal", keep_one_of_near_copies),
    ("benchmark decontamination", keep_clean_of_benchmarks),
    ("source mixing", mix_by_weight),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """All stages over the folder's documents; each result is written and read again."""
    docs, out = read(spark, folder, "documents"), scratch_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{out}/{number}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
