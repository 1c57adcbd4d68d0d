"""The text operators applied to whole tables of a folder, with production parameters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from reachplan.llm import decontamination, exact_copies, language, licenses, lm_scoring, mixing, near_copies, quality, repeated_passages, resampling, url_rules

# Documents are compared by shingles of three words; near copies differ in two bits or fewer.
SHINGLE_WORDS = 3
MOST_BITS = 2


def read(spark: SparkSession, folder: str, table: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{folder}/{table}.parquet")


def fold(key: str, folds: int):
    """The fold of a row: CRC-32 of its key as text, modulo ``folds``; a null key is in fold 0."""
    return F.coalesce(F.pmod(F.crc32(F.col(key).cast("string")), F.lit(folds)), F.lit(0))


def leaked_benchmark_items(spark: SparkSession, folder: str) -> DataFrame:
    """Every (document, benchmark item) where the document contains the item, edits allowed."""
    return decontamination.find_leaks(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def exact_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """For each document the row that stays of all with the same text but for white space."""
    return exact_copies.find_copies(read(spark, folder, "documents"))


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document a mix of all sources by weight takes."""
    return mixing.mix_sources(read(spark, folder, "documents")).drop("row_key")


def near_copies_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and group of near copies of each document."""
    rows = near_copies.near_components(read(spark, folder, "documents"), SHINGLE_WORDS, MOST_BITS)
    mark = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return rows.select("doc_id", mark.alias("fingerprint"), F.col("keeper.doc_id").alias("component_id"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of each document, learned from the labelled documents outside fold 0 of 5."""
    docs = read(spark, folder, "documents")
    held_out = fold("doc_id", 5) == 0
    model = language.fit_language_model(docs.where(~held_out))
    found = language.language_column(model, spark)
    rows = docs.select("doc_id", held_out.alias("held_out"), found.alias("found"))
    return rows.select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score", "found.spans"
    )


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of each document, learned from the labels outside fold 2 of 4."""
    labels = read(spark, folder, "labels").where(fold("doc_id", 4) != 2)
    rows = quality.score_quality(read(spark, folder, "documents"), labels)
    predicted = (F.col("score") >= 0.7).cast("int").alias("predicted")
    return rows.select("doc_id", (fold("doc_id", 4) == 2).alias("held_out"), "score", predicted)


# Host, beginning of the path, and what the rule says.
URL_RULES = [
    ("org", "/", "allow"),
    ("example.org", "/es/", "block"),
    ("example.org", "/en/1", "block"),
    ("com", "/fr/", "allow"),
    ("com", "/de/", "block"),
]


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which pages the URL rules, and the aliases that pages declare, allow or block."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return url_rules.filter_urls(read(spark, folder, "pages"), rules)


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How close each document is to those labelled good and not toxic, against all documents."""
    labels = read(spark, folder, "labels").where("quality = 1 and coalesce(toxic, 0) = 0")
    return lm_scoring.score_texts(read(spark, folder, "documents").select("doc_id", "text"), labels)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """How many words of each document an earlier one has already, and a digest of the rest."""
    rows = repeated_passages.remove_repeats(read(spark, folder, "documents"))
    kept = F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256")
    return rows.select("doc_id", "n_words", "n_removed", kept)


def licenses_of_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Licenses that each document names in a fixed phrase or quotes the notice of."""
    return licenses.scan_licenses(read(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of all documents, drawn by how much their words resemble the benchmark's."""
    return resampling.resample(read(spark, folder, "documents"), read(spark, folder, "benchmark"))
