"""From crawled documents to token ids: filter, deduplicate, decontaminate, redact, encode.

Each stage takes (spark, documents, tables_folder) and returns a DataFrame;
all but the last return the columns of ``documents``. :func:`run` stores every
stage's result in the shared checkpoint folder and reads it back, so a stage is
never computed twice and a lost executor repeats only its own tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import byte_pairs, decontamination, secret_scan, simhash, toxicity
from taxilake.llm.queries import SIMHASH_DISTANCE, SIMHASH_WORDS, TOXIC, rank_file, read
from taxilake.llm.storage import numbered
from taxilake.session import fresh_folder


def drop_toxic(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that score below the toxic level, judged by a model learned from ``labels``."""
    model = toxicity.learn_toxicity(toxicity.label_documents(docs, read(spark, tables, "labels")))
    return toxicity.score_toxicity(docs, model, keep=docs.columns).where(F.col("toxicity") < TOXIC).select(docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each near-duplicate group, the first by id; a missing id comes first."""
    rows = numbered(docs)
    groups = simhash.near_duplicates(rows, SIMHASH_WORDS, SIMHASH_DISTANCE, id_column="number")
    return rows.join(groups.where("number = component_id"), "number", "left_semi").select(docs.columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that repeat no benchmark item. Each row is judged by its own text, also if it shares its id or has none."""
    rows = numbered(docs)
    leaks = decontamination.find_leaks(rows.select(F.col("number").alias("doc_id"), "text"), read(spark, tables, "benchmark"))
    return rows.join(leaks.withColumnRenamed("doc_id", "number"), "number", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """All documents, with a mark in place of each secret and n_chars brought up to date where it was known."""
    found = secret_scan.find_secrets(docs).withColumn("text", secret_scan.redact(F.col("text"), F.col("secrets")))
    changed = (F.size("secrets") > 0) & F.col("n_chars").isNotNull()
    return found.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(docs.columns)


def encode_tokens(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Token ids of every document, after checking that they decode to its exact text."""
    encoded = byte_pairs.encode(docs, rank_file(), keep=docs.columns)
    exact = F.col("decoded") == F.coalesce("text", F.lit("")).cast("binary")
    checked = byte_pairs.decode(encoded, rank_file()).withColumn("exact", exact)
    return checked.select("doc_id", "lang", "source", F.when(F.col("exact"), F.col("token_ids")).otherwise(F.raise_error(F.lit("token ids do not decode to the text"))).alias("token_ids"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_leaks),
    ("secrets", redact_secrets),
    ("token ids", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table in ``sf_dir``."""
    folder, docs = fresh_folder(spark, "corpus"), read(spark, sf_dir, "documents")
    for number, (_, stage) in enumerate(STAGES, start=1):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
