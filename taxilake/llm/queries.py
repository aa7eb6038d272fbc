"""Named queries of the text operators: ``(spark, tables_folder) -> DataFrame`` over whole tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from taxilake.llm import (
    byte_pairs,
    collocations,
    decontamination,
    hard_negatives,
    language,
    language_model,
    repeated_text,
    secret_scan,
    simhash,
    spot_signatures,
    token_files,
    toxicity,
    web_archive,
)
from taxilake.session import fresh_folder

#: Shingle length in words and most differing bits of near-duplicate documents.
SIMHASH_WORDS, SIMHASH_DISTANCE = 4, 4
#: Score from which a document counts as toxic.
TOXIC = 0.7


def read(spark: SparkSession, tables: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables}/{name}.parquet")


def rank_file() -> str:
    """Ranks of the multilingual byte-level vocabulary, in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def _fold(folds: int) -> Column:
    """Which fold of a held-out split a document belongs to."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def benchmark_leaks(spark: SparkSession, tables: str) -> DataFrame:
    """Documents that repeat a benchmark item, with the item and how much of it they repeat."""
    return decontamination.find_leaks(read(spark, tables, "documents"), read(spark, tables, "benchmark"))


def token_digests(spark: SparkSession, tables: str) -> DataFrame:
    """Digests of every document's token ids and of the bytes they decode to."""
    encoded = byte_pairs.encode(read(spark, tables, "documents"), rank_file())
    ids = F.array_join(F.col("token_ids").cast("array<string>"), ",")
    return byte_pairs.decode(encoded, rank_file()).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(ids, 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def near_duplicate_groups(spark: SparkSession, tables: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    found = simhash.near_duplicates(read(spark, tables, "documents"), SIMHASH_WORDS, SIMHASH_DISTANCE)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")


def toxicity_scores(spark: SparkSession, tables: str) -> DataFrame:
    """Toxicity of every document, learned without the third of them that is held out."""
    documents, labels = read(spark, tables, "documents"), read(spark, tables, "labels")
    model = toxicity.learn_toxicity(toxicity.label_documents(documents, labels.where(_fold(3) != 1)))
    return toxicity.score_toxicity(documents, model).select(
        "doc_id",
        (_fold(3) == 1).alias("held_out"),
        F.col("toxicity").alias("score"),
        (F.col("toxicity") >= TOXIC).cast("int").alias("predicted"),
        "offending",
    )


def secret_spans(spark: SparkSession, tables: str) -> DataFrame:
    """Where every document holds secrets: numbers and digest of the known forms, and all spans."""
    found = secret_scan.find_secrets(read(spark, tables, "documents"))
    known = F.col("known_secrets")

    def number(kind: str) -> Column:
        return F.size(F.filter(known, lambda s: s["rank"] == secret_scan.RANKS[kind])).cast("long").alias(f"n_{kind}")

    return found.select(
        "doc_id", *map(number, ("assign", "access", "hex")), F.sha2(secret_scan.as_text(known), 256).alias("base_sha256"), secret_scan.as_text(F.col("secrets")).alias("spans")
    )


def repeated_passages(spark: SparkSession, tables: str) -> DataFrame:
    """What is left of every document without the passages that stand earlier in the corpus."""
    size = F.aggregate("removed", F.lit(0).cast("long"), lambda total, s: total + s["end"] - s["start"])
    return repeated_text.remove_repeats(read(spark, tables, "documents")).select(
        "doc_id",
        (F.octet_length("kept") + size).cast("long").alias("n_bytes"),
        size.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def spot_fingerprints(spark: SparkSession, tables: str) -> DataFrame:
    """Fingerprint of every document and of an edited copy, and their likeness to each other and to the next document."""
    return spot_signatures.compare_with_next(read(spark, tables, "documents")).select(
        "doc_id",
        F.length("text").cast("long").alias("n_chars"),
        F.sha2("edited", 256).alias("edited_sha256"),
        spot_signatures.as_text(F.col("spots")).alias("fingerprint"),
        spot_signatures.as_text(F.col("edited_spots")).alias("edited_fingerprint"),
        "near_edited",
        "near_next",
    )


def spot_near_duplicates(spark: SparkSession, tables: str) -> DataFrame:
    """Documents with the same anchor chains as classes, and the pairs of classes at least 0.8 alike."""
    members, pairs = spot_signatures.near_duplicates(read(spark, tables, "documents"), spots_of=spot_signatures.chain_spots)
    rows = members.select(F.lit("member").alias("kind"), "class_id", F.col("doc_id").alias("other_id"), F.lit(1.0).alias("likeness"))
    return rows.unionByName(pairs.select(F.lit("pair").alias("kind"), F.col("a").alias("class_id"), F.col("b").alias("other_id"), "likeness"))


def document_likelihood(spark: SparkSession, tables: str) -> DataFrame:
    """Log-likelihood of every document by word counts and by the language model; a seventh is held out."""
    documents = read(spark, tables, "documents").withColumn("training", _fold(7) != 2)
    scored = language_model.score_documents(documents)
    return scored.select("doc_id", (_fold(7) == 2).alias("held_out"), *[c for c in scored.columns if c != "doc_id"])


def document_languages(spark: SparkSession, tables: str) -> DataFrame:
    """Language of every document, learned without the quarter of them that is held out."""
    documents = read(spark, tables, "documents")
    model = language.learn_languages(documents.where(_fold(4) != 2))
    found = language.detect_languages(documents, model)
    return found.select("doc_id", (_fold(4) == 2).alias("held_out"), "lang_pred", "score")


def page_archives(spark: SparkSession, tables: str) -> DataFrame:
    """Every page as its record reads in freshly written archives."""
    folder = fresh_folder(spark, "web-archives")
    index = web_archive.write_archives(read(spark, tables, "pages"), folder)
    return web_archive.read_archives(index, folder).select("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def page_lookup(spark: SparkSession, tables: str) -> DataFrame:
    """Every fiftieth page and one that doesn't exist, read singly from archives of all pages."""
    pages, folder = read(spark, tables, "pages"), fresh_folder(spark, "page-lookup")
    index = web_archive.write_archives(pages, folder, frame_bytes=1, revisits=False)
    wanted = pages.select("page_id").where("page_id % 50 = 0").union(spark.range(-1, 0))
    return web_archive.look_up(wanted, index, folder)


def token_archive(spark: SparkSession, tables: str) -> DataFrame:
    """Place, number and checksum of every document's token ids, as read back from freshly written files."""
    folder = fresh_folder(spark, "token-files")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    catalogue = token_files.write_token_files(read(spark, tables, "documents"), vocabulary, folder, end_id=1)
    ids = F.col("token_ids")
    return token_files.read_token_files(catalogue, folder).select(
        "doc_id", "start", (F.octet_length(ids) / 4).cast("long").alias("n_tokens"), F.crc32(ids).alias("ids_crc32")
    )


def phrase_collocations(spark: SparkSession, tables: str) -> DataFrame:
    """The 2,000 strongest phrases of each language."""
    return collocations.mine_collocations(read(spark, tables, "documents"), fresh_folder(spark, "word-indexes"))


def contrastive_negatives(spark: SparkSession, tables: str) -> DataFrame:
    """Hard negatives of every hundredth vector, after one label in seven was changed."""
    changed = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read(spark, tables, "embeddings").select(F.col("vec_id").alias("id"), changed.alias("label"), F.col("embedding").alias("vector"))
    return hard_negatives.mine_hard_negatives(vectors, F.col("id") % 100 == 0)
