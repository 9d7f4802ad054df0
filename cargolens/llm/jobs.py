"""Runnable jobs over the corpus tables: each takes ``(spark, base_dir)`` and returns its full result.

``base_dir`` holds documents, pages, embeddings, benchmark and labels as
``<name>.parquet``. The jobs choose production parameters and shape the
results; the work is done by the operators beside this module.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import (
    decontaminate,
    jaccard,
    language_model,
    neighbours,
    personal_data,
    quality,
    secret_scan,
    sharding,
    tokens,
    url_rules,
    warc,
)
from cargolens.llm.storage import read
from cargolens.session import scratch_dir

RANKS = "byte_bpe_multi_50k.tiktoken"

#: Host, path and verdict of the site list that URLs are judged by.
SITE_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"),
              ("org", "/fr/", "allow")]


def warc_round_trip(spark: SparkSession, base_dir: str) -> DataFrame:
    """Archive every page as a WARC record, equal payloads once, and list the records as read back."""
    pages = read(spark, base_dir, "pages").select(
        F.col("page_id").alias("record_id"), F.col("url").alias("uri"), F.encode("html", "UTF-8").alias("payload"))
    path = scratch_dir(spark, "warc") + "/archives"
    warc.write_archives(warc.mark_revisits(pages), path, date="2026-01-01T00:00:00Z")
    return warc.read_archives(spark, path, payloads=False).select(
        F.col("record_id").alias("page_id"), "payload_bytes", "payload_digest", "record_type", "refers_to", "uri",
        "error")


def token_round_trip(spark: SparkSession, base_dir: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every whole document as byte-level BPE tokens and decode them again, with a digest of both."""
    folder = tokenizers or os.environ["TOKENIZER_DIR"]
    return tokens.token_digests(read(spark, base_dir, "documents"), os.path.join(folder, RANKS))


def judged_urls(spark: SparkSession, base_dir: str) -> DataFrame:
    """Allow or block every page by the longest site rule that fits its URL."""
    rules = spark.createDataFrame(SITE_RULES, "host string, path string, verdict string")
    return url_rules.judge_urls(read(spark, base_dir, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def sharded_documents(spark: SparkSession, base_dir: str, shards: int = 8) -> DataFrame:
    """Write all documents into shards of near equal bytes and list where each one lies."""
    records = sharding.sized(read(spark, base_dir, "documents").select("doc_id", "text"))
    path = scratch_dir(spark, "shards")
    sharding.start_map(records, f"{path}/map", shards)
    sharding.write_shards(records, sharding.read_map(spark, f"{path}/map"), f"{path}/records")
    stored = sharding.read_shards(spark, f"{path}/records")
    crc = F.crc32(F.encode(F.coalesce("text", F.lit("")), "UTF-8"))
    return stored.select("doc_id", "size", crc.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot",
                         F.lit(None).cast("int").alias("grown_shard"), "virtual_slot")


def near_duplicate_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Group documents that share at least 90 % of their three-word shingles, directly or by way of others."""
    return jaccard.near_duplicates(read(spark, base_dir, "documents"), shingle_words=3, percent=90)


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Documents that repeat a benchmark item, word for word or with other numbers, names or units."""
    return decontaminate.find_leaks(read(spark, base_dir, "documents"), read(spark, base_dir, "benchmark"))


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Judge every document's quality by a scorer trained on the votes of heuristic labellers."""
    documents = read(spark, base_dir, "documents")
    scorer, _ = quality.fit(documents)
    return quality.scored(documents, scorer).withColumn("keep", F.col("quality") >= quality.KEEP)


def embedding_neighbours(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, searched among all."""
    vectors = read(spark, base_dir, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))


def personal_data_spans(spark: SparkSession, base_dir: str) -> DataFrame:
    """Find e-mail and IP addresses, card and phone numbers in every whole document."""
    documents = read(spark, base_dir, "documents")
    found = personal_data.personal_spans(documents, personal_data.fit(documents))
    counts = [F.regexp_count("certain", F.lit(f"{kind}:")).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2("certain", 256).alias("base_sha256"), "spans")


def secret_findings(spark: SparkSession, base_dir: str, ledger: str | None = None) -> DataFrame:
    """Find passwords, keys and tokens in every whole document, equal texts scanned once.

    With the ledger of an earlier run, only new texts are scanned. Without one, a new ledger is started.
    """
    documents = read(spark, base_dir, "documents")
    if ledger is None:
        ledger = scratch_dir(spark, "secrets") + "/ledger"
        secret_scan.open_ledger(spark, ledger)
    secret_scan.update_ledger(documents, ledger)

    def of(*names: str):
        return F.filter("findings", lambda f: f["rule"].isin(*names))

    counts = [F.size(of(name)).cast("long").alias(f"n_{name}") for name in secret_scan.CERTAIN]
    return secret_scan.path_findings(documents, ledger).select(
        "doc_id", *counts, F.sha2(secret_scan.joined(of(*secret_scan.CERTAIN)), 256).alias("base_sha256"),
        secret_scan.joined(F.col("findings")).alias("spans"))


def language_model_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Score every document by a backoff model that learns from six of seven; the others measure how well it does."""
    fold = F.pmod(F.crc32(F.coalesce(F.col("doc_id").cast("string"), F.lit("")).cast("binary")), F.lit(7))
    return language_model.katz_scores(read(spark, base_dir, "documents"), fold == 2)
