"""From raw documents to training tokens, in five stages.

Each stage takes what the one before it kept, as Parquet. All but the last
return the columns of ``documents``: the first three drop documents, the
fourth masks personal data, and the last adds tokens.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cargolens.llm import decontaminate, jaccard, personal_data, quality, tokens
from cargolens.llm.jobs import RANKS
from cargolens.llm.storage import read, saved


def drop_poor(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that the quality classifier, trained on these documents, accepts."""
    return quality.accepted(docs, quality.fit(docs)[0])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group that shares 80 % of its five-word shingles."""
    return jaccard.one_of_each(docs, shingle_words=5, percent=80).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents that repeat no benchmark item."""
    return decontaminate.without_leaks(docs, read(spark, sf_dir, "benchmark")).select(docs.columns)


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data in the texts by its kind."""
    return personal_data.masked(docs, personal_data.fit(docs)).withColumn("n_chars", F.length("text").cast("long"))


def add_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add packed token ids, their number, and whether they decode to the text again."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], RANKS)
    coded = tokens.encode(docs, ranks, decoded="decoded")
    same = F.col("decoded") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    return coded.withColumns({"n_tokens": tokens.n_tokens(), "round_trip": same}).drop("text", "decoded")


STAGES = [
    ("quality classifier", drop_poor),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", mask_personal_data),
    ("tokens", add_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the whole documents table, each written to shared storage before the next."""
    docs = read(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
