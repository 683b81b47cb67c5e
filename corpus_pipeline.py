"""Clean the documents table into tokenised training text, stage by stage.

Each stage takes the session, the documents its predecessor kept, and the folder of the source tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import byte_bpe, decontaminate, language_id, secrets, simhash
from shopframe.llm.queries import vocabulary
from shopframe.llm.storage import settled


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts without a letter and texts that look like none of the languages the documents are labelled with."""
    models = language_id.train(docs, "doc_id", "text", "lang", F.lit(True))
    named = {c: f"own_{c}" for c in docs.columns}  # so that a column of the same name as a result isn't lost
    judged = language_id.identify(docs.withColumnsRenamed(named), models, "own_text")
    return judged.where("not rejected").select(*(F.col(f"`{new}`").alias(c) for c, new in named.items()))


def one_of_each(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep the document of the smallest id from each group of near-duplicates. Rows that repeat an id and a text count
    as one document. Different texts under one id can't be told apart by it, so each of them stays; so do documents
    without an id."""
    groups = simhash.near_duplicates(docs, words=4, distance=4)
    leaders = groups.where("doc_id = component_id").select("doc_id").distinct()
    mark = F.xxhash64("text")
    shared = docs.groupBy("doc_id").agg(F.min(mark).alias("low"), F.max(mark).alias("high")).where("low <> high").select("doc_id")
    kept = docs.join(leaders.join(shared, "doc_id", "left_anti"), "doc_id", "left_semi").dropDuplicates(["doc_id"])
    unclear = docs.join(shared, "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return kept.unionByName(unclear).unionByName(docs.where("doc_id is null"))


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that share ten words in a row with a benchmark item."""
    items = spark.read.parquet(f"{folder}/benchmark.parquet")
    named = {c: f"own_{c}" for c in docs.columns}
    found = decontaminate.find_benchmark_passages(docs.withColumnsRenamed(named), items, "own_text")
    return found.where("n_hit = 0").select(*(F.col(f"`{new}`").alias(c) for c, new in named.items()))


def without_secrets(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mask secrets in the texts and count their characters anew."""
    masked = secrets.mask_secrets(docs)
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else masked


def tokenised(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Add the packed token ids, their number, and whether decoding them gives the text back."""
    ranks = vocabulary(spark)
    coded = byte_bpe.encode_and_decode(docs, ranks)
    return coded.withColumns({
        "n_tokens": (F.octet_length("token_ids") / 4).cast("bigint"),
        "round_trip": F.col("decoded") == F.coalesce(F.col("text"), F.lit("")).cast("binary")}).drop("decoded")


STAGES = [
    ("language", known_language),
    ("near_duplicates", one_of_each),
    ("benchmark", without_benchmark),
    ("secrets", without_secrets),
    ("tokens", tokenised),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents of ``folder``; each one's result is written and read again."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in STAGES:
        docs = settled(stage(spark, docs, folder))
    return docs
