"""The operators over the tables of a folder, each with the parameters it runs with in production."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shopframe.llm import (byte_bpe, decontaminate, divergence, language_id, nearest, quality, resampling, secrets, simhash,
                           substring_dedup, suffix_dedup, toxicity, url_reputation)

VOCABULARY = "byte_bpe_50k.tiktoken"
URL_RULES = [url_reputation.Rule(True, "net", "/"), url_reputation.Rule(False, "example.net", "/en/"),
             url_reputation.Rule(True, "example.com", "/de/"), url_reputation.Rule(False, "org", "/fr/")]


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def held_out(key: str = "doc_id") -> Column:
    """A fixed fifth of all documents, which no model learns from."""
    return F.crc32(F.col(key).cast("string")) % 5 == 0


def vocabulary(spark: SparkSession, folder: str | None = None) -> list[bytes]:
    """The byte-level vocabulary from ``folder`` (default: the environment variable TOKENIZER_DIR)."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], VOCABULARY), "rb") as lines:
        return byte_bpe.read_ranks(lines.read().splitlines())


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth vector among all others."""
    vectors = _table(spark, folder, "embeddings")
    return nearest.nearest(vectors, vectors.where("vec_id % 20 = 0"))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document."""
    docs = _table(spark, folder, "documents")
    models = language_id.train(docs, "doc_id", "text", "lang", ~held_out())
    return language_id.identify(docs.select("doc_id", "text"), models).select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "rejected")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """How likely every document is toxic, with the toxic words' places."""
    docs = _table(spark, folder, "documents")
    tagger = toxicity.train(docs, _table(spark, folder, "labels"), "doc_id", "text", "toxic", ~held_out())
    return toxicity.score(docs.select("doc_id", "text"), tagger).select(
        "doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "spans")


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts by kind, and their places as text and as a digest of the known shapes."""
    found = secrets.find_secrets(_table(spark, folder, "documents").select("doc_id", "text"))
    place = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint")
    base = F.array_join(F.transform(F.filter("secrets", lambda s: s["kind"] != "random"), place), ",")
    return found.select("doc_id", *(count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")),
                        F.sha2(base, 256).alias("base_sha256"),
                        F.array_join(F.transform("secrets", place), ",").alias("spans"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The fingerprint of every document and the smallest document of its near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, folder, "documents"))
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def document_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    docs, ranks = _table(spark, folder, "documents").select("doc_id", "text"), vocabulary(spark)
    coded = byte_bpe.encode_and_decode(docs, ranks)
    return coded.select("doc_id", (F.octet_length("token_ids") / 4).cast("bigint").alias("n_tokens"),
                        F.sha2("token_ids", 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def documents_without_earlier_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the passages of 20 words or more that come earlier in the corpus, as a digest."""
    kept = substring_dedup.remove_earlier_passages(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark passages in every document."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = decontaminate.find_benchmark_passages(docs, _table(spark, folder, "benchmark"))
    names = F.array_join(F.array_sort(F.transform("items", lambda x: x.cast("string"))), ",")
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("bigint").alias("n_items"),
                        F.sha2(names, 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether every crawled page is allowed or blocked by its URL, given what the pages of its host turned out to be."""
    pages = _table(spark, folder, "pages").select("page_id", "url", url_reputation.is_spam(F.col("html")).alias("spam"))
    return url_reputation.judge_urls(pages, URL_RULES, bad="spam")


def documents_without_repeated_bytes(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without the strings of 200 bytes or more that occur elsewhere in the corpus, as a digest."""
    kept = suffix_dedup.remove_repeated_bytes(_table(spark, folder, "documents"))
    return kept.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                       F.size("removed").cast("bigint").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """How good every document is, learned from two thirds of the labelled ones."""
    docs, apart = _table(spark, folder, "documents"), F.crc32(F.col("doc_id").cast("string")) % 3 == 1
    model = quality.train(docs, _table(spark, folder, "labels"), "doc_id", "text", "quality", ~apart)
    return quality.score(docs.select("doc_id", "text"), model).select(
        "doc_id", apart.alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A tenth of the documents, drawn so that their words are spread like the benchmark's."""
    return resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def source_differences(spark: SparkSession, folder: str) -> DataFrame:
    """How far the documents' sources differ within each language, and by which terms."""
    return divergence.audit_sources(_table(spark, folder, "documents"))
