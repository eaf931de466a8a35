"""Each operator of this package applied to the tables of one folder.

A folder holds ``documents.parquet`` (doc_id, text, lang, source),
``labels.parquet`` (doc_id, toxic), ``benchmark.parquet`` (text) and
``embeddings.parquet`` (vec_id, embedding).
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstats.llm.languages import language_shares, learn_languages
from railstats.llm.mixing import mix_sources
from railstats.llm.packing import pack_documents
from railstats.llm.pseudonyms import pseudonymise
from railstats.llm.repeated_passages import remove_repeats
from railstats.llm.resampling import resample
from railstats.llm.similar_texts import similar_texts
from railstats.llm.similar_vectors import similar_vectors
from railstats.llm.top_products import top_products
from railstats.llm.toxicity import learn_toxicity, toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    # Python workers started on this machine then find this library where it isn't installed.
    spark.sparkContext.environment.setdefault("PYTHONPATH", str(Path(__file__).resolve().parents[2]))
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(key: str, folds: int):
    """Fold of a row by the CRC-32 of its id as text; NULL ids have none."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Languages of all documents, learned from the labelled ones outside fold 2 of 4."""
    docs = _table(spark, folder, "documents")
    model = learn_languages(docs.where(_fold("doc_id", 4) != 2))
    found = docs.select("doc_id", language_shares(model).alias("found"))
    return found.select(
        "doc_id",
        F.coalesce(_fold("doc_id", 4) == 2, F.lit(False)).alias("held_out"),
        F.col("found.lang").alias("lang_pred"),
        F.col("found.score").alias("score"),
        F.col("found.languages").alias("languages"),
    )


def packed_documents(spark: SparkSession, folder: str, tokenizer_file: str | None = None) -> DataFrame:
    """All documents as sequences of at most 2048 tokens, with a checksum in place of the ids.

    ``tokenizer_file`` defaults to ``word_bpe_49k.json`` in the folder that TOKENIZER_DIR names.
    """
    tokenizer_file = tokenizer_file or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = pack_documents(_table(spark, folder, "documents"), tokenizer_file)
    return pieces.withColumn("ids", F.crc32("ids")).withColumnRenamed("ids", "ids_crc32")


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all documents: five-word n-grams, Jaccard similarity of 0.8 or more."""
    found = similar_texts(_table(spark, folder, "documents"))
    return found.select(F.col("id").alias("doc_id"), "class_id", "n_links")


def pseudonymised_documents(spark: SparkSession, folder: str, key: str = "trial key") -> DataFrame:
    """All documents with keyed pseudonyms for personal data. Pass a secret ``key`` of your own."""
    return pseudonymise(_table(spark, folder, "documents"), key)


def mixed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Documents with 80 % of all tokens, kept to bring sources, languages and topics closer to equal shares, with their probabilities."""
    return mix_sources(_table(spark, folder, "documents"), keep=0.8).select("doc_id", "source", "lang", "n_chars", "mix.*")


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of all documents, learned from the labels outside fold 0 of 5."""
    docs = _table(spark, folder, "documents")
    model = learn_toxicity(docs, _table(spark, folder, "labels").where(_fold("doc_id", 5) != 0))
    return docs.select(
        "doc_id", F.coalesce(_fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), toxicity(model).alias("score")
    ).withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def similar_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Near copies among all embeddings: cosine of 0.9 or more."""
    found = similar_vectors(_table(spark, folder, "embeddings"))
    return found.withColumnRenamed("id", "vec_id")


def top_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten highest products of every hundredth embedding with all others, in steps of 1/1024."""
    vectors = _table(spark, folder, "embeddings")
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.when(finite, F.transform("embedding", lambda x: F.floor(x.cast("double") * 1024)))
    return top_products(vectors.select("vec_id", scaled.alias("vector")), F.col("vec_id") % 100 == 0)


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without the passages that earlier ones have, with what was removed."""
    return remove_repeats(_table(spark, folder, "documents"))


def resampled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents by how much they resemble the benchmark texts, and the tenth that is drawn by them."""
    return resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
