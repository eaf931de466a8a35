"""Raw documents to packed training sequences, in five stages.

Each stage reads what the one before it wrote and decides for itself what stays:
documents without a language go, of near copies one stays, personal data gets
pseudonyms, sources are sampled to a balanced mix, and what is left is packed.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from railstats.llm.languages import UNDETERMINED, language_shares, learn_languages
from railstats.llm.mixing import mix_sources
from railstats.llm.packing import pack_documents
from railstats.llm.pseudonyms import pseudonymise
from railstats.llm.similar_texts import one_per_class
from railstats.session import fresh_dir


def identify_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with their main language in ``lang``; those without any go."""
    found = docs.withColumn("_found", language_shares(learn_languages(docs))).where(F.col("_found.lang") != UNDETERMINED)
    return found.withColumn("lang", F.col("_found.lang")).select(*docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group whose five-word n-grams have a Jaccard similarity of 0.8 or more."""
    return one_per_class(docs)


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts with pseudonyms under the key in PSEUDONYM_KEY; trial runs may do without one."""
    return pseudonymise(docs, os.environ.get("PSEUDONYM_KEY", "trial key"))


def balance_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents with 80 % of all tokens, sampled towards more even shares of sources, languages and topics."""
    return mix_sources(docs, keep=0.8).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token sequences of at most 2048 ids, by the tokenizer in the folder TOKENIZER_DIR."""
    return pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))


STAGES = [
    ("languages", identify_languages),
    ("near copies", drop_near_copies),
    ("personal data", hide_personal_data),
    ("mixture", balance_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents.parquet`` in ``sf_dir``; each result is written to the shared work folder."""
    folder = fresh_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
