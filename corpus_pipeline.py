"""Prepare a training corpus: good documents, each once, without personal data, mixed, as tokens.

Every stage takes the documents its predecessor kept and returns documents with the same
columns, the last one token ids. Between stages the result is written as Parquet, so a later
failure does not repeat an earlier stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock.llm import bpe, mixing, privacy, quality, simhash
from punchclock.llm.queries import tokenizer_file
from punchclock.session import fresh_location


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the co-trained classifiers find more likely bad than good."""
    model = quality.train_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"))
    return quality.add_quality(docs, model, "_quality").filter("_quality >= 0.5").drop("_quality")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of documents linked by their fingerprints, keep the one with the smallest id."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def redact_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind, and count the characters anew."""
    clean = privacy.redact(docs, privacy.train_detector())
    return clean.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else clean


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each source up to its target size, documents repeated where it has to be."""
    return mixing.mix_documents(docs)


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids per document, and whether decoding them gives the text back."""
    rows = docs.select("doc_id", "source", "text")
    tokens = bpe.encode(rows, tokenizer_file("byte_bpe_50k.json"), decoded_col="decoded")
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return tokens.select("doc_id", "source", F.size("ids").alias("n_tokens"), "ids", exact.alias("exact"))


STAGES = [
    ("quality classifier", keep_good_documents),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("PII", redact_personal_data),
    ("mixing sources to target weights", mix_sources),
    ("BPE encoding and decoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder and return the tokens."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES, 1):
        path = fresh_location(spark, f"corpus-stage-{number}")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
