"""Jobs over a folder of corpus tables: ``job(spark, tables_dir)`` returns one row per result.

The folder holds documents.parquet (doc_id, text, lang, source), labels.parquet (doc_id,
quality, toxic) and embeddings.parquet (vec_id, embedding). Tokenizer files lie in the folder
that the environment variable TOKENIZER_DIR names.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from punchclock.llm import bpe, mixing, neighbours, packing, privacy, quality, repetition, simhash, token_archive, toxicity, vector_codes
from punchclock.llm.texts import bounded_sample
from punchclock.session import fresh_location

# Every fifth labelled document is kept aside to measure classifiers.
HELD_OUT = "coalesce(crc32(cast(doc_id as string)) % 5 = 0, false)"

# Toxicity is learned from about so many labelled documents.
MAX_LABELS = 20_000


def tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{tables_dir}/{name}.parquet")


def token_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encode and decode every document; digests of ids and text show that both are exact."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    tokens = bpe.encode(docs, tokenizer_file("byte_bpe_50k.json"), decoded_col="decoded")
    return tokens.select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def repetition_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which documents are too short or repeat themselves too much to be learned from."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    return repetition.add_repetition_rules(docs).drop("text")


def nearest_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Ten nearest vectors of every hundredth embedding."""
    return neighbours.nearest_neighbours(_table(spark, tables_dir, "embeddings"), "id % 100 = 0")


def source_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How many words of each document a mix of 150 % of the corpus takes, by source weights."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "source")
    return mixing.plan_mix(docs).select("doc_id", "size", "source_size", "target", "taken", "source", "copies")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity of every document, learned from labels that are not held out."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = _table(spark, tables_dir, "labels").filter(f"not {HELD_OUT} and toxic in (0, 1)").select("doc_id", "toxic")
    # Drawn before the join, so that no text is shuffled however many labels there are.
    labels = bounded_sample(labels, MAX_LABELS, "doc_id")
    model = toxicity.train_toxicity(docs.join(F.broadcast(labels), "doc_id"))
    scored = toxicity.add_toxicity(docs, model)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def token_archive_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the compressed token archive, read it back, and list what it holds of each document."""
    path = fresh_location(spark, "token-archive")
    docs = _table(spark, tables_dir, "documents")
    token_archive.write_token_archive(docs, path, tokenizer_file("word_bpe_49k.json"), end_id=1)
    stored = token_archive.read_token_archive(spark, path)
    return stored.select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where personal data stands in each document, and how much of each kind rules alone find."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text")
    found = privacy.add_personal_spans(docs, privacy.train_detector())
    by_rule = F.filter("personal", lambda s: s["rule"] == 1)

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    counts = [count(kind) for kind in privacy.BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("personal")).alias("spans"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document by co-trained classifiers; kept from a score of one half on."""
    docs = _table(spark, tables_dir, "documents").select("doc_id", "text", "lang", "source")
    model = quality.train_quality(docs, _table(spark, tables_dir, "labels").filter(f"not {HELD_OUT}"))
    scored = quality.add_quality(docs, model)
    return scored.select("doc_id", F.expr(HELD_OUT).alias("held_out"), "quality_score", (F.col("quality_score") >= 0.5).alias("kept"))


def near_duplicate_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Group of each document with all others its SimHash fingerprint links to."""
    groups = simhash.near_duplicates(_table(spark, tables_dir, "documents"), shingle=4, max_distance=4)
    return groups.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 4096 tokens."""
    docs = _table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(docs, tokenizer_file("word_bpe_49k.json"), end_id=1, size=4096)
    return pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def compressed_embeddings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Codes of all embeddings by codebooks learned from them, and what the codes lose."""
    vectors = _table(spark, tables_dir, "embeddings")
    books = vector_codes.train_codebooks(vectors)
    codes = vector_codes.add_label_error(vector_codes.encode_vectors(vectors, books))
    digest = F.lit(vector_codes.codebooks_digest(books))
    return codes.select("vec_id", F.lower(F.hex("code")).alias("code"), "error", "label_error", digest.alias("codebooks_sha256"))
