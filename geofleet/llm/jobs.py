"""The text operators as jobs over a folder of tables, one function per job."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from geofleet.llm import (
    importance, jaccard_join, license_scan, line_runs, main_text, packing, passage_classifier, pieces, quality_rules, sharded_kmeans,
    training_order, vector_join, word_languages,
)
from geofleet.sources.tables import read_table


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Path of a tokenizer file in ``folder``, which defaults to TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def pack_by_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Where every piece of every document lies in the packed sequences, with a checksum of its ids."""
    docs = read_table(spark, tables_dir, "documents")
    pieces = packing.pack_documents(spark, docs, tokenizer_file("byte_bpe_50k.json"))
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def quality_rule_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's rule counts and whether it is kept."""
    judged = quality_rules.apply_rules(read_table(spark, tables_dir, "documents"))
    return judged.select("doc_id", "quality.*")


def shared_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's lines before and after shared lines are dropped, with a digest of what stays."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    kept = line_runs.drop_shared_lines(spark, docs)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.encode("text", "UTF-8"), 256).alias("kept_sha256"))


def license_notices(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's license phrases and notices: counts, span, labels and the best match's similarity."""
    found = license_scan.scan_notices(spark, read_table(spark, tables_dir, "documents"))
    labels = F.transform("matches", lambda m: m["label"])
    exact = F.transform(F.filter("matches", lambda m: m["exact"]), lambda m: m["label"])
    return found.select(
        "doc_id", "n_words", "n_base", "first_word", "last_word",
        F.array_join(F.array_sort(F.array_distinct(exact)), ",").alias("base_labels"),
        F.array_join(F.array_sort(F.array_distinct(labels)), ",").alias("labels"),
        F.coalesce(F.array_max(F.transform("matches", lambda m: m["similarity"])), F.lit(0.0)).alias("score"),
    )


def held_out(parts: int = 4, part: int = 2) -> Column:
    """True for the part of the documents that no model learns from."""
    return F.crc32(F.encode(F.coalesce(F.col("doc_id").cast("string"), F.lit("")), "UTF-8")) % parts == part


def training_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    """(doc_id, label) of the documents that a quality model may learn from."""
    labels = read_table(spark, tables_dir, "labels").where(~held_out())
    return labels.select("doc_id", F.col("quality").alias("label"))


def passage_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's quality score, learnt from three quarters of the labels; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    scored = passage_classifier.score(spark, docs, passage_classifier.train(spark, docs, training_labels(spark, tables_dir)))
    return scored.select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= 0.7).cast("int").alias("predicted"))


def page_main_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page's main text and its length."""
    texts = main_text.extract_main_text(spark, read_table(spark, tables_dir, "pages"))
    return texts.withColumn("n_chars", F.length("text").cast("long"))


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's group of near copies: three-word shingles, similarity of nine tenths or more."""
    return jaccard_join.similar_documents(spark, read_table(spark, tables_dir, "documents"), width=3, percent=90)


def near_vectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every vector's links at a cosine of 0.98 or more within its label, its group, and whether it is the one to keep."""
    joined = vector_join.similar_vectors(spark, read_table(spark, tables_dir, "embeddings"))
    return joined.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def piece_round_trip(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every text chunk's SentencePiece ids, as a count and a checksum, and a digest of what they decode to."""
    model = tokenizer_file("piece_bpe_32k.model")
    encoded = pieces.encode_texts(spark, read_table(spark, tables_dir, "documents"), model)
    counted = encoded.withColumns({"n_ids": (F.length("ids") / 4).cast("long"), "ids_crc32": F.crc32("ids")})
    decoded = pieces.decode_ids(spark, counted, model)
    return decoded.withColumn("decoded_sha256", F.sha2(F.encode("text", "UTF-8"), 256)).drop("text")


def training_records(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write all documents as shards in training order and list every sequence's place in them."""
    docs = read_table(spark, tables_dir, "documents")
    return training_order.write_training_order(spark, docs, tokenizer_file("byte_bpe_50k.json"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every 64-part vector's cluster after ten exact k-means rounds, with its distance and the cluster's."""
    return sharded_kmeans.cluster_vectors(spark, read_table(spark, tables_dir, "embeddings"))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's language, learnt from two thirds of the labelled texts; the rest is held out."""
    docs = read_table(spark, tables_dir, "documents")
    out = held_out(3, 1)
    model = word_languages.fit(*word_languages.training_sample(docs.where(~out)))
    return word_languages.label_languages(spark, docs, model).select("doc_id", out.alias("held_out"), "lang_pred", "score")


def benchmark_like_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and the rank of the twentieth that is drawn by it."""
    weighted = importance.importance_weights(spark, read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return importance.draw_documents(spark, weighted).select("doc_id", "n_features", "weight", "score", F.col("rank").cast("long"))
