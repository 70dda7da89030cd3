"""The corpus operators applied to a folder of tables: ``(spark, tables_dir) -> DataFrame``."""

from __future__ import annotations

import hashlib
import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from basketflow.llm import centroid_clusters, language_id, packed_sequences, personal_data, repeated_text, simhash, source_divergence, stateful_dedup, toxicity, unigram, web_archive, winnowing
from basketflow.session import work_dir
from basketflow.sources.tables import read_table


def documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "documents")


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which document stands for each text: the one with the largest id of all equal texts."""
    found = stateful_dedup.exact_duplicates(documents(spark, tables_dir).select("doc_id", "text"))
    return found.select(
        F.col("id").alias("doc_id"),
        F.col("held.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        "kept",
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SimHash fingerprint of every document and the smallest document it is linked with."""
    found = simhash.near_duplicates(documents(spark, tables_dir))
    return found.select(
        F.col("id").alias("doc_id"),
        F.lpad(F.lower(F.hex("simhash")), 16, "0").alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def fold(id_col: str, folds: int) -> Column:
    """The fold of a row: the CRC-32 of its identifier's text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def toxicity_model(spark: SparkSession, tables_dir: str) -> toxicity.LinearModel:
    """Fitted on the labelled documents outside fold 0 of 5."""
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic").where(fold("doc_id", 5) != 0)
    return toxicity.fit_sample(documents(spark, tables_dir), labels, "doc_id", "text", "toxic")


def toxicity_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How toxic each document is, by a model that never saw fold 0 of 5."""
    score = toxicity.score_column(toxicity_model(spark, tables_dir), "text")
    return (
        documents(spark, tables_dir)
        .select("doc_id", F.coalesce(fold("doc_id", 5) == 0, F.lit(False)).alias("held_out"), score.alias("score"))
        .withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Personal data in every document: counts and digest of the base spans, and all spans as text."""
    docs = documents(spark, tables_dir).select("doc_id", "text")
    found = docs.select("doc_id", personal_data.span_column(personal_data.fit_tagger(docs), "text").alias("found"))

    def as_text(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    base = F.filter("found", lambda s: s["rule"])
    kinds = F.transform(base, lambda s: s["kind"])
    counts = [(F.size(kinds) - F.size(F.array_remove(kinds, kind))).cast("long").alias(f"n_{kind}") for kind in personal_data.KINDS]
    return found.select("doc_id", *counts, F.sha2(as_text(base), 256).alias("base_sha256"), as_text(F.col("found")).alias("spans"))


def tokenizer_file(name: str) -> str:
    """Content of a tokenizer file in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as f:
        return f.read()


def pack_sequences(docs: DataFrame) -> DataFrame:
    """The token ids of every piece of ``docs``, with its sequence and its offset there."""
    pieces = packed_sequences.token_pieces(docs, tokenizer_file("word_bpe_49k.json"))
    return packed_sequences.place_pieces(pieces).withColumnRenamed("id", "doc_id")


def packed_documents(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Place and digest of all documents' pieces, packed into sequences of at most 4,096 tokens."""
    packed = pack_sequences(documents(spark, tables_dir))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"), "sequence_id", "offset")


def languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Language of each document, by a network that never saw fold 1 of 3."""
    docs = documents(spark, tables_dir).select("doc_id", "text", "lang")
    net = language_id.fit_sample(docs.where(fold("doc_id", 3) != 1))
    found = docs.select(
        "doc_id",
        F.coalesce(fold("doc_id", 3) == 1, F.lit(False)).alias("held_out"),
        language_id.language_column(net, "text").alias("found"),
    )
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprints of every document and of an edited copy whose second half comes from the next document."""
    docs = documents(spark, tables_dir).select(F.col("doc_id").alias("id"), F.coalesce("text", F.lit("")).alias("text"))
    half = F.floor(F.length("text") / 2).cast("int")
    head = F.substring("text", F.lit(1), F.length("text") - half)
    marks = (
        winnowing.with_next(docs)
        .select("*", F.concat(head, F.substring("next", F.lit(1), half)).alias("edited"), F.octet_length(head).alias("cut"))
        .select(
            "id", F.length("text").cast("long").alias("n_chars"), F.sha2("edited", 256).alias("edited_sha256"), "prints", "next_prints",
            winnowing.joined_fingerprint("edited", "cut", "prints", "next_prints").alias("edited_prints"),
        )
    )
    return marks.select(
        F.col("id").alias("doc_id"), "n_chars", "edited_sha256",
        winnowing.as_text(F.col("prints")).alias("fingerprint"),
        winnowing.as_text(F.col("edited_prints")).alias("edited_fingerprint"),
        winnowing.likeness(F.col("prints"), F.col("edited_prints")).alias("near_edited"),
        winnowing.likeness(F.col("prints"), F.col("next_prints")).alias("near_next"),
    )


def piece_model(name: str) -> bytes:
    """Content of a piece vocabulary in the folder that TOKENIZER_DIR names."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as f:
        return f.read()


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Number of unigram tokens of each document."""
    return unigram.token_counts(documents(spark, tables_dir), piece_model("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def encodings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best unigram encodings of each document, and whether the best decodes to its text."""
    return unigram.encodings(documents(spark, tables_dir), piece_model("piece_bpe_32k.model")).withColumnRenamed("id", "doc_id")


def repeated_passages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What stays of each document once every 100-byte string that occurred earlier is removed."""
    found = repeated_text.remove_repeats(documents(spark, tables_dir))
    return found.select(F.col("id").alias("doc_id"), "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How far the sources of each language differ in their words, and the words that set each source apart."""
    return source_divergence.source_divergence(documents(spark, tables_dir))


def embedding_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The cluster of every embedding, how far it lies from the centroid, and how tight the clusters are."""
    found = centroid_clusters.cluster_vectors(
        read_table(spark, tables_dir, "embeddings"), lambda i: F.sha2(F.concat(F.lit("3:"), i.cast("string")).cast("binary"), 256)
    )
    spread = {r.cluster: int(r.inertia) for r in found.members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in found.centroids.tolist()]
    clusters = spark.createDataFrame(
        [(j, spread.get(j, 0), sum(spread.values()), d) for j, d in enumerate(digests)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return found.members.withColumnRenamed("id", "vec_id").join(F.broadcast(clusters), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def page_captures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every page written to a web archive and read back: payload size and digest, and which page holds the payload."""
    pages = read_table(spark, tables_dir, "pages")
    archive = work_dir(spark, "web-archive")
    web_archive.write_archive(pages, archive)
    kind = pages.schema["page_id"].dataType
    return web_archive.captures(spark, archive).select(
        web_archive.row_id(F.col("record_id")).cast(kind).alias("page_id"), "payload_bytes", F.col("digest").alias("payload_digest"),
        F.col("type").alias("record_type"), web_archive.row_id(F.col("refers_to")).cast(kind).alias("refers_to"),
        F.col("request.record_id").alias("request_id"), F.col("metadata.record_id").alias("metadata_id"),
    )
