"""Queries that run each corpus operator with production settings on a directory of ``<table>.parquet`` files."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, crc32, length, lit, lower, sha2

from tablewright.llm.decontamination import mark_contaminated
from tablewright.llm.documents import text_or_empty
from tablewright.llm.jaccard_join import jaccard_components
from tablewright.llm.language_id import LanguageProfiles
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.near_dedup import near_duplicate_components
from tablewright.llm.piece_codec import encode_texts
from tablewright.llm.piece_model import PieceModel
from tablewright.llm.quality_model import QualityModel
from tablewright.llm.quality_rules import STATISTICS, apply_quality_rules
from tablewright.llm.sharding import assign_shards
from tablewright.llm.site_templates import extract_main_text
from tablewright.llm.token_counts import LongestMatchCounter, count_tokens
from tablewright.llm.vector_codes import ProductQuantizer
from tablewright.operators.joins import GROUP_COUNT_COL, join_lookup
from tablewright.scratch import stage

TOKENIZER_DIR = "TOKENIZER_DIR"
PIECE_MODEL_FILE = "piece_bpe_32k.model"
N_SHARDS = 16


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{data_dir.rstrip('/')}/{name}.parquet")


def load_piece_model(tokenizer_dir: str | None = None) -> PieceModel:
    """Load the production tokenizer from ``tokenizer_dir``, falling back to the ``TOKENIZER_DIR`` environment variable."""
    model_dir = tokenizer_dir or os.environ.get(TOKENIZER_DIR)
    if not model_dir:
        raise ValueError(
            f"pass the folder that holds {PIECE_MODEL_FILE}, or set {TOKENIZER_DIR}"
        )
    return PieceModel.load(os.path.join(model_dir, PIECE_MODEL_FILE))


def is_held_out() -> Column:
    """Return a predicate that selects the one third of document ids held out from all training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop lines found in 10 or more documents, and return each document's line counts and cleaned-text SHA-256."""
    cleaned = drop_repeated_lines(
        read_corpus_table(spark, data_dir, "documents"), min_documents=10
    )
    return cleaned.select(
        "doc_id",
        "n_lines",
        "n_dropped",
        sha2(text_or_empty(), 256).alias("kept_sha256"),
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    texts = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_blocks", "n_template_blocks"
    )


def sentencepiece_codec(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token ids and whether they decode back to the original text."""
    encoded = encode_texts(
        read_corpus_table(spark, data_dir, "documents"), load_piece_model(tokenizer_dir)
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language using profiles fitted on the training split."""
    docs = read_corpus_table(spark, data_dir, "documents")
    predictions = LanguageProfiles.fit(docs.where(~is_held_out())).identify(docs)
    return predictions.select(
        "doc_id", is_held_out().alias("held_out"), "lang_pred", "score"
    )


def minhash_near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents into connected components, using a shingle similarity of at least 0.85."""
    return near_duplicate_components(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.85
    )


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the benchmark items found in each document and their positions."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    item_ids = col("matches.item_id").alias("item_ids")
    return mark_contaminated(docs, benchmark).select(
        "doc_id", "contaminated", item_ids, "matches"
    )


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and quality flags, using ``source`` as the host for boilerplate removal."""
    flagged = apply_quality_rules(
        read_corpus_table(spark, data_dir, "documents"), host="source"
    )
    return flagged.select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        "kept",
        "depleted",
        "n_removed_lines",
        "n_removed_words",
    )


def sharding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of 16 shards of roughly equal byte size, and add a text checksum."""
    docs = read_corpus_table(spark, data_dir, "documents").withColumn(
        "text_crc32", crc32(text_or_empty())
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assign_shards(docs, N_SHARDS).select(
        "doc_id", "size", "text_crc32", strategy, "shard", "slot", grown_shard
    )


def quality_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality using a model fitted on the training split.

    Text length is the only metadata feature, so that no language or source is favoured. It is recomputed
    because the stored value may be missing or stale.
    """
    docs, labels = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    docs = docs.withColumn("n_chars", length(text_or_empty()))
    scored = QualityModel.fit(
        docs, labels.where(~is_held_out()), metadata=["n_chars"]
    ).score(docs)
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return scored.select("doc_id", is_held_out().alias("held_out"), "score", predicted)


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's tokens using greedy longest-match tokenization."""
    counter = LongestMatchCounter.from_piece_model(load_piece_model(tokenizer_dir))
    counts = count_tokens(read_corpus_table(spark, data_dir, "documents"), counter)
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown_words")


def vector_code_compression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compress each valid embedding by product quantization with eight subvectors.

    Returns the code, its quantization error, the total error for its label and a digest of the codebooks.
    """
    embeddings = read_corpus_table(spark, data_dir, "embeddings")
    quantizer = ProductQuantizer.fit(embeddings)
    encoded = stage(
        quantizer.encode(embeddings).select("vec_id", "label", "code", "error")
    )
    label_errors = encoded.groupBy("label").agg(
        F.sum("error").alias("label_error"), count("*").alias(GROUP_COUNT_COL)
    )
    digest = sha256(
        ",".join(map(str, quantizer.codebooks.ravel())).encode()
    ).hexdigest()
    return join_lookup(encoded, label_errors, ["label"]).select(
        "vec_id",
        lower(F.hex("code")).alias("code"),
        "error",
        "label_error",
        lit(digest).alias("codebooks_sha256"),
    )


def ngram_jaccard_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents into connected components, using an exact word-trigram Jaccard similarity of at least 0.9."""
    return jaccard_components(
        read_corpus_table(spark, data_dir, "documents"), threshold=0.9, shingle_words=3
    )
