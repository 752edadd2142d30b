"""Convert raw documents to token ids: language filtering, line and near deduplication, decontamination, tokenization.

Each stage takes a SparkSession, the previous stage's output and the input table directory. All stages
except the last preserve the input columns, regardless of their names, and return an empty DataFrame
for empty input. Texts are never truncated.
"""

from __future__ import annotations

import argparse
import warnings

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when

from tablewright.llm.decontamination import mark_contaminated
from tablewright.llm.documents import pack_rows, unpack_rows
from tablewright.llm.edit_history import get_original_texts
from tablewright.llm.language_id import UNDETERMINED, LanguageProfiles
from tablewright.llm.line_dedup import drop_repeated_lines
from tablewright.llm.near_dedup import drop_near_duplicates
from tablewright.llm.piece_codec import encode_texts
from tablewright.llm.queries import load_piece_model, read_corpus_table
from tablewright.scratch import new_scratch_path, scratch_scope
from tablewright.session import build_session
from tablewright.sources.filesystem import hadoop_path

# More than four standard deviations above the cosine similarity between a language profile and unrelated text.
MIN_LANGUAGE_SCORE = 0.1
MIN_SIMILARITY = 0.8


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit language profiles on the rows labelled with ``lang`` and drop documents that match no profile.

    Null texts and texts without letters are dropped. A null ``lang`` alone does not exclude a row, and duplicate
    rows get the same result. If no profile can be fitted, warn and return the input unchanged.
    """
    profiles = LanguageProfiles.fit(docs)
    if not profiles.languages:
        warnings.warn(
            "no language could be learned, so no document is filtered",
            RuntimeWarning,
            stacklevel=2,
        )
        return docs
    predictions_df = profiles.identify(pack_rows(docs))
    is_known = (col("lang_pred") != UNDETERMINED) & (col("score") >= MIN_LANGUAGE_SCORE)
    return unpack_rows(predictions_df.where(is_known), {})


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate lines found in ten or more documents, keeping the first occurrence, and update ``n_chars``.

    Documents reduced to whitespace are dropped. Null and empty texts pass through unchanged, and
    duplicate rows count as one document.
    """
    deduped_df = drop_repeated_lines(pack_rows(docs), min_documents=10, keep_first=True)
    is_edited = col("n_dropped") > 0
    updated_columns = {"text": col("text")}
    if "n_chars" in docs.columns:
        updated_columns["n_chars"] = when(is_edited, length("text")).otherwise(
            col("row.n_chars")
        )
    return unpack_rows(
        deduped_df.where(~is_edited | col("text").rlike(r"\S")), updated_columns
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest id in each cluster of near duplicates (five-word shingle similarity of at least 0.8).

    Line deduplication can hide near duplicates by removing their shared lines, so a document that lost over 20%
    of its text is also compared using its original text from the ``documents`` table. Duplicate rows are reduced
    to one. Rows with no words or no id never match and are always kept.
    """
    originals_df = get_original_texts(
        docs, read_corpus_table(spark, sf_dir, "documents"), MIN_SIMILARITY
    )
    return drop_near_duplicates(
        docs, threshold=MIN_SIMILARITY, shingle_words=5, earlier_texts=originals_df
    )


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop all rows that contain a ``benchmark`` item, including duplicates. Null and empty texts are kept."""
    flagged_df = mark_contaminated(
        pack_rows(docs), read_corpus_table(spark, sf_dir, "benchmark")
    )
    return unpack_rows(flagged_df.where(~col("contaminated")), {})


def encode_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents, replacing ``text`` with ``token_ids``, ``n_tokens`` and ``round_trip``.

    Null and empty texts produce no token ids. Duplicate rows are each encoded.
    """
    return encode_texts(docs, load_piece_model()).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", remove_repeated_lines),
    ("minhash_near_dedup", remove_near_duplicates),
    ("benchmark_decontamination", remove_benchmark_leaks),
    ("sentencepiece_codec", encode_documents),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing each stage as Parquet for the next to read.

    The last stage writes to ``output`` if given, which must not already exist. After a stage is written, its
    intermediate results and the previous stage's output are deleted. Raises ``ValueError`` for a non-empty
    corpus with no ``lang`` labels, since it would bypass the language filter.
    """
    docs = read_corpus_table(spark, sf_dir, "documents")
    previous_dir = None
    if docs.where("lang IS NOT NULL").isEmpty() and not docs.isEmpty():
        raise ValueError("no document has a lang, so there is no language to learn")
    for stage_number, (_, apply_stage) in enumerate(STAGES, 1):
        stage_dir = (
            output
            if output and stage_number == len(STAGES)
            else new_scratch_path(spark)
        )
        with scratch_scope(spark):
            stage_df = apply_stage(spark, docs, sf_dir)
            stage_df.write.parquet(stage_dir, compression="zstd")
        if previous_dir:
            fs, path = hadoop_path(spark, previous_dir)
            fs.delete(path, True)
        docs = spark.read.schema(stage_df.schema).parquet(stage_dir)
        previous_dir = stage_dir
    return docs


def main() -> None:
    """Run the pipeline on the directory given on the command line and write the token ids as Parquet."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "input", help="a folder that holds documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the result")
    args = parser.parse_args()
    run(build_session(), args.input, args.output)


if __name__ == "__main__":
    main()
