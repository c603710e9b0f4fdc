"""Five-stage pipeline that turns raw documents into training tokens.

Each stage consumes the full output of the previous one. Null and empty texts are kept or dropped
based on the classifier's score for the empty string, and pass through later stages unchanged.
Rows are identified by id and text together, so null and duplicate ids are safe. Only the columns
of ``documents`` are propagated. Every stage processes texts of any length without truncation, and
returns an empty table for empty input.

If the session has no Arrow batch size limit, the stages set one and leave it in place, because
their results are evaluated lazily. :func:`run` unsets it on exit.

    spark-submit corpus_pipeline.py TABLES OUTPUT
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.batches import ARROW_BATCH_BYTES_CONF, limit_arrow_batch_size
from haulbook.llm.decontamination import drop_contaminated
from haulbook.llm.expressions import to_valid_text
from haulbook.llm.jaccard_join import drop_near_duplicates
from haulbook.llm.quality import score_quality, train_quality_model
from haulbook.llm.secret_scan import (
    build_training_samples,
    find_secrets,
    mask_spans,
    train_secret_model,
)
from haulbook.llm.sentence_pieces import SentencePieceModel, encode_texts
from haulbook.llm.tables import DOCUMENT_COLUMNS, read_table
from haulbook.llm.vocabularies import SENTENCEPIECE_MODEL_FILE
from haulbook.session import build_session, generate_work_path, write_table
from haulbook.sources.storage import job_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train a quality classifier on the labelled documents and drop documents scoring below 0.5."""
    limit_arrow_batch_size(spark)
    model = train_quality_model(docs, read_table(spark, sf_dir, "labels"))
    return (
        score_quality(docs, model)
        .filter(F.col("score") >= 0.5)
        .select(*DOCUMENT_COLUMNS)
    )


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate at 0.8 Jaccard similarity of five-word shingles, keeping the lowest id."""
    limit_arrow_batch_size(spark)
    return drop_near_duplicates(docs.select(*DOCUMENT_COLUMNS), width=5, threshold=0.8)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that share ten consecutive words with a benchmark item."""
    benchmark_df = read_table(spark, sf_dir, "benchmark")
    return drop_contaminated(docs.select(*DOCUMENT_COLUMNS), benchmark_df, window=10)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mask detected secrets and recompute ``n_chars`` for the affected documents."""
    scanned_df = find_secrets(docs, train_secret_model(build_training_samples(docs)))
    masked_df = scanned_df.withColumn("text", mask_spans(F.col("text"), F.col("spans")))
    n_chars = F.when(F.size("spans") > 0, F.length("text")).otherwise(F.col("n_chars"))
    return masked_df.withColumn("n_chars", n_chars).select(*DOCUMENT_COLUMNS)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add SentencePiece token ``ids``, the token count and a ``lossless`` round-trip flag."""
    limit_arrow_batch_size(spark)
    model = SentencePieceModel.load(SENTENCEPIECE_MODEL_FILE)
    encoded_df = encode_texts(docs.select(*DOCUMENT_COLUMNS), model, decoded=True)
    counted_df = encoded_df.withColumn("n_tokens", F.size("ids").cast("long"))
    return counted_df.withColumn(
        "lossless", to_valid_text("text") == F.col("decoded")
    ).drop("decoded")


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("ngram_jaccard_join", keep_one_per_group),
    ("benchmark_decontamination", keep_uncontaminated),
    ("secret_scans", mask_secrets),
    ("sentencepiece_encoding", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each stage's output to the shared work directory."""
    work_dir = generate_work_path(spark, "corpus")
    docs = read_table(spark, sf_dir, "documents")
    had_batch_limit = spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is not None
    try:
        for name, stage in STAGES:
            docs = write_table(stage(spark, docs, sf_dir), f"{work_dir}/{name}")
    finally:
        if not had_batch_limit:
            spark.conf.unset(ARROW_BATCH_BYTES_CONF)
    return docs


def main() -> None:
    """Run the pipeline, write the result to a new Parquet table and delete intermediate tables."""
    parser = argparse.ArgumentParser(
        description="From raw documents to training tokens."
    )
    parser.add_argument(
        "tables", help="folder with documents, labels and benchmark as Parquet"
    )
    parser.add_argument("output", help="where to write the result; must not exist yet")
    args = parser.parse_args()
    spark = build_session("corpus pipeline")
    with job_scope(spark):
        run(spark, args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
