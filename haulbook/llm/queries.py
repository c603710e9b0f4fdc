"""Corpus queries that run each operator on its full table with production settings.

Each query summarizes the operator's output per row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from haulbook.llm.collocations import find_collocations
from haulbook.llm.decontamination import find_contamination
from haulbook.llm.embedding_dedup import cluster_embeddings
from haulbook.llm.exact_dedup import group_exact_duplicates
from haulbook.llm.expressions import lower_ascii, to_valid_text
from haulbook.llm.hard_negatives import mine_hard_negatives
from haulbook.llm.html_extraction import infer_templates, extract_main_text
from haulbook.llm.jaccard_join import cluster_by_jaccard
from haulbook.llm.language_model import score_texts, train_language_model
from haulbook.llm.quality import score_quality, train_quality_model
from haulbook.llm.secret_scan import (
    MODEL_KIND,
    SECRET_PATTERNS,
    build_training_samples,
    find_secrets,
    train_secret_model,
)
from haulbook.llm.sentence_pieces import SentencePieceModel, encode_texts
from haulbook.llm.tables import in_fold, read_table
from haulbook.llm.token_counts import BpeVocabulary, count_tokens
from haulbook.llm.url_filter import ALLOW, BLOCK, filter_urls
from haulbook.llm.vocabularies import BPE_VOCABULARY_FILE, SENTENCEPIECE_MODEL_FILE

TOKEN_LIMIT = 1024

# Active URL rules as (verdict, host, path prefix).
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's contaminated words and matching benchmark items by 10-gram overlap.

    ``n_near_items`` also counts items that match with words shifted by up to two positions.
    """
    documents = read_table(spark, folder, "documents")
    contamination = find_contamination(
        documents, read_table(spark, folder, "benchmark"), 10, slop=2
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        _count("items").alias("n_items"),
        _digest(F.sort_array(F.col("items").cast("array<string>"))).alias(
            "items_sha256"
        ),
        (F.col("n_hit") > 0).alias("contaminated"),
        _count("near_items").alias("n_near_items"),
    )


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Count each document's secrets by kind and list all spans, including model detections."""
    documents = read_table(spark, folder, "documents")
    model = train_secret_model(build_training_samples(documents))
    scanned = find_secrets(documents, model, whole_matches=True)

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column) -> Column:
        return F.transform(
            spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])
        )

    return scanned.select(
        "doc_id",
        *[_count(filter_spans(kind)).alias(f"n_{kind}") for kind in SECRET_PATTERNS],
        _digest(format_spans(filter_spans(*SECRET_PATTERNS))).alias("base_sha256"),
        F.array_join(format_spans(F.col("spans")), ",").alias("spans"),
        _count(filter_spans(MODEL_KIND)).alias(f"n_{MODEL_KIND}"),
    )


def near_duplicate_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster vectors within each label at cosine similarity 0.98 and flag the ones to keep."""
    clusters = cluster_embeddings(read_table(spark, folder, "embeddings"), 0.98)
    return clusters.withColumn(
        "kept", F.col("vec_id").eqNullSafe(F.col("component_id"))
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's cluster and link count at Jaccard 0.9 on three-word shingles."""
    clusters = cluster_by_jaccard(
        read_table(spark, folder, "documents"), width=3, threshold=0.9
    )
    return clusters.select("doc_id", "n_shingles", "component_id", "n_links")


def sentencepiece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's SentencePiece token count and digests of its ids and decoded text."""
    documents = read_table(spark, folder, "documents")
    return encode_texts(
        documents, SentencePieceModel.load(SENTENCEPIECE_MODEL_FILE), decoded=True
    ).select(
        "doc_id",
        _count("ids").alias("n_tokens"),
        _digest(F.col("ids").cast("array<string>")).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count bytes and tokens per document and flag those over the 1,024-token context limit."""
    documents = read_table(spark, folder, "documents")
    return count_tokens(documents, BpeVocabulary.load(BPE_VOCABULARY_FILE)).select(
        "doc_id",
        F.octet_length(to_valid_text("text")).cast("long").alias("n_bytes"),
        "n_tokens",
        (F.col("n_tokens") > TOKEN_LIMIT).alias("over_limit"),
    )


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to host trust and distrust scores."""
    rule_structs = F.array(*[F.struct(*map(F.lit, rule)) for rule in URL_RULES])
    rules = (
        spark.range(1).select(F.inline(rule_structs)).toDF("verdict", "host", "path")
    )
    return filter_urls(read_table(spark, folder, "pages"), rules)


def main_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Extract each page's main text by removing its host's boilerplate template."""
    pages = read_table(spark, folder, "pages")
    return extract_main_text(pages, infer_templates(pages)).select(
        "page_id",
        "url",
        "text",
        F.length("text").cast("long").alias("n_chars"),
        "has_template",
    )


def language_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return each document's unigram and context-mixing log probabilities.

    One of seven folds is held out from training.
    """
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(2, 7)
    model = train_language_model(documents.filter(~held_out))
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.total).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "bits_per_byte",
    )


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predict each document's probability of good quality, holding out a third of the labels."""
    documents = read_table(spark, folder, "documents")
    held_out = in_fold(1, 3)
    model = train_quality_model(
        documents, read_table(spark, folder, "labels").filter(~held_out)
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Group duplicate documents, ignoring ASCII case, and mark each group's highest id as kept."""
    lowercase_text = lower_ascii(to_valid_text("text")).alias("text")
    documents = read_table(spark, folder, "documents").select("doc_id", lowercase_text)
    hashed = documents.withColumn("text_sha256", F.sha2("text", 256))
    return group_exact_duplicates(hashed, keep=F.max, carry=["text_sha256"])


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    documents = read_table(spark, folder, "documents")
    return find_collocations(documents, longest=5, min_count=100, top=2000)


def hard_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Mine five positives with ten hard negatives each for every hundredth vector.

    Candidates come from the full table.
    """
    embeddings = read_table(spark, folder, "embeddings")
    return mine_hard_negatives(embeddings, is_anchor=F.col("vec_id") % 100 == 0)


def _count(values: str | Column) -> Column:
    return F.size(values).cast("long")


def _digest(texts: Column) -> Column:
    return F.sha2(F.array_join(texts, ","), 256)
