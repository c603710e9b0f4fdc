"""Detect benchmark contamination in training documents using only DataFrame functions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from haulbook.llm.expressions import fingerprint, let, lower_ascii
from haulbook.llm.positional_index import PositionalIndex, extract_words
from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.session import materialize
from haulbook.sources.storage import scratch_folder

_ARRAY_COLUMNS = ("items", "near_items", "passages")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    slop: int = 0,
    *,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
) -> DataFrame:
    """Search an index of the documents for every ``window``-word n-gram of each benchmark item.

    An item shorter than ``window`` forms a single n-gram, and an item with no words forms none.
    Returns one row per document row, with its key and:

    - ``n_words``: the word count;
    - ``n_hit``: the number of words covered by an exact n-gram match;
    - ``items``: the sorted keys of the items with an exact match;
    - ``near_items``: the same for proximity matches, whose words may be ``slop`` positions off;
    - ``passages``: the ``first`` and ``last`` position of each contiguous span of matched words.

    A null text has no words. Rows with null or duplicate keys are evaluated independently. Items
    that share a key are listed once, and an item with a null key matches words but is not listed.
    An empty benchmark matches nothing, and an empty ``documents`` returns no rows. Texts are
    indexed in full regardless of length. Other columns of both inputs are ignored.
    """
    if window < 1:
        raise ValueError("a window needs at least one word")
    with scratch_folder(documents.sparkSession, "contamination") as scratch_dir:
        windows = materialize(
            _build_benchmark_windows(benchmark, window, item_key, item_text),
            scratch_dir,
        )
        phrases = windows.select("terms").distinct()
        phrases_with_ids = phrases.withColumn("phrase", F.monotonically_increasing_id())
        phrases = materialize(phrases_with_ids, scratch_dir)
        index = PositionalIndex.build(
            documents, f"{scratch_dir}/index", key=key, text=text
        )
        matches = index.search(phrases, slop, scratch_dir)

        phrase_items = lookup(windows, phrases, "terms", "inner").select(
            "phrase", "item"
        )
        matched_items = (
            lookup(
                matches.select("document", "phrase", "exact").distinct(),
                phrase_items,
                "phrase",
            )
            .groupBy("document")
            .agg(
                F.sort_array(
                    F.collect_set(F.when(F.col("exact"), F.col("item")))
                ).alias("items"),
                F.sort_array(F.collect_set("item")).alias("near_items"),
            )
        )
        match_summary = lookup(
            matched_items,
            _merge_matches_into_passages(matches.filter("exact")),
            "document",
        )
        report = lookup(index.documents(), match_summary, "document").select(
            F.col("id").alias(key),
            "n_words",
            F.coalesce("n_hit", F.lit(0)).alias("n_hit"),
            *[F.coalesce(name, F.array()).alias(name) for name in _ARRAY_COLUMNS],
        )
        return materialize(report)


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    *,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Drop rows in which :func:`find_contamination` finds an exact match, preserving all columns."""
    row_fingerprint = fingerprint(key, text).alias("source")
    keyed_texts = documents.select(row_fingerprint, F.col(text).alias("text"))
    report = find_contamination(keyed_texts, benchmark, window, key="source")
    contaminated = broadcast_if_small(
        report.filter(F.col("n_hit") > 0).select("source").distinct()
    )
    keyed_rows = documents.select(F.struct("*").alias("row"), row_fingerprint)
    return keyed_rows.join(contaminated, "source", "anti").select("row.*")


def _build_benchmark_windows(
    benchmark: DataFrame, window: int, key: str, text: str
) -> DataFrame:
    """Return one row per benchmark ``item`` and distinct n-gram (``terms``)."""

    def build_ngrams(words):
        offsets = F.sequence(F.lit(0), F.least(F.size(words), F.lit(window)) - 1)
        starts = F.sequence(F.lit(0), F.greatest(F.size(words) - window, F.lit(0)))
        ngrams = F.transform(
            starts,
            lambda start: F.transform(offsets, lambda offset: words[start + offset]),
        )
        return F.when(F.size(words) > 0, ngrams)

    windows = let(F.transform(extract_words(text), lower_ascii), build_ngrams)
    return benchmark.select(
        F.col(key).alias("item"), F.explode(windows).alias("terms")
    ).distinct()


def _merge_matches_into_passages(matches: DataFrame) -> DataFrame:
    """Count each document's matched positions and merge them into contiguous spans."""
    positions = matches.select(
        "document", F.explode(F.sequence("first", "last")).alias("position")
    )
    hits = positions.groupBy("document").agg(
        F.sort_array(F.collect_set("position")).alias("hit")
    )

    def find_boundaries(step: int):
        return F.filter(
            "hit", lambda pos, i: ~F.get("hit", i + step).eqNullSafe(pos + step)
        )

    spans = F.zip_with(
        find_boundaries(-1),
        find_boundaries(1),
        lambda a, b: F.struct(a.alias("first"), b.alias("last")),
    )
    return hits.select(
        "document", F.size("hit").cast("long").alias("n_hit"), spans.alias("passages")
    )
