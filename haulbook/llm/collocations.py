"""Find collocations: phrases that occur far more often than the counts of their parts predict.

Only the highest-order n-grams are counted directly. Each word starts one window, made of the word
and its ``lead`` columns and padded where the phrase ends. Every occurrence of a shorter phrase is
then the prefix of exactly one window, so a ROLLUP over the window columns counts all lower orders.
"""

from __future__ import annotations

import operator
from functools import reduce
from itertools import accumulate
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from haulbook.llm.expressions import to_valid_text
from haulbook.operators.bloom import BloomFilter
from haulbook.operators.joins import lookup
from haulbook.operators.ordered import with_row_number
from haulbook.session import materialize, estimate_task_count

# Delimiters that a phrase cannot span, and the default code for texts with a null language.
PIECE_BREAKS = ".,;:!?\n\x0b\x0c\r"
UNKNOWN_LANGUAGE = "und"

_PADDING = ""


def find_collocations(
    docs: DataFrame,
    *,
    longest: int = 5,
    min_count: int = 100,
    nested_percent: int = 100,
    top: int = 2000,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Return the ``top`` collocations of 2 to ``longest`` words for each language.

    The columns are ``lang``, ``rank``, ``phrase``, its count ``a``, the counts ``l`` and ``r`` of
    its left and right parts, the language's word count ``n``, and ``score``, which is exactly
    floor(1000 a n / (l r)). Each phrase uses its lowest-scoring split, or the leftmost on a tie.
    A phrase is dropped if it occurs fewer than ``min_count`` times, or if a longer phrase that
    contains it has at least ``nested_percent`` percent of its count. Ties in score are broken by
    count and then by the phrase's byte order.

    Tokenisation, nulls, long texts and duplicate rows are handled as in :func:`count_phrases`.
    Empty input returns no rows.
    """
    counts = count_phrases(
        docs, longest=longest, min_count=min_count, text=text, lang=lang
    )
    candidates = counts.filter("length > 1").select(
        "lang",
        "phrase",
        F.split("phrase", " ").alias("words"),
        "length",
        F.col("count").alias("a"),
    )
    scored = _find_min_score_splits(
        _drop_nested_phrases(candidates, longest, nested_percent), counts
    )
    sort_order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    ranked = with_row_number(scored, sort_order, "rank", by=["lang"]).filter(
        F.col("rank") <= top
    )
    return ranked.select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def count_phrases(
    docs: DataFrame,
    *,
    longest: int = 5,
    min_count: int = 100,
    text: str = "text",
    lang: str = "lang",
) -> DataFrame:
    """Materialize the ``lang``, ``phrase``, ``length`` and ``count`` of every frequent phrase.

    ASCII letters are lower-cased, texts are split into segments at :data:`PIECE_BREAKS`, and
    segments into words at spaces and tabs. Overlapping occurrences are all counted. The empty
    phrase, of length 0, holds the total word count of its language.

    A null text has no words and a null language becomes ``und``. Long texts are never truncated,
    duplicate rows are each counted, and other columns are ignored.
    """
    if longest < 2:
        raise ValueError("a phrase has at least two words")
    texts = _deduplicate_texts(docs, text, lang)
    bigram_filter = _build_bigram_filter(_words(texts), min_count)
    word_cols = [f"word_{i}" for i in range(longest)]
    # Repartition by text before exploding, so the per-text window needs no shuffle of the words.
    partitioned = texts.repartition(estimate_task_count(texts), "number")
    windows = _build_padded_windows(_words(partitioned), bigram_filter, word_cols)
    window_counts = materialize(
        windows.groupBy("lang", *word_cols).agg(F.sum("copies").alias("count"))
    )

    # A prefix that ends in padding counts only the windows that stop there, so it is not a phrase.
    # Spark applies this filter to every prefix before summing; plain comparisons stay in codegen.
    prefixes = window_counts.rollup("lang", *word_cols).agg(
        F.sum("count").alias("count")
    )
    phrase_words = F.array_compact(F.array(*word_cols))
    unpadded = (~F.col(name).eqNullSafe(_PADDING) for name in word_cols)
    is_phrase = reduce(operator.and_, unpadded, F.isnotnull("lang"))
    return materialize(
        prefixes.filter((F.col("count") >= min_count) & is_phrase).select(
            "lang",
            F.array_join(phrase_words, " ").alias("phrase"),
            F.size(phrase_words).alias("length"),
            "count",
        )
    )


def _deduplicate_texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    """Deduplicate and normalise texts, adding an id (``number``) and a row count (``copies``)."""
    language = F.coalesce(F.col(lang).cast("string"), F.lit(UNKNOWN_LANGUAGE))
    grouped = docs.groupBy(language.alias("lang"), to_valid_text(text).alias("text"))
    normalised_text = F.translate(
        "text",
        f"{ascii_uppercase}\t{PIECE_BREAKS}",
        f"{ascii_lowercase} {',' * len(PIECE_BREAKS)}",
    )
    new_cols = {"text": normalised_text, "number": F.monotonically_increasing_id()}
    return materialize(grouped.agg(F.count("*").alias("copies")).withColumns(new_cols))


def _words(texts: DataFrame) -> DataFrame:
    """Explode texts into words, adding the next word (``following``) and bigram hash (``pair``).

    Both are null for the last word of a segment.
    """
    segments = texts.select(
        "number",
        "lang",
        "copies",
        F.posexplode(F.split("text", ",")).alias("piece", "text"),
    )
    words = segments.withColumn("words", F.array_remove(F.split("text", " "), ""))
    words = words.select("*", F.posexplode_outer("words").alias("position", "word"))
    next_word = F.get("words", F.col("position") + 1)
    bigram_hash = F.when(next_word.isNotNull(), F.xxhash64("lang", "word", next_word))
    new_cols = {"following": next_word, "pair": bigram_hash}
    return words.dropna(subset="word").withColumns(new_cols).drop("text", "words")


def _build_bigram_filter(words: DataFrame, min_count: int) -> BloomFilter:
    bigram_counts = (
        words.dropna(subset="pair").groupBy("pair").agg(F.sum("copies").alias("count"))
    )
    frequent_bigrams = materialize(
        bigram_counts.filter(F.col("count") >= min_count).select("pair")
    )
    return BloomFilter.of(frequent_bigrams, frequent_bigrams.count())


def _build_padded_windows(
    words: DataFrame, bigram_filter: BloomFilter, word_cols: list[str]
) -> DataFrame:
    """Build the window starting at each word, padded from the segment end or first rare bigram.

    A frequent phrase cannot contain a rare bigram, so padding early does not affect retained
    counts. It makes most windows duplicates, which partial aggregation merges before the shuffle.
    """
    window_spec = Window.partitionBy("number").orderBy("piece", "position")
    # Each row holds its next word, or null if the phrase ends, so each further word takes one lead.
    next_word = F.when(bigram_filter.may_hold(F.col("pair")), F.col("following"))
    lead_cols = [
        F.lead("following", offset).over(window_spec)
        for offset in range(1, len(word_cols) - 1)
    ]
    pruned = words.withColumn("following", next_word)
    windows = pruned.select("lang", "copies", "word", "following", *lead_cols)
    prefix_not_null = accumulate(map(F.isnotnull, word_cols), operator.and_)
    padded_cols = {
        name: F.when(in_phrase, F.col(name)).otherwise(_PADDING)
        for name, in_phrase in zip(word_cols, prefix_not_null)
    }
    return windows.toDF("lang", "copies", *word_cols).withColumns(padded_cols)


def _drop_nested_phrases(
    candidates: DataFrame, longest: int, nested_percent: int
) -> DataFrame:
    """Drop candidates nested in a longer one with at least ``nested_percent`` of their count."""
    subphrases = [
        F.when(F.col("length") >= max(start + size - 1, size + 1), _part(start, size))
        for size in range(2, longest + 1)
        for start in range(1, longest - size + 2)
    ]
    superphrase_counts = (
        candidates.select(
            "lang",
            F.explode(F.array_compact(F.array(*subphrases))).alias("phrase"),
            "a",
        )
        .groupBy("lang", "phrase")
        .agg(F.max("a").alias("longer"))
    )
    is_subsumed = 100 * _to_wide_decimal("longer") >= nested_percent * _to_wide_decimal(
        "a"
    )
    return lookup(
        candidates,
        superphrase_counts,
        ["lang", "phrase"],
        "left_anti",
        where=is_subsumed,
    )


def _find_min_score_splits(candidates: DataFrame, counts: DataFrame) -> DataFrame:
    """Return each candidate with ``l``, ``r``, ``n`` and ``score`` for its lowest-scoring split."""
    split_pos = F.col("cut")
    splits = candidates.withColumn(
        "cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1))
    )
    for name, part in {
        "l": _part(1, split_pos),
        "r": _part(split_pos + 1, F.col("length")),
    }.items():
        part_counts = counts.select(
            "lang", F.col("phrase").alias("part"), F.col("count").alias(name)
        )
        splits = lookup(splits.withColumn("part", part), part_counts, ["lang", "part"])
    totals = counts.filter("length = 0").select("lang", F.col("count").alias("n"))
    score = F.call_function(
        "div",
        1000 * _to_wide_decimal("a") * _to_wide_decimal("n"),
        _to_wide_decimal("l") * _to_wide_decimal("r"),
    )
    min_split = F.min(F.struct(score.alias("score"), "cut", "l", "r", "n")).alias(
        "weakest"
    )
    scored = (
        lookup(splits, totals, "lang").groupBy("lang", "phrase", "a").agg(min_split)
    )
    return scored.select("lang", "phrase", "a", "weakest.*")


def _part(start: int | Column, size: int | Column) -> Column:
    return F.array_join(F.slice("words", start, size), " ")


def _to_wide_decimal(count: str) -> Column:
    """Cast a count column to decimal, so that products of up to 38 digits are exact."""
    return F.col(count).cast("decimal(19,0)")
