"""A persisted positional inverted index with phrase search, using only DataFrame functions.

A term's postings are never collected into one row. They stay distributed across the index files,
and posting lists are intersected by joining on document and position, so neither a frequent term
nor a long document creates a hot key.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from haulbook.llm.expressions import lower_ascii
from haulbook.operators.combinations import skew_join
from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.session import materialize, write_table
from haulbook.sources.storage import scratch_folder

# Digits, ASCII letters and all non-ASCII characters.
WORD_PATTERN = r"[0-9A-Za-z\x{80}-\x{10FFFF}]+"

# End-of-document sentinel, safe because no word is empty. Its position is the document's length.
END = ""


def extract_words(text: str) -> Column:
    """Tokenize a text column into words, preserving case. Null yields an empty array."""
    return F.regexp_extract_all(
        F.coalesce(F.col(text).cast("string"), F.lit("")), F.lit(WORD_PATTERN), 0
    )


@dataclass(frozen=True)
class PositionalIndex:
    """Postings of ``term``, ``document`` and ``position``; ``END`` postings also hold the ``id``.

    ``document`` is a surrogate key, so rows with null or duplicate ids stay distinct. The small
    ``summary`` table holds the ``count`` of each term and a copy of the ``END`` postings.
    """

    postings: DataFrame
    summary: DataFrame

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> PositionalIndex:
        """Load an existing index from ``path``."""
        return cls(
            spark.read.parquet(f"{path}/postings"),
            spark.read.parquet(f"{path}/summary"),
        )

    @classmethod
    def build(
        cls, df: DataFrame, path: str, *, key: str = "doc_id", text: str = "text"
    ) -> PositionalIndex:
        """Index every word of each text, lowercasing ASCII only, in the new directory ``path``."""
        documents = df.select(
            F.col(key).alias("id"),
            F.monotonically_increasing_id().alias("document"),
            F.col(text).alias("text"),
        )
        words_with_end = F.concat(extract_words("text"), F.array(F.lit(END)))
        words = documents.select(
            "id", "document", F.posexplode(words_with_end).alias("position", "word")
        )
        postings = words.select(
            lower_ascii(F.col("word")).alias("term"),
            "document",
            "position",
            F.when(F.col("word") == END, F.col("id")).alias("id"),
        )
        postings = write_table(postings, f"{path}/postings")
        end_columns = [
            F.when(F.col("term") == END, F.col(name)).alias(name)
            for name in ("document", "position")
        ]
        summary = postings.groupBy("term", *end_columns, "id").count()
        return cls(postings, write_table(summary, f"{path}/summary"))

    def documents(self) -> DataFrame:
        """Return ``document``, ``id`` and ``n_words`` for every indexed row."""
        end_postings = self.summary.filter(F.col("term") == END)
        return end_postings.select(
            "document", "id", F.col("position").cast("long").alias("n_words")
        )

    def search(
        self, phrases: DataFrame, slop: int = 0, folder: str | None = None
    ) -> DataFrame:
        """Search for ``phrases``, each a unique ``phrase`` key with its lowercased ``terms``.

        Every posting of a phrase's rarest term gives a candidate start position. Candidates are
        pruned with the second rarest term's posting list, shifted by its offset, and the few that
        remain are verified against the other lists. A term may be up to ``slop`` words from its
        expected position, so one word can then match two equal terms of a phrase. A phrase without
        terms matches nothing.

        Returns ``phrase``, ``document``, the ``first`` and ``last`` matched positions, and
        ``exact``, which is true if every term is at its expected position. The result is
        materialized, under ``folder`` if given.
        """
        if slop < 0:
            raise ValueError("slop must not be negative")
        with scratch_folder(phrases.sparkSession, "search") as scratch:
            phrase_terms = materialize(self._rarest_first(phrases), scratch)
            starts = materialize(self._starts(phrase_terms, slop, scratch), scratch)
            probes = lookup(starts, phrase_terms, "phrase", "inner")
            probes = materialize(
                _expand_term_positions(probes, F.col("start") + F.col("offset"), slop),
                scratch,
            )
            positions = materialize(
                probes.select("document", "position").distinct(), scratch
            )
            candidate_postings = self.postings.join(
                broadcast_if_small(positions), positions.columns, "semi"
            )
            hits = lookup(
                probes,
                candidate_postings.drop("id"),
                ["document", "position", "term"],
                "inner",
            )

            distance = F.abs(F.col("position") - F.col("start") - F.col("offset"))
            nearest_hits = hits.groupBy(
                "phrase", "document", "start", "length", "offset"
            ).agg(F.min(F.struct(distance.alias("drift"), "position")).alias("at"))
            matches = nearest_hits.groupBy("phrase", "document", "start", "length").agg(
                F.count("*").alias("matched"),
                F.min("at.position").alias("first"),
                F.max("at.position").alias("last"),
                (F.max("at.drift") == 0).alias("exact"),
            )
            full_matches = matches.filter(F.col("matched") == F.col("length"))
            return materialize(
                full_matches.select("phrase", "document", "first", "last", "exact"),
                folder,
            )

    def _rarest_first(self, phrases: DataFrame) -> DataFrame:
        """Explode phrases into terms with ``offset`` and ``turn`` (rank by ascending frequency)."""
        phrase_terms = phrases.select(
            "phrase",
            F.size("terms").alias("length"),
            F.posexplode("terms").alias("offset", "term"),
        )
        term_counts = self.summary.filter(F.col("term") != END).select("term", "count")
        with_counts = lookup(phrase_terms, term_counts, "term")
        rarity_window = Window.partitionBy("phrase").orderBy(
            F.asc_nulls_first("count"), "offset"
        )
        return with_counts.withColumn("turn", F.row_number().over(rarity_window)).drop(
            "count"
        )

    def _starts(self, phrase_terms: DataFrame, slop: int, folder: str) -> DataFrame:
        """Find candidate starts from each phrase's two rarest terms, scanning the postings once."""
        rarest = phrase_terms.filter(F.col("turn") == 1).select(
            "phrase", "term", "offset"
        )
        second_rarest = phrase_terms.filter(
            F.col("turn") == F.least(F.lit(2), "length")
        ).select(
            "phrase",
            F.col("term").alias("second"),
            F.col("offset").alias("second_offset"),
        )
        rare_terms = (
            phrase_terms.filter(F.col("turn") <= 2)
            .groupBy("term")
            .agg(F.min("turn").alias("turn"))
        )
        rare_terms = broadcast_if_small(materialize(rare_terms, folder))
        ranked_postings = materialize(
            self.postings.drop("id").join(rare_terms, "term"), folder
        )
        term_postings = ranked_postings.drop("turn")
        rarest_postings = ranked_postings.filter(F.col("turn") == 1).drop("turn")
        candidates = skew_join(
            rarest_postings, rarest.join(second_rarest, "phrase"), "term", folder=folder
        ).select(
            "phrase",
            "document",
            (F.col("position") - F.col("offset")).alias("start"),
            F.col("second").alias("term"),
            "second_offset",
        )

        # Bin positions for the range join. A term's allowed positions span at most two bins.
        bin_width = 16 * slop + 1
        expected_position = F.col("start") + F.col("second_offset")
        bins = F.sequence(
            F.floor((expected_position - slop) / bin_width),
            F.floor((expected_position + slop) / bin_width),
        )
        pruned_candidates = lookup(
            candidates.withColumn("stretch", F.explode(bins)),
            term_postings.withColumn("stretch", F.floor(F.col("position") / bin_width)),
            ["document", "term", "stretch"],
            "left_semi",
            where=F.abs(F.col("position") - expected_position) <= slop,
        )
        return pruned_candidates.select("phrase", "document", "start").distinct()


def _expand_term_positions(
    probes: DataFrame, expected_position: Column, slop: int
) -> DataFrame:
    """Explode each row into one per ``position`` within ``slop`` of the expected position."""
    return probes.withColumn(
        "position",
        F.explode(F.sequence(expected_position - slop, expected_position + slop)),
    )
