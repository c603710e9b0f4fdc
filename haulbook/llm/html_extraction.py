"""Main text extraction from web pages using per-host template inference.

Tokens that a template emits together occur equally often on every page, so they form an
equivalence class (Arasu and Garcia-Molina, "Extracting structured data from web pages", 2003).
Classes that are large, frequent, ordered and nested make up the template, and the slots between
their tokens hold the content.

A host's pages are never collected into a single task. Each occurrence vector is represented by two
random projections, computed as sums, and order and nesting are checked by counting per-page votes.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from heapq import nlargest

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from haulbook.llm.batches import iter_slices, map_text_batches
from haulbook.llm.expressions import to_valid_text
from haulbook.llm.markup import HEADINGS, Page, PageParser
from haulbook.llm.page_layout import (
    find_class_arrangements,
    extract_main_blocks,
    collect_template_tokens,
)
from haulbook.llm.urls import extract_host
from haulbook.operators.joins import broadcast_if_small, lookup
from haulbook.session import condense
from haulbook.sources.storage import scratch_folder


@dataclass(frozen=True)
class TemplateThresholds:
    """Thresholds for including an equivalence class in a template.

    A class must occur on at least ``min_pages`` distinct pages and ``min_share`` of its host's
    pages, which bounds a template at ``1 / min_share`` times the token count of an average page.
    ``agreement`` is the fraction of those pages on which it must have the same order and slot.
    """

    min_pages: int = 4
    min_share: float = 0.1
    agreement: float = 0.9


def infer_templates(
    pages: DataFrame,
    thresholds: TemplateThresholds = TemplateThresholds(),
    *,
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Infer a template from all pages of each ``host``, omitting hosts that have none.

    ``classes`` lists the valid classes, each with the ``order`` of its tokens and the ``slot`` that
    it is nested in. Pages with the same headings and the same longest block are treated as
    duplicates and counted once. Pages without a host are ignored, and empty input returns no rows.
    """
    with scratch_folder(pages.sparkSession, "templates") as scratch:
        host_pages = pages.select(
            extract_host(url).alias("host"), F.col(html).alias("html")
        )
        outlines = condense(
            extract_page_outlines(host_pages.filter(F.col("host") != "")), scratch
        )
        classes = condense(find_equivalence_classes(outlines, thresholds), scratch)
        partial_votes = outlines.join(broadcast_if_small(classes), "host").mapInArrow(
            _count_arrangements,
            "host string, order array<long>, slot long, electorate long, votes long",
        )
        vote_shares = partial_votes.groupBy("host", "order", "slot", "electorate").agg(
            (F.sum("votes") / F.col("electorate")).alias("share")
        )
        accepted_by_host = vote_shares.filter(
            F.col("share") >= thresholds.agreement
        ).groupBy("host")
        return condense(
            accepted_by_host.agg(
                F.collect_list(F.struct("order", "slot")).alias("classes")
            )
        )


def extract_main_text(
    pages: DataFrame,
    templates: DataFrame,
    *,
    key: str = "page_id",
    url: str = "url",
    html: str = "html",
) -> DataFrame:
    """Return the key, URL, main ``text`` and ``has_template`` flag for each input row.

    The text comes from the template's content slots, as selected by :func:`extract_main_blocks`.
    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are joined by a blank line. A page whose host is missing or has no template is processed
    using only its own markup.

    Null or empty HTML yields an empty string, and long pages are never truncated. Ties between
    headlines or articles go to the first one. Duplicate rows are preserved, other columns are
    ignored, and empty input returns no rows.
    """
    df = pages.select(
        F.col(key).alias("id"),
        F.col(url).alias("url"),
        extract_host(url).alias("host"),
        to_valid_text(html).alias("html"),
    )
    schema = (
        StructType(df.schema.fields[:2])
        .add("text", "string")
        .add("has_template", "boolean")
    )
    joined = df.join(broadcast_if_small(templates), "host", "left")
    return joined.mapInArrow(_extract_text_batches, schema).toDF(
        key, url, "text", "has_template"
    )


def extract_page_outlines(pages: DataFrame) -> DataFrame:
    """Return the ``host`` and the page's token ``roles`` for each distinct article in ``html``."""

    def make_batch_fn():
        parser = PageParser()

        def extract_outlines(texts: pa.Array) -> list:
            parsed_pages = map(parser.read, texts.to_pylist())
            columns = zip(
                *((page.roles, _get_article_signature(page)) for page in parsed_pages)
            )
            return [pa.array(column, pa.list_(pa.int64())) for column in columns]

        return extract_outlines

    outlines = map_text_batches(
        pages, "html", make_batch_fn, "roles array<long>, gist array<long>"
    )
    by_article = outlines.groupBy("host", F.xxhash64("gist"))
    return by_article.agg(F.min("roles").alias("roles")).select("host", "roles")


def _get_article_signature(page: Page) -> list[int]:
    """Return the roles of a page's headings and of its longest block."""
    headings = [
        block for block in page.blocks if page.elements[block.element].name in HEADINGS
    ]
    return [
        block.role
        for block in headings + nlargest(1, page.blocks, lambda b: len(b.text))
    ]


def find_equivalence_classes(
    outlines: DataFrame, thresholds: TemplateThresholds = TemplateThresholds()
) -> DataFrame:
    """Return each host's count of ``pages`` and its frequent multi-token classes that contain a tag.

    Texts that co-occur without any markup of their own are a duplicated article, not a template.
    """

    def explode_roles(roles: Column, *values: Column) -> DataFrame:
        value_cols = [
            value.alias(name) for name, value in zip(("support", "x", "y"), values)
        ]
        page_roles = outlines.select("host", roles.alias("roles"), *value_cols)
        return page_roles.withColumn("role", F.explode("roles")).drop("roles")

    projections = [F.hash(F.xxhash64(F.lit(seed), "roles")) for seed in (1, 2)]
    all_occurrences = explode_roles(F.col("roles"), F.lit(0), *projections)
    distinct_occurrences = explode_roles(
        F.array_distinct("roles"), F.lit(1), F.lit(0), F.lit(0)
    )
    tokens = (
        all_occurrences.unionByName(distinct_occurrences)
        .groupBy("host", "role")
        .agg(*[F.sum(name).alias(name) for name in ("support", "x", "y")])
        .filter(F.col("support") >= thresholds.min_pages)
    )
    page_counts = outlines.groupBy("host").agg(F.count("*").alias("pages"))
    is_frequent = F.col("support") >= thresholds.min_share * F.col("pages")
    classes = (
        lookup(tokens, page_counts, "host", "inner", where=is_frequent)
        .groupBy("host", "pages", "support", "x", "y")
        .agg(F.collect_list("role").alias("members"))
        .filter(
            (F.size("members") > 1) & F.exists("members", lambda role: role % 2 == 0)
        )
    )
    class_list = F.collect_list(F.struct("support", "members")).alias("classes")
    return classes.groupBy("host", "pages").agg(class_list)


def _count_arrangements(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count the pages in each batch that use each order and slot of a class."""

    def build_class_index(row: dict) -> tuple:
        classes = row["classes"]
        class_by_role = {
            role: i
            for i, eq_class in enumerate(classes)
            for role in eq_class["members"]
        }
        return row["host"], [eq_class["support"] for eq_class in classes], class_by_role

    for batch in batches:
        votes = Counter()
        class_indexes = _map_cached_by_host(
            batch.select(["host", "classes"]), build_class_index
        )
        outlines = batch["roles"].to_numpy(zero_copy_only=False)
        for (host, supports, class_by_role), roles in zip(class_indexes, outlines):
            for class_id, (order, slot) in find_class_arrangements(
                roles.tolist(), class_by_role
            ).items():
                votes[host, order, slot, supports[class_id]] += 1
        if votes:
            types = (
                pa.string(),
                pa.list_(pa.int64()),
                pa.int64(),
                pa.int64(),
                pa.int64(),
            )
            columns = map(pa.array, [*zip(*votes), list(votes.values())], types)
            yield pa.record_batch(
                list(columns), ["host", "order", "slot", "electorate", "votes"]
            )


def _extract_text_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    def get_template_tokens(row: dict) -> set[int]:
        return collect_template_tokens(
            (eq_class["order"], eq_class["slot"]) for eq_class in row["classes"] or ()
        )

    parser = PageParser()
    for batch in batches:
        templates = _map_cached_by_host(
            batch.select(["host", "classes"]), get_template_tokens
        )
        offset = 0
        for pages in iter_slices(batch["html"]):
            texts, has_template = [], []
            for html, template in zip(pages.to_pylist(), templates):
                texts.append(
                    "\n\n".join(extract_main_blocks(parser.read(html), template))
                )
                has_template.append(bool(template))
            passthrough = batch.select(["id", "url"]).slice(offset, len(pages))
            offset += len(pages)
            with_text = passthrough.append_column("text", pa.array(texts, pa.string()))
            yield with_text.append_column("has_template", pa.array(has_template))


def _map_cached_by_host(
    batch: pa.RecordBatch, func: Callable[[dict], object]
) -> Iterator:
    """Yield ``func(row)`` for each row, cached by host. Columns must be constant within a host."""
    cache = {}
    for i, host in enumerate(batch["host"].to_pylist()):
        if host not in cache:
            cache[host] = func(batch.slice(i, 1).to_pylist()[0])
        yield cache[host]
