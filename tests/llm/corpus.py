"""Small synthetic corpora and the edge-case rows that every operator must handle."""

import random
import re
from string import ascii_lowercase, ascii_uppercase

import pyarrow.parquet as pq

from tests.support import create_arrow_table, create_df

DOCUMENT_SCHEMA = "doc_id bigint, text string"
SCHEMAS = {
    "documents": f"{DOCUMENT_SCHEMA}, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int",
    "benchmark": "item_id bigint, text string",
    "pages": "page_id bigint, url string, html string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}

# Null and blank texts, duplicate and null ids, a fully duplicated row, and unusual characters.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n\x0b\x0c\r "),
    (9004, "one"),
    (9005, "twice the very same row"),
    (9005, "twice the very same row"),
    (9005, "another text under that id"),
    (None, "a text without an id"),
    (None, None),
    (9006, "ÀÉİK Ǆ straße\u00a0nbsp\u2003em 😀𝒜 中文 \x00\x1c\x85 ▁x\ufffd"),
]

_SYLLABLES = "ba de fi go lu ma ne or pa qui ra se tion un ver wy ing th er".split()


def generate_text(seed, num_words):
    """Generate a text of random pseudo-words that differs for each seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def edited(text, seed, num_edits):
    """Return the text with randomly chosen words replaced."""
    rng, words = random.Random(seed), text.split()
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.randrange(10**6)}"
    return " ".join(words)


def lower(text):
    return (text or "").translate(str.maketrans(ascii_uppercase, ascii_lowercase))


def split_on_whitespace(text):
    return re.findall(r"[^\x20\x09-\x0d]+", lower(text))


def reference_shingles(text, width):
    words = split_on_whitespace(text)
    return {
        tuple(words[i : i + width])
        for i in range(max(len(words) - width + 1, bool(words)))
    }


def documents(spark, rows, *conflicting_cols):
    """Create a multi-partition DataFrame of (id, text) rows, plus the named extra columns."""
    return with_conflicting_columns(
        create_df(spark, DOCUMENT_SCHEMA, rows), *conflicting_cols
    )


def with_conflicting_columns(df, *col_names):
    return df.repartition(3).selectExpr(
        "*", *[f"'clash' AS `{name}`" for name in col_names]
    )


def write_corpus(output_dir, **rows_by_table):
    """Write all corpus tables as Parquet; omitted tables are empty."""
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(schema, rows_by_table.get(name, [])),
            output_dir / f"{name}.parquet",
        )
    return str(output_dir)


def reference_connected_components(ids, has_edge):
    """Return each row's degree and the minimum id in its component, by comparing all pairs."""
    neighbors = [
        [b for b in range(len(ids)) if a != b and has_edge(a, b)]
        for a in range(len(ids))
    ]
    results = []
    for start in range(len(ids)):
        visited, stack = {start}, [start]
        while stack:
            unvisited = set(neighbors[stack.pop()]) - visited
            visited |= unvisited
            stack += unvisited
        component_ids = [ids[i] for i in visited if ids[i] is not None]
        results.append((len(neighbors[start]), min(component_ids, default=None)))
    return results


def uses_python_udf(df):
    plan = df._jdf.queryExecution().sparkPlan().toString()
    return bool(re.search("Python|Arrow|Pandas", plan))
