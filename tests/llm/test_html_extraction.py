"""Tests that main-text extraction exactly recovers articles embedded in synthetic sites."""

import html
import re
from collections import Counter, defaultdict

import pytest

from haulbook.llm import queries
from haulbook.llm.html_extraction import (
    infer_templates,
    find_equivalence_classes,
    extract_main_text,
    extract_page_outlines,
)
from haulbook.llm.markup import PageParser
from haulbook.llm.page_layout import (
    ROOT_SLOT,
    find_class_arrangements,
    extract_main_blocks,
    collect_template_tokens,
)
from tests.llm.corpus import SCHEMAS, generate_text, with_conflicting_columns
from tests.support import assert_rows, create_df, read_rows


def article(seed, num_paragraphs=3, num_words=60):
    return [
        generate_text(seed, 5),
        *[
            generate_text(seed * 100 + n, num_words)
            for n in range(1, num_paragraphs + 1)
        ],
    ]


def render_html_blocks(blocks):
    return f"<h1>{blocks[0]}</h1>" + "".join(f"<p>{block}" for block in blocks[1:])


def unmarked_page(seed, blocks):
    """Render a page whose boilerplate is identifiable only by its repetition across pages."""
    offer = "<section><h4>Offer</h4>Half price this week</section>" * (seed % 2)
    return (
        "<html><body><div>The Daily Nonsense, since long ago</div>"
        f"<div>{render_html_blocks(blocks)}{offer}<p>All our stories are invented.</p></div>"
        f"<div>Elsewhere: {generate_text(-seed - 7_000, 12)}</div><div>No rights reserved</div>"
    )


def marked_page(seed, blocks):
    comments = "".join(
        f"<article><p>{generate_text(seed + n, 90)}</p></article>"
        for n in range(seed % 5)
    )
    return (
        f"<title>{seed}</title><body class='has-sidebar'><header><h1>Site</h1></header>"
        f"<div id='cookie-bar'>{generate_text(seed, 9)}</div><main><article>{render_html_blocks(blocks)}"
        f"<div class='ad'>{generate_text(seed, 7)}</div><form>Search</form></article>"
        f"<section class='comments'>{comments}</section></main><aside>{generate_text(seed, 300)}</aside>"
    )


def run_extraction(spark, rows):
    pages_df = with_conflicting_columns(
        create_df(spark, SCHEMAS["pages"], rows), "host", "text", "classes", "id"
    )
    return extract_main_text(pages_df, infer_templates(pages_df))


def test_infers_template_per_host(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    articles = {seed: article(seed, 1 + seed % 4) for seed in range(1, 41)}
    articles[3] = article(3, 1, 2)
    sites = [
        ("http://plain.example/", unmarked_page),
        ("http://tidy.example/", marked_page),
    ]
    rows = [
        (seed, url, render(seed, blocks))
        for seed, blocks in articles.items()
        for url, render in sites
    ]
    expected = [(seed, url, "\n\n".join(articles[seed]), True) for seed, url, _ in rows]
    assert_rows(run_extraction(spark, rows), expected)


def test_preserves_duplicate_content_and_edge_case_pages(spark):
    shared_article = article(1)
    long_article = article(2, 20_000, 8)
    cases = [
        ("http://copies.example/", [*shared_article, f"note {n}"]) for n in range(8)
    ]
    cases += [("http://same.example/", shared_article)] * 6 + [
        (None, shared_article),
        ("http://one.example", long_article),
    ]
    rows = [(1, url, marked_page(1, blocks)) for url, blocks in cases]
    expected = [(1, url, "\n\n".join(blocks)) for url, blocks in cases]
    blank_rows = [
        (None, None, None),
        (2, "http://copies.example/", ""),
        (3, "x", "<html><!-- cut off"),
    ]
    expected += [(page_id, url, "") for page_id, url, _ in blank_rows]
    assert_rows(run_extraction(spark, rows + blank_rows).drop("has_template"), expected)


def test_preserves_article_text_regardless_of_class_name_or_block_size(spark):
    def generate_layouts(seed):
        blocks = article(seed)
        short_text = generate_text(-seed, 9)
        article_html = render_html_blocks(blocks)
        yield f'<article class="post comments-open">{article_html}</article>', blocks
        yield f'<div class="content-sidebar-wrap"><div>{article_html}</div></div>', blocks
        yield f"<div class=sidebar><div>{article_html}</div><div class=share>{short_text}</div></div>", blocks
        yield f"<div>{article_html}</div><div>{short_text}</div>", [*blocks, short_text]
        recipe_html = (
            f"<div><h1>{blocks[0]}</h1><h2>Ingredients</h2><ul><li>{short_text}<li>Salt</ul>"
            f"<div><h2>Method</h2></div><p>{blocks[1]}<h2>Enjoy</h2><p>Come back soon</div>"
        )
        yield recipe_html, [
            blocks[0],
            "Ingredients",
            short_text,
            "Salt",
            "Method",
            blocks[1],
        ]
        data_table = (
            f"<table><tr><th>Name<th>Size<tr><td>{short_text}<td>{seed}</table>"
        )
        layout_table = f"<table><tr><td>Our site<td>{article_html}{data_table}<tr><td>Small print</table>"
        yield layout_table, [*blocks, "Name", "Size", short_text, str(seed)]
        html_with_links = f"<div>{article_html}<h2><a href=#n>Part {seed}</a></h2>{short_text}<p><a href=/>{seed}</a>"
        yield f"{html_with_links}</div>", [*blocks, f"Part {seed}", short_text]
        yield f"<header><h1>{blocks[0]}</h1>News for all</header><p>{short_text}", [
            blocks[0],
            short_text,
        ]

    rows, expected = [], []
    for seed in range(1, 13):
        for site_id, (content_html, blocks) in enumerate(generate_layouts(seed)):
            url = f"http://site{site_id}.example/"
            rows.append(
                (seed, url, f"<body><div>Welcome</div>{content_html}<div>Goodbye</div>")
            )
            expected.append((seed, url, "\n\n".join(blocks), True))
    assert_rows(run_extraction(spark, rows), expected)


def test_equivalence_classes_group_roles_by_occurrence_vector(spark):
    sites = {"plain": unmarked_page, "tidy": marked_page}
    rows = [
        (host, render(n, article(n)))
        for host, render in sites.items()
        for n in range(1, 31)
    ]
    expected = set()
    for host in sites:
        role_counts = [
            Counter(PageParser().read(page).roles)
            for page_host, page in rows
            if page_host == host
        ]
        roles_by_vector = defaultdict(set)
        for role in set().union(*role_counts):
            roles_by_vector[tuple(counts[role] for counts in role_counts)].add(role)
        for vector, roles in roles_by_vector.items():
            support = sum(map(bool, vector))
            if support >= 4 and len(roles) > 1 and any(role % 2 == 0 for role in roles):
                expected.add((host, support, frozenset(roles)))
    classes_df = find_equivalence_classes(
        extract_page_outlines(create_df(spark, "host string, html string", rows))
    )
    class_rows = classes_df.selectExpr("host", "inline(classes)").collect()
    assert {
        (host, support, frozenset(roles)) for host, support, roles in class_rows
    } == expected
    assert len(expected) > 4


def test_extracts_articles_from_sample_data(spark, data_root):
    data_dir, expected = data_root / "sf0.01", []
    for row in read_rows(data_dir, "pages"):
        article_html = re.search("<article>(.*)</article>", row["html"], re.DOTALL)[1]
        blocks = (
            " ".join(html.unescape(part).split())
            for part in re.split("<[^>]*>", article_html)
        )
        text = "\n\n".join(filter(None, blocks))
        expected.append((row["page_id"], row["url"], text, len(text)))
    assert_rows(queries.main_texts(spark, data_dir).drop("has_template"), expected)


@pytest.mark.parametrize(
    "page, blocks",
    [
        ("just 1 < 2 &amp;&#x41;&eacute;\n text", ["just 1 < 2 &Aé text"]),
        (
            "<P>un<b>bro</b>ken<br>line<p title='a>b'>&lt;p&gt;",
            ["unbroken line", "<p>"],
        ),
        (
            "<script>a='</p>'</script><style>p{}</style>text<!-- <p>no --><script>cut",
            ["text"],
        ),
        (
            "<ul><li>one<li>two</ul></div><table><tr><td>a<td>b",
            ["one", "two", "a", "b"],
        ),
        (
            "<p>go <button>Buy</button><span class=ad>now <span>x</span>!</span>on",
            ["go on"],
        ),
        ("<p><a href=/>Home</a> | <a href=/a>About</a><p>see <a>it</a>", ["see it"]),
        (
            "<article><header><h1>T</h1></header><h2 id=menu>Menu</h2>x",
            ["T", "Menu", "x"],
        ),
        (
            'See <em title="the hidden cost">this study</em> now.',
            ["See this study now."],
        ),
        (
            "a <i hidden>b</i><i style='display: none'>c</i><i aria-hidden=true>d</i>",
            ["a"],
        ),
        (
            "<h1>T</h1><p>a<section id=social-impact>b</section><div id=social>c",
            ["T", "a", "b"],
        ),
        ("<pre>x = 1 <span class=comment># one</span></pre>", ["x = 1 # one"]),
        (
            "<form><nav>Home</nav><h1>T</h1><p>a<div class=ad>Buy</div></form>",
            ["T", "a"],
        ),
        ("<h1>T</h1><div class=sidebar>all there is</div>", ["T", "all there is"]),
        ("<article></article><div class=ad>Buy</div><footer>End</footer>", []),
        (
            "<article><h1>A</h1>first</article><article><h1>B</h1>later</article>",
            ["A", "first"],
        ),
        (
            "<p>Site<div><article>first post</article><article>reply",
            ["first post", "reply"],
        ),
        ("a&#" + "9" * 5_000 + ";b", ["a\ufffdb"]),
        ("<div>" * 20_000 + "deep" + "</span></p>" * 20_000, ["deep"]),
    ],
    ids=lambda value: str(value)[:20],
)
def test_extracts_main_blocks_without_template(page, blocks):
    assert extract_main_blocks(PageParser().read(page), ()) == blocks


def test_classes_must_be_ordered_and_nested():
    class_by_role = {1: "outer", 2: "outer", 3: "outer", 4: "inner", 5: "inner"}
    outer = {"outer": ((1, 2, 3), ROOT_SLOT)}
    assert find_class_arrangements([1, 2, 4, 9, 5, 4, 5, 3], class_by_role) == outer | {
        "inner": ((4, 5), 2)
    }
    for invalid_sequence in (
        [1, 4, 2, 5, 3],
        [1, 2, 4, 5, 5, 4, 3],
        [1, 4, 5, 2, 4, 5, 3],
    ):
        assert find_class_arrangements(invalid_sequence, class_by_role) == outer
    assert collect_template_tokens(
        [((4, 5), 2), ((1, 2, 3), ROOT_SLOT), ((6, 7), 99)]
    ) == {1, 2, 3, 4, 5}
