"""Test main-text extraction on synthetic HTML pages."""

import html
import re

import pytest

from bondmill.llm import queries, recipe
from bondmill.llm.html_extraction import find_consensus_paths, extract_main_text
from bondmill.llm.page_layout import PageLayout
from tests.compare import assert_same_rows, collect_rows
from tests.llm.texts import with_clashing_columns

SCHEMA = "page_id long, url string, html string"
STORY = "The harbour reopened on Monday after a long winter of repairs to the northern pier."
MENU = "".join(
    f'<li><a href="/{name}">{name}</a>' for name in ("Home", "World", "Sport", "Arts")
)


def extract_single_page(page: str) -> str:
    layout = PageLayout(page)
    return layout.text_at(layout.best_path())


@pytest.mark.parametrize(
    "page, text",
    [
        ("", ""),
        ("just  text\n&amp; no &#x41;&eacute; tags", "just text & no Aé tags"),
        (f"<nav><ul>{MENU}</ul></nav><footer>All rights reserved</footer>", ""),
        (
            "<title>T</title><script>a='</p><p>x'</script><style>p{}</style><p>one<!-- c --></p>",
            "one",
        ),
        (
            "<article><h1>Head</h1><p><b>un<i>closed<br><p>next<li>a<li>b</div></article>",
            "Head\nunclosed\nnext\na\nb",
        ),
        (
            f"<article><header><h1>Head</h1></header><p>{STORY}</p><footer>Tags</footer></article>",
            f"Head\n{STORY}",
        ),
        (
            f"<article><h1>Head</h1><section>{STORY}</section><section>End</section></article>",
            f"Head\n{STORY}\nEnd",
        ),
        (
            f'<div class="post"><h1>Head</h1><div class="body"><p>{STORY}</div></div>',
            f"Head\n{STORY}",
        ),
        (
            f'<main><p>{STORY}<div class="adSlot">Buy</div><form>Mail</form><p><a>Source</a></main>',
            f"{STORY}\nSource",
        ),
        (
            f'<div><p>Short.</p></div><div id="comments"><div><p>{STORY}</p></div></div>',
            "Short.",
        ),
        (
            f'<div class="has-sidebar"><div><p>{STORY}<ul>{MENU}</ul></div><aside>More</aside></div>',
            STORY,
        ),
        (f"<form><div><h1>Head</h1><p>{STORY}</p></div></form>", f"Head\n{STORY}"),
        (f'<div class="header"><h1>Site</h1></div><div><p>{STORY}</p></div>', STORY),
        (
            '<p>a <i hidden>b</i><i class="share">c</i><button>d</button>e<p style="display: none">f',
            "a e",
        ),
        (
            f"<div><div>{STORY}</div><div>End</div></div><div><p>Imprint</p></div>",
            f"{STORY}\nEnd",
        ),
        (
            f"<table><tr><td>{MENU}<td><h1>Head</h1>{STORY}<tr><td>Imprint</table>",
            f"Head\n{STORY}",
        ),
        (
            f'<div id="a"><h1>Head</h1><p>{STORY[:51]}</div><div id="b">{STORY}</div>',
            f"Head\n{STORY[:50]}",
        ),
        ("<div>" * 5000 + "deep", "deep"),
    ],
    ids=lambda value: value[:30],
)
def test_extracts_main_text_from_single_page(page, text):
    assert extract_single_page(page) == text


def make_templated_page(
    page_number: int, article: str, aside: str, class_prefix: str = "k"
) -> str:
    """Build a page with non-semantic CSS class names."""
    divs = f'<div class="{class_prefix}{page_number} n"><p>{article}</p></div><div class="q"><p>{aside}</p></div>'
    return f'<div class="x">{divs}</div>'


def test_host_consensus_selects_article_shorter_than_boilerplate(spark, as_if_large):
    short_page = make_templated_page(99, "Closed.", STORY)
    rows = [
        (n, f"https://News.example/{n}", make_templated_page(n, STORY, "About us"))
        for n in range(60)
    ]
    rows += [
        (98, "http://me@news.example:80/a?b", short_page),
        (99, "https://other.example/", short_page),
    ]
    texts = dict(
        collect_rows(
            extract_main_text(spark.createDataFrame(rows, SCHEMA)).select(
                "page_id", "text"
            )
        )
    )
    assert texts == dict.fromkeys([*range(60), 99], STORY) | {98: "Closed."}


def test_handles_multiple_templates_and_outlier_pages_per_host(spark):
    rows = [
        (n, "http://h.example/", make_templated_page(n, STORY, "About us", "km"[n % 2]))
        for n in range(10)
    ]
    pages_df = spark.createDataFrame(
        [*rows, (10, "http://h.example/", f"<main>{STORY}</main>")], SCHEMA
    )
    assert collect_rows(find_consensus_paths(pages_df)) == [
        ("h.example", ["body>div.x>div.k", "body>div.x>div.m"])
    ]
    assert {row.text for row in extract_main_text(pages_df).collect()} == {STORY}


def test_handles_edge_case_rows(spark):
    long_page = "<article>" + "<p>é👍</p>" * 60_000
    rows = [
        (1, None, "<p>a"),
        (1, None, "<p>a"),
        (2, "", None),
        (None, "::", ""),
        (3, "h", long_page),
    ]
    rows += [(4, "tie", '<div class="a">one</div><div class="b">two</div>')]
    texts = ["a", "a", "", "", "\n".join(["é👍"] * 60_000), "two"]
    result_df = extract_main_text(
        with_clashing_columns(spark.createDataFrame(rows, SCHEMA))
    ).drop("path")
    assert_same_rows(
        collect_rows(result_df),
        [(*row[:2], text, len(text)) for row, text in zip(rows, texts)],
    )
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


def test_page_texts_query_returns_article_text(spark, medium_tables):
    def extract_article(page: str) -> str:
        blocks = re.split(
            r"</?(?:p|h1|br)>",
            page.partition("<article>")[2].partition("</article>")[0],
        )
        return "\n".join(
            filter(
                None,
                (" ".join(html.unescape(b.replace("<b>", "")).split()) for b in blocks),
            )
        )

    pages = collect_rows(recipe.read_table(spark, medium_tables, "pages"))
    result_df = queries.page_texts(spark, medium_tables).select(
        "page_id", "url", "text"
    )
    assert_same_rows(
        collect_rows(result_df),
        [(page_id, url, extract_article(page)) for page_id, url, page in pages],
    )
