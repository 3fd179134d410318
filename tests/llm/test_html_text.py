"""Tests for HTML text extraction. All pages defined here are synthetic."""

import re
from collections import Counter
from html import unescape
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from playlog.llm.html_text import (
    extract_main_text,
    extract_article_text,
    smooth,
    upper_cluster_mask,
)
from playlog.llm.queries import page_texts
from tests.llm.corpus import (
    collect_row_counts,
    documents,
    get_executed_plan,
    generate_text,
    read_sample_rows,
)

PAGES_SCHEMA = "page_id long, url string, html string"

BLOCKS = [
    "A title",
    generate_text(1, 60),
    "Short.",
    "A heading",
    generate_text(2, 90),
    "one",
    "two",
    "The end.",
]
ARTICLE = (
    "<h1>{}</h1><p>{}<p>{}</p><h2>{}</h2><p>{}</p><ul><li>{}<li>{}</ul><p>{}".format(
        *BLOCKS
    )
)
MENU = "".join(f'<li><a href="/{n}">Link {n}</a></li>' for n in range(8))
COMMENTS = "".join(
    f"<div><b>reader</b><p>{generate_text(n, 120)}</p></div>" for n in range(5, 9)
)

LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1></header><nav>{MENU}</nav>
        <main><article>{ARTICLE}</article><aside>{generate_text(3, 200)}</aside></main>
        <form><p>Sign up<input></form><footer>Legal</footer>""",
    "nameless comments": f"<div><div>{ARTICLE}</div><div><h3>Your views</h3>{COMMENTS}</div></div>",
    "right in the body": f"<div><p>{generate_text(3, 40)}</div><ul>{MENU}</ul>{ARTICLE}{COMMENTS}",
    "long notice": f"<div>{generate_text(3, 900)}</div><article>{ARTICLE}</article><p>{generate_text(4, 900)}",
    "links inside": f"<div>{ARTICLE}<p><a href=1>Previous</a> | <a href=2>Following</a></div>",
    "sections": """<div><div class="post-header"><h1>{}</h1></div><section><p>{}<p>{}</section>
        <section><h2>{}</h2><div>{}</div><div>{}<br>{}</div></section>{}</div>""".format(
        *BLOCKS
    ),
    "named": f"""<div class="page has-sidebar"><div id="cookieNotice">{generate_text(3, 50)}</div>
        <div class="story">{ARTICLE}<div class="ad-slot">{generate_text(4, 30)}</div></div>
        <div id="comments">{COMMENTS}</div></div>""",
    "nameless": f"""<div><ul>{MENU}</ul></div><div><span>Buy</span> <b>now</b></div>
        <div>{ARTICLE}</div><div><ul>{MENU}</ul><p><i>All</i> rights reserved</div>""",
    "table": f"<table><tr><td><ul>{MENU}</ul><td>{ARTICLE}<td><b>Buy</b> now<tr><td>Legal</table>",
    "form around all": f"<form><nav>{MENU}</nav><div>{ARTICLE}</div></form>",
    "unclosed menu": f"<nav><ul>{MENU}</ul><article>{ARTICLE}",
    "comments inside": f"<article>{ARTICLE}<section class='comments'>{COMMENTS}</section></article>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_common_layouts(layout):
    head = "<head><title>Tab</title><style>p{}</style><script>write('<p>x</p>')</script></head>"
    assert (
        extract_article_text(
            f"<html>{head}<body>{LAYOUTS[layout]}</body></html>"
        ).split("\n")
        == BLOCKS
    )


POST_TEMPLATES = {
    "name above": "<div><b>reader</b><p>{}</p></div>",
    "name below": "<div><p>{}</p><small>reader, 2 May</small></div>",
    "linked name": "<div><p><a href=u>reader</a> 2 May<p>{}</p><a href=r>Reply</a></div>",
    "listed": "<ol><li><cite>reader</cite><p>{}</p></ol>",
}


@pytest.mark.parametrize("post", POST_TEMPLATES)
def test_removes_comments_ads_and_site_headers_without_class_or_id_hints(post):
    thread = "".join(
        POST_TEMPLATES[post].format(generate_text(n, 200)) for n in range(3)
    )
    thread = f"<div><h3>Your views</h3>{thread}</div>"
    advert = f"<div><p>Anzeige<p>{generate_text(3, 30)}</div>"
    site_header = f"<div><h1>Daily Site</h1><p>All that is new</div><ul>{MENU}</ul>"
    for heading_tag, wrapper, nest_comments in product(
        ("h1", "h2"), ("div", "main"), (True, False)
    ):
        article = ARTICLE.replace("<h2>", f"{advert}<h2>").replace(
            "h1>", f"{heading_tag}>"
        )
        content = (
            f"<div>{article}{thread}</div>"
            if nest_comments
            else f"<div>{article}</div>{thread}"
        )
        page = f"<div>{site_header}<{wrapper}>{content}</{wrapper}><div><p>{generate_text(4, 30)}{MENU}</div></div>"
        assert extract_article_text(page).split("\n") == BLOCKS


def test_subheading_matching_title_tag_is_used_as_title():
    title = "Rain is expected on Monday"
    body = [generate_text(1, 30), generate_text(2, 30)]
    article = "<div><h3>{}</h3><div><p>{}<p>{}</div></div>".format(title, *body)
    page = f"<title>{title} | Site</title>{article}<div><h3>About</h3><p>{generate_text(3, 40)}</div>"
    assert extract_article_text(page).split("\n") == [title, *body]


@pytest.mark.parametrize(
    "part",
    [
        "<section><h2>Causes</h2><p>{0}</section><section><h2>Responses</h2><p>{1}</section>",
        "<div><h2>1066 AD</h2><p>{0}<p>{1}<p><a href=s>Source</a> page 3</div>",
        "<div><p><b>A bold heading</b><p>{0}<p>{1}</div>",
        "<div><h2>Part</h2><div><p>{0}<p>{1}</div><div><p>Advertisement<p>Buy</div></div>",
        "<ul><li><b>Term</b><p>{0}<li><b>Other term</b><p>{1}</ul>",
    ],
)
def test_preserves_article_sections_that_resemble_comments(part):
    paragraphs = [generate_text(5, 40), generate_text(6, 40)]
    lines = extract_article_text(
        f"<div>{ARTICLE}</p>{part.format(*paragraphs)}</div>"
    ).split("\n")
    assert set(lines) >= {*BLOCKS, *paragraphs} and "Buy" not in lines


@pytest.mark.parametrize(
    ("html", "text"),
    [
        (
            "<p>a &amp; b&nbsp;&lt;c&gt; &#233;&#x1F600; &amp;amp;</p>",
            "a & b <c> é😀 &amp;",
        ),
        ("<p>\n one <b>t</b>wo\t<a href=x>three</a> <!-- no --></p>", "one two three"),
        ("<article>one<br>two<hr>three</article>", "one\ntwo\nthree"),
        (
            "<p>seen<span hidden><span>a</span>b</span> too<svg><text>c</text></svg>",
            "seen too",
        ),
        (
            "<article><header><h1>Title</h1></header><p>Body<footer>By me</footer>",
            "Title\nBody",
        ),
        ("<div>same</div><div>same</div><div>same</div>", "same\nsame\nsame"),
        ("<p>one <svg><path/></svg> <span class=comment>line</span>", "one line"),
        (f"<p>&#{'9' * 5000};", "\ufffd"),
        ("<nav>only a menu</nav>", ""),
        ("no markup", "no markup"),
    ],
)
def test_text_extraction_rules(html, text):
    assert extract_article_text(html) == text


HTML_FRAGMENTS = "<p> </p> <div> </div> <nav> <li> <h1> <a href=x> <script> </body> <![x <!-- &# < word"
EXTRA_HTML_FRAGMENTS = [
    " ",
    "<span hidden>",
    "<br/>",
    "<article>",
    "<h2>",
    "<b>",
    MENU,
    generate_text(1, 20),
]


@given(st.lists(st.sampled_from([*HTML_FRAGMENTS.split(), *EXTRA_HTML_FRAGMENTS])))
def test_malformed_html_yields_non_empty_normalised_lines(fragments):
    text = extract_article_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


def test_smoothing_classifies_short_line_between_long_lines_as_content():
    ratios = np.array([0, 0, 0, 0, 5, 5, 1, 5, 5, 0, 0, 0, 1, 0])
    assert np.flatnonzero(upper_cluster_mask(smooth(ratios, 1))).tolist() == [
        4,
        5,
        6,
        7,
        8,
    ]
    assert upper_cluster_mask(smooth(np.full(3, 2.0), 1)).all()


def test_handles_edge_case_pages_without_shuffle(spark):
    paragraphs = [generate_text(n, 50) for n in range(3000)]
    rows = [(1, None, None), (2, "u", ""), (None, "u", "<p>é😀"), (None, "u", "<p>é😀")]
    rows += [(3, "u", "<div>" * 3000 + "".join(f"<p>{block}" for block in paragraphs))]
    texts_df = extract_main_text(
        documents(spark, rows, PAGES_SCHEMA).withColumn("text", lit("extra"))
    )
    full_text = "\n".join(paragraphs)
    expected = [(1, None, "", 0), (2, "u", "", 0), (3, "u", full_text, len(full_text))]
    assert collect_row_counts(texts_df, "*") == Counter(
        expected + [(None, "u", "é😀", 2)] * 2
    )
    assert extract_main_text(documents(spark, [], PAGES_SCHEMA)).count() == 0
    # These bytes are deliberately invalid UTF-8.
    invalid_utf8_df = extract_main_text(
        spark.sql("select 1 page_id, 'u' url, string(x'61ff') html")
    )
    assert invalid_utf8_df.first().text == "a�" and "Exchange" not in get_executed_plan(
        invalid_utf8_df
    )


def test_query_returns_article_element_text(spark, sample_dir):
    def extract_expected_text(html):
        blocks = re.split(
            "</?(?:p|h1|br)>", html.split("<article>")[1].split("</article>")[0]
        )
        lines = (
            " ".join(unescape(block.replace("<b>", "")).split()) for block in blocks
        )
        return "\n".join(filter(None, lines))

    pages = read_sample_rows(sample_dir, "pages", "page_id", "html")
    expected = {page_id: extract_expected_text(html) for page_id, html in pages}
    assert (
        dict(page_texts(spark, sample_dir).select("page_id", "text").collect())
        == expected
    )
