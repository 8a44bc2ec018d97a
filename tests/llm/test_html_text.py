"""Tests for extracting article text without boilerplate. All pages, including malformed ones, are synthetic."""

import html
import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from draftlens.llm import html_text, queries
from draftlens.llm.corpus import SCHEMAS, read_table
from draftlens.llm.html_text import (
    extract_text,
    extract_main_text,
    smooth,
    upper_cluster,
)
from tests.builders import frame, rows_of
from tests.llm.builders import prose

LAYOUTS = {
    "semantic": """<head><title>{noise}</title><script>var a = "<p>{noise}";</script></head><body>
        <header><h1>Site</h1><p>{noise}</p></header><nav>{menu}</nav>
        <main><article><header><h1>{title}</h1></header>{lead}<aside><p>{noise}</p></aside>{rest}</article>
        <section id="comments"><article><p>{long}</p></article></section></main><footer><p>{noise}</p></footer>""",
    "named divs": """<body class="has-sidebar"><div class="cookie-banner"><p>{long}</p></div>
        <div id="topNav">{menu}</div>
        <div class="page with-sidebar"><div class="post"><h1>{title}</h1>{lead}<div class="ad-slot">{noise}</div>{rest}
        <form><label>{noise}</label><input></form></div><div class="sidebar"><p>{long}</p></div></div>
        <div class="comment-list"><div><p>{long}</p></div></div>""",
    "unnamed divs": """<div><div>{menu}</div><div>{noise}</div><div><div><h1>{title}</h1>{lead}{rest}</div>
        <div><h3>More</h3>{menu}<p>{noise}</p></div></div>
        <div><div><b>reader</b><p>{long}</p></div><div><b>other</b><p>{long}</p></div></div><div>{noise}</div></div>""",
    "table": """<table><tr><td colspan=2>{noise}<tr><td>{menu}<td><h1>{title}</h1>{lead}{rest}
        <tr><td>{noise}</table>""",
    "sections in a form": """<form>{menu}<div><h1>{title}</h1><section>{lead}</section><section>{rest}</section></div>
        <div hidden><p>{long}</p></div></form>""",
    "title apart": """<div class="layout has-sidebar"><div>{menu}</div><div><div class="entry-header"><h1>{title}</h1>
        <span>by someone</span></div><div>{lead}{rest}</div></div><div><h4>Readers</h4><p>{long}<p>{long}</div>""",
    "flat": """<body>{menu}<h1>{title}</h1>{lead}{rest}<div><a href="/">Home</a> | <a href="/b">Back</a></div>""",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_exact_article_text(layout):
    rng = random.Random(layout)
    for _ in range(40):
        title, lengths = prose(rng, 4), [
            60,
            1,
            *rng.choices((2, 15, 50, 300), k=rng.randrange(6)),
            45,
            2,
        ]
        paragraphs = [prose(rng, length) for length in lengths]
        fragments = [
            "<p>" + re.sub(r" (\w+7) ", r' <a href="/x"><em>\1</em></a>\n ', text)
            for text in paragraphs
        ]
        page = LAYOUTS[layout].format(
            title=title,
            lead="</p>".join(fragments[:2]),
            rest="".join(fragments[2:]),
            menu="<ul>" + f'<li><a href="/">{prose(rng, 2)}</a>' * 8 + "</ul>",
            noise=prose(rng, 12),
            long=prose(rng, 70),
        )
        assert extract_main_text(page) == " ".join([title, *paragraphs])


@pytest.mark.parametrize(
    ("page", "text"),
    [
        (
            "<p>a&amp;b &lt;p&gt; &#233;&#x4e2d;&nbsp; un<b>bro</b>ken<br>next</p>",
            "a&b <p> é中 unbroken next",
        ),
        ("just  text & more", "just text & more"),
        ("<article><p>cut off</p><p>here</artic", "cut off here"),
        ("<p>kept<!-- never closed <p>gone", "kept"),
        (
            "<![odd[ x ]]></b></div><p>one<script>no</script> two<span class=ad>no</span>",
            "one two",
        ),
        ("<nav><a href=/>Home</a></nav><footer>Imprint</footer>", ""),
        ("<div>" * 20_000 + "deep", "deep"),
    ],
    ids=range(7),
)
def test_handles_entities_inline_tags_and_malformed_markup(page, text):
    assert extract_main_text(page) == text


TAGS = "p /p div /div li td tr h1 /a nav article main br /html".split()
MARKUP = [*(f"<{tag}>" for tag in TAGS), "<a href=x>", "<", "&", "text"]


@settings(deadline=None, database=None, derandomize=True, max_examples=400)
@given(st.lists(st.sampled_from(MARKUP), max_size=30))
def test_arbitrary_markup_yields_whitespace_normalized_text(tokens):
    text = extract_main_text(" ".join(tokens))
    assert text == " ".join(text.split())


def test_prefers_short_article_over_longer_comments():
    rng = random.Random(1)
    story = prose(rng, 30)
    comments = f"<p>{prose(rng, 40)}</p>" * 4
    assert (
        extract_main_text(
            f"<div><h1>News</h1><p>{story}</p></div><div><h3>Readers</h3>{comments}</div>"
        )
        == f"News {story}"
    )


@pytest.mark.parametrize(
    "page",
    [
        '<div class="content-sidebar-wrap"><article><h2>Title</h2><p>{0}</p><p>{1}</p></article></div>',
        '<div class="content-sidebar-wrap"><div><h2>Title</h2><p>{0}</p><p>{1}</p></div></div>',
        '<div class="sidebar-right"><article><h2>Title</h2><p>{0}</p><p>{1}</p></article></div>',
        '<h1>Title</h1><article class="post tag-cookies"><p>{0}</p><p>{1}</p></article>',
        '<article><h1>Title</h1><p>{0}</p><section id="related-work"><h2>Related work</h2><p>{1}</section></article>',
        '<article><h1>Title</h1><p>{0}</p><section id="advertising"><h2>Advertising</h2><p>None.</section></article>',
        '<article><h1>Title</h1><p>{0}</p><div class="social-impact"><p>{1}</p></div></article>',
        '<article><h1>Title</h1><p>{0}</p><h2 id="social-history">Social history</h2><p>{1}</p></article>',
        "<article><header><h1>Title</h1><p>A lead.</p></header><p>{0}</p><p>{1}</p></article>",
        '<article><h1>Title</h1><p>{0}</p><ul><li>plain item</li><li><a href="/">linked item</a></li></ul></article>',
        "<article><h1>Title</h1><p>{0}</p><ol>"
        + '<li><a href="/">source</a>' * 5
        + "</ol><p>{1}</p></article>",
        "<article><h1>Title</h1><p>{0}</p><table>"
        + "<tr><th>a<td>1" * 9
        + "</table></article>",
    ],
    ids=range(12),
)
def test_preserves_article_text_despite_boilerplate_like_names_and_links(page):
    article = page.format(*(prose(random.Random(seed), 50) for seed in (1, 2)))
    boilerplate = (
        f'<div class="cookie-notice"><p>{prose(random.Random(3), 40)}</p></div>'
    )
    expected = " ".join(re.sub("<[^>]*>", " ", article).split())
    assert (
        extract_main_text(article)
        == extract_main_text(f"<nav>Home</nav>{boilerplate}{article}<div>Imprint</div>")
        == expected
    )


def test_falls_back_to_smoothing_and_clustering_without_semantic_markup(monkeypatch):
    first, second = (prose(random.Random(seed), 70) for seed in (1, 2))
    menu = "".join(
        f"<div><span>{word}</span> <span><b>|</b></span></div>"
        for word in "Home News Print Top".split()
    )
    page = f"<div>{menu}<div>{first}</div><div><b><i>So</i></b> <i>it</i> is.</div><div>{second}</div>{menu}</div>"
    assert extract_main_text(page) == f"{first} So it is. {second}"
    with monkeypatch.context() as patch:
        patch.setattr(html_text, "smooth", lambda values: values)
        assert extract_main_text(page) == f"{first} {second}"
    monkeypatch.setattr(html_text, "upper_cluster", lambda values: values > 0)
    assert extract_main_text(page).startswith("Home | News")


def test_smoothing_keeps_short_line_within_dense_region():
    ratios = np.array([0.2, 0.2, 0.2, 5, 5, 1, 5, 5, 0.2, 0.2, 0.2])
    is_dense = upper_cluster(smooth(ratios))
    assert not upper_cluster(ratios)[5]
    assert is_dense[3:8].all()
    assert not is_dense[[0, 1, 9, 10]].any()


def test_extracts_article_element_from_generated_pages(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    for row in (
        queries.page_texts(spark, data_dir)
        .join(read_table(spark, data_dir, "pages"), "page_id")
        .collect()
    ):
        assert row.n_chars == len(row.text)
        article = re.sub(
            r"</?b>", "", re.search(r"<article>(.*)</article>", row.html, re.DOTALL)[1]
        )
        assert row.text == " ".join(
            html.unescape(re.sub(r"<[^>]*>", " ", article)).split()
        )


def test_handles_edge_case_rows_and_empty_table(spark):
    rows = [
        (1, None, None),
        (1, None, None),
        (None, "u", ""),
        (2, "u", "<p>" + "word " * 200_000),
    ]
    pages_df = frame(spark, SCHEMAS["pages"], rows).withColumn("text", lit("mine"))
    assert rows_of(extract_text(pages_df).select("page_id", F.length("text"))) == [
        (None, 0),
        (1, 0),
        (1, 0),
        (2, 999_999),
    ]
    assert extract_text(pages_df.limit(0)).collect() == []
