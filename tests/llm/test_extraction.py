"""Tests for the tree model and main text extraction. All pages are synthetic."""

from collections import Counter
from itertools import product

import numpy as np
import pytest
from pyspark.sql.functions import lit

from recordlake.llm import queries
from recordlake.llm.documents import read_texts
from recordlake.llm.extraction import (
    generate_synthetic_pages,
    extract_main_text,
    fit_content_model,
    label_by_markup,
)
from recordlake.llm.page_layouts import made_up_page
from recordlake.llm.page_tree import Page
from recordlake.llm.tree_model import Forest, compute_joint_marginals
from tests.llm import plain
from tests.llm.corpus import COLLIDING_COLUMNS, make_text, read_sample_rows
from tests.support import make_df

TITLE = "A plain headline"
ONE = make_text(1, 70)
TWO = "Short."
THREE = make_text(2, 40)
ARTICLE = "\n".join([TITLE, ONE, TWO, THREE])
BODY = f"<p>{ONE}</p><p>{TWO}</p><p>{THREE}</p>"
LINKS = "".join(f"<li><a href='/{n}'>{make_text(n, 2)}</a></li>" for n in range(6))
COMMENTS = "".join(
    f"<div class=k9><div class=k3>user {n}</div><p>{make_text(n, 90)}</p></div>"
    for n in range(4)
)

# Handwritten layouts, separate from those used to train the model.
LAYOUTS = {
    "semantic": f"""<header><h1>Site</h1><nav><ul>{LINKS}</ul></nav></header><main><article>
        <header><h1>{TITLE}</h1></header>{BODY}<footer>Filed under {make_text(5, 4)}</footer></article>
        <section id=comments><h2>Comments</h2><article><p>{make_text(6, 200)}</p></article></section>
        </main><aside><p>{make_text(7, 60)}</p></aside><footer><p>{make_text(8, 30)}</p></footer>""",
    "clutter inside": f"""<article><h1>{TITLE}</h1><div class=shareBar><a>Share</a> this</div>
        <p>{ONE}<div class='ad-slot'>{make_text(5, 30)}</div><p>{TWO}<aside>{make_text(6, 20)}</aside>
        <p class=sponsored>{make_text(9, 25)}<p>{THREE}<form><p>{make_text(7, 12)}<button>Go</button></form>
        <div class=comments>{COMMENTS}</div></article>""",
    "named boxes": f"""<div id=cookie-banner><p>{make_text(5, 50)}</p></div>
        <div class='wrap with-sidebar'><div class=sidebar><p>{make_text(6, 150)}</p></div>
        <div id=content><div class=post><h1>{TITLE}</h1><div class=post-body>{BODY}</div></div>
        </div></div><div id=footer>{make_text(7, 20)}</div>""",
    "meaningless names": f"""<div class=k1><ul>{LINKS}</ul></div><div class=k2>{make_text(5, 25)}</div>
        <div class=k4><div class=k5><h1>{TITLE}</h1>{BODY}</div><div class=k6>{COMMENTS}</div>
        <div class=k7><h3>About</h3><p>{make_text(6, 45)}</p></div></div>
        <div class=k8>{make_text(7, 15)}</div>""",
    "no names": f"""<div><ul>{LINKS}</ul></div><div><h2>{TITLE}</h2><div>{ONE}</div><div>{TWO}</div>
        <div>{THREE}</div></div><div>{make_text(7, 15)}</div>""",
    "table": f"""<table><tr><td colspan=2><a>Home</a> | <a>News</a><tr><td><ul>{LINKS}</ul>
        <td><h1>{TITLE}</h1>{ONE}<br><br>{TWO}<br><br>{THREE}<tr><td>{make_text(7, 12)}</table>""",
    "one form around all": f"""<form id=page><ul class=menu>{LINKS}</ul>
        <div><h1>{TITLE}</h1>{BODY}</div><div class=foot>{make_text(7, 12)}</div></form>""",
    "unnamed comments inside": f"""<article><h1>{TITLE}</h1>{BODY}
        <section><h3>Four replies</h3>{COMMENTS}</section></article>""",
    "articles inside": f"""<article><h1>{TITLE}</h1>{BODY}<section><h2>Replies</h2>
        <article><p>{make_text(5, 30)}</article><article><p>{make_text(6, 90)}</article></section>""",
    "nested list": f"""<article><h1>{TITLE}</h1><p>{ONE}</p>
        <ul><li>{TWO}<ul><li>{THREE}</ul></ul></article><footer>{make_text(7, 12)}</footer>""",
    "anchored headings": f"""<article><h1>{TITLE}</h1><p>{ONE}<h2 id=related-work>{TWO}</h2>
        <p>{THREE}</article><div id=related-posts><h2>More</h2><p>{make_text(5, 30)}</div>""",
    "an anchored heading at the end": f"""<article><h1>{TITLE}</h1><p>{ONE}</p>
        <h2 id="legal-background">{TWO}</h2><p>{THREE}</p>
        <section id=comments><h2>Comments</h2><p>{make_text(5, 30)}</p></section></article>""",
    "an anchored chapter": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1><p>{ONE}</p>
        <section id="social-impact"><h2>{TWO}</h2><p>{THREE}</p></section></article>""",
    "an anchored section": f"""<article><h1>{TITLE}</h1><p>{ONE}</p>
        <section id="social-impact"><p>{TWO}</p><p>{THREE}</p></section></article>""",
    "a chapter named discussion": f"""<article><h1>{TITLE}</h1><p>{ONE}</p>
        <section id=discussion><h2>{TWO}</h2><p>{THREE}</p></section></article>""",
    "inline adverts": f"""<article><h1>{TITLE}</h1><p>{ONE} <span class="ad">Buy now</span></p>
        <ins class="adsbygoogle">{make_text(5, 9)}</ins><p><span class=ad>One</span>{TWO[:2]}<b
        class=sponsored>Two</b>{TWO[2:]}<div id=div-gpt-ad-7>{make_text(6, 12)}</div>
        <p><span class=hljs-comment>{THREE[:20]}</span>{THREE[20:]}</article>""",
    "flat": f"<ul>{LINKS}</ul><h1>{TITLE}</h1>{BODY}<footer>{make_text(7, 12)}</footer>",
    "sections": f"""<nav>{LINKS}</nav><article><h1>{TITLE}</h1><section><p>{ONE}<p>{TWO}</section>
        <section><blockquote><p>{THREE}</blockquote></section></article>""",
    "wrapped paragraphs": f"""<main><h1>{TITLE}</h1>
        <div class=block><div><p>{ONE}</p><p>{TWO}</p></div></div>
        <div class=promo>{make_text(5, 9)}</div>
        <div class=block><div><p>{THREE}</p></div></div></main>""",
}

BOILERPLATE_PAGES = [
    f"<title>Site</title>{prefix}{boilerplate}"
    for prefix in (
        "",
        f"<nav>{LINKS}</nav>",
        "<header><h1>Site</h1></header><article></article>",
    )
    for boilerplate in (
        f"<footer>{ONE}</footer>",
        f"<footer>{BODY}</footer>",
        f"<aside><h3>About</h3>{BODY}</aside><footer>{TWO}</footer>",
        f"<div class=comments>{BODY}</div>",
        f"<main><div class=comments>{COMMENTS}</div></main>",
    )
]


@pytest.fixture(scope="module")
def weights(spark, sample):
    return fit_content_model(
        label_by_markup(read_texts(spark, sample, "pages")).union(
            generate_synthetic_pages(spark)
        )
    )


def make_pages_df(spark, html_pages):
    rows = [
        {"page_id": page_id, "html": html} for page_id, html in enumerate(html_pages)
    ]
    return make_df(spark, "page_id bigint, url string, html string", rows)


def extract_texts(spark, weights, html_pages) -> list[str]:
    return [
        row.text
        for row in extract_main_text(make_pages_df(spark, html_pages), weights)
        .orderBy("page_id")
        .collect()
    ]


def test_message_passing_matches_brute_force_marginals():
    parents = np.array([0, 0, 1, 1, 0, 4, 5, 7, 7])
    depths = np.array([0, 1, 2, 2, 1, 2, 3, 0, 1])
    rng = np.random.default_rng(9)
    features = rng.normal(size=(9, 3))
    weights = rng.normal(size=(3, 2))
    expected, total_weight = np.zeros((9, 2)), 0
    for labels in map(np.array, product([0, 1], repeat=9)):
        indices = np.arange(9), np.where(depths == 0, 1, labels[parents])
        weight = np.exp(labels @ (features @ weights)[indices])
        expected[indices] += weight * labels
        total_weight += weight
    assert compute_joint_marginals(
        Forest(parents, depths, features), weights
    ) == pytest.approx(expected / total_weight)


@pytest.mark.parametrize(
    ("html", "blocks"),
    [
        (
            "<p>a <b>b</b>c\n\td&nbsp;&amp;lt; &#233;&#x1F600;<p> e<br/>f ",
            ["a bc d &lt; é😀", "e", "f"],
        ),
        (
            "<title>t</title><script>x='</p>'</script><style>p{}</style>a<!-- <p>b -->c",
            ["ac"],
        ),
        ("<P title='a > b' x=it's>1 < 2 <3</P></div></b>d", ["1 < 2 <3", "d"]),
        ("<p hidden>a<p>b<span style='display: none'>c<span>d</span>e</span>f", ["bf"]),
        (
            "<svg><title>a</title><text>b</text></svg>c<template><p>d</template>e<svg/>f",
            ["c", "ef"],
        ),
        ("<ul><li>a<li><b>b<ul><li>c</ul></ul>d<a href='", ["a", "b", "c", "d"]),
        ("a<script>never closed", ["a"]),
    ],
)
def test_parsed_text_matches_browser_rendering(html, blocks):
    assert [node.text for node in Page.parse(html).nodes if node.text] == blocks


def test_extracts_exact_article_text_from_sample_pages(spark, sample):
    expected = {
        page["page_id"]: (page["url"], plain.extract_article_text(page["html"]))
        for page in read_sample_rows(sample, "pages")
    }
    actual = queries.main_text(spark, sample).collect()
    assert {row.page_id: (row.url, row.text) for row in actual} == expected
    assert all(row.n_chars == len(row.text) for row in actual)


def test_extracts_article_from_handwritten_layouts(spark, weights):
    actual = extract_texts(
        spark,
        weights,
        [f"<title>{TITLE} - Site</title>{html}" for html in LAYOUTS.values()],
    )
    assert dict(zip(LAYOUTS, actual)) == dict.fromkeys(LAYOUTS, ARTICLE)


def test_boilerplate_only_pages_return_empty_text(spark, weights):
    actual = extract_texts(spark, weights, BOILERPLATE_PAGES)
    assert dict(zip(BOILERPLATE_PAGES, actual)) == dict.fromkeys(BOILERPLATE_PAGES, "")


@pytest.mark.parametrize(
    ("naming", "share"), [("semantic", 0.99), ("named", 0.99), ("meaningless", 0.9)]
)
def test_precision_and_recall_on_held_out_pages(spark, weights, naming, share):
    html_pages, articles = zip(
        *(made_up_page(seed, naming) for seed in range(10_000, 10_200))
    )
    actual, expected = (
        Counter(
            (page_id, line)
            for page_id, text in enumerate(texts)
            for line in text.split("\n")
        )
        for texts in (extract_texts(spark, weights, html_pages), articles)
    )
    assert (actual & expected).total() >= share * max(actual.total(), expected.total())


def test_returns_one_row_per_edge_case_page(spark, weights):
    paragraphs = [make_text(seed, 20) for seed in range(8000)]
    expected = {
        None: "",
        "": "",
        "<html><body><div></div></body></html>": "",
        "Only text 😀": "Only text 😀",
        "<div>" * 5000 + "deep down": "deep down",
        "<a " * 50_000: "",
        "<p>&#" + "9" * 5000 + ";": "\N{REPLACEMENT CHARACTER}",
        f"<nav>{LINKS}</nav><article><p>"
        + "<p>".join(paragraphs): "\n".join(paragraphs),
    }
    assert extract_texts(spark, weights, expected) == list(expected.values())

    null_id_df = make_pages_df(spark, ["<p>a"] * 2).withColumns(
        dict.fromkeys([*COLLIDING_COLUMNS, "page_id", "text"], lit(None))
    )
    assert [row[:4] for row in extract_main_text(null_id_df, weights).collect()] == [
        (None, None, "a", 1)
    ] * 2
    assert extract_main_text(make_pages_df(spark, []), weights).isEmpty()
    with pytest.raises(ValueError, match="no labelled page"):
        fit_content_model(label_by_markup(null_id_df))
