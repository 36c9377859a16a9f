"""Tests for sum-product inference against enumeration, and for text extraction on unseen synthetic layouts."""

import random
from itertools import product

import numpy as np
import pytest

from skyweave.llm.html_extraction import (
    DEFAULT_MODEL,
    ParsedPages,
    extract_main_text,
    fit_extractor,
    label_by_markup,
)
from skyweave.llm.html_tree import PageTree
from skyweave.llm.tree_model import Forest, sum_product
from tests.builders import make_df
from tests.llm.samples import generate_text

LAYOUTS = {
    "semantic": "<nav>{links}</nav><div class=ad>{other}</div><article><h1>{title}</h1>{ps}</article><footer>{other}",
    "nested": """<header><h1>Site</h1><p>{other}</header><div id="cookieBanner"><p>{other}<button>OK</button></div>
        <main><article><header><h1>{title}</h1></header><aside>{other}</aside>{ps}<div class="share-bar">Share</div>
        <form><label>{other}</label><input></form></article><section id="comments"><h2>Comments</h2>
        <article><p>{long}</p></article><article><p>{long}</p></article></section></main>""",
    "named": """<div class="page has-sidebar"><div id="top-menu">{links}</div><div class="post"><h1>{title}</h1>
        <div class="entry-content">{ps}<span class="advert">{other}</span></div></div>
        <div class="comment"><div class="content">{long}</div></div><div id="sidebar"><p>{other}</div></div>""",
    "unnamed": """<div class="a1">{links}</div><div class="b2">We use cookies.</div><div><div class="c3">
        <h1>{title}</h1>{divs}</div>
        <div class="d4"><h3>More</h3>{links}</div><div><div><b>Name</b><p>{other}</p></div></div></div>
        <div class="e5">&copy; Site</div>""",
    "table": """<table><tr><td colspan=2>{links}<tr><td>{links}<td><h2>{title}</h2>{breaks}
        <tr><td>All rights reserved.</table>""",
    "form": "<form><div>{links}</div><div id=main><h1>{title}</h1>{ps}</div><div class=footer>{other}</div></form>",
    "teasers": """<main><h1>{title}</h1>{ps}</main><div><article><h3><a href=x>{other}</a></h3></article>
        <article><h3><a href=y>{other}</a></h3></article></div>""",
    "bare": "<title>{other}</title><h1>{title}</h1>{ps}",
}


def make_html_page(rng, layout):
    """Generate a page from a layout template and return its HTML and expected article text."""
    title = generate_text(rng, 5)
    lines = [
        f"{generate_text(rng, size)}."
        for size in (rng.randint(30, 90), 1, rng.randint(30, 90), 8)
    ]
    markup = layout.format(
        title=title,
        ps="".join(f"<p>{line}" for line in lines) + "</p>",
        divs="".join(f"<div>{line}</div>" for line in lines),
        breaks="<br><br>".join(lines),
        links=f"<ul>{'<li><a href=/>Link</a>' * 5}</ul>",
        other=f"{generate_text(rng, 15)}.",
        long=f"{generate_text(rng, 300)}.",
    )
    return markup, "\n".join([title, *lines])


def extract_texts(model, html_pages):
    pages = ParsedPages(list(html_pages))
    return pages.joined(
        model.marginals(pages.forest, pages.features()) > 0.5
    ).to_pylist()


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(1)
    rows = [make_html_page(rng, LAYOUTS["semantic"])[:1] for _ in range(40)]
    return fit_extractor(label_by_markup(make_df(spark, "html string", rows)))


def test_marginals_and_edge_counts_match_exhaustive_enumeration():
    rng = np.random.default_rng(1)
    parents = np.array([0, 0, 1, 1, 0, 4, 6, 6, 8])
    unary_scores = rng.standard_normal(9)
    pairwise_scores = rng.standard_normal((2, 2))
    children = [1, 2, 3, 4, 5, 7]
    states = np.array(list(product((0, 1), repeat=9)))
    probs = np.exp(
        states @ unary_scores
        + pairwise_scores[states[:, parents[children]], states[:, children]].sum(axis=1)
    )
    probs /= probs.sum()
    marginals, edge_counts = sum_product(
        Forest(parents, np.array([0, 1, 2, 2, 1, 2, 0, 1, 0])),
        unary_scores,
        pairwise_scores,
    )
    assert marginals == pytest.approx(probs @ states)
    edge_states = 2 * states[:, parents[children]] + states[:, children]
    assert edge_counts.ravel() == pytest.approx(
        [probs @ (edge_states == state).sum(axis=1) for state in range(4)]
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_each_layout(model, layout):
    rng = random.Random(2)
    html_pages, articles = zip(
        *(make_html_page(rng, LAYOUTS[layout]) for _ in range(10))
    )
    assert extract_texts(model, html_pages) == list(articles)


def test_training_labels_override_prior(spark):
    rng = random.Random(3)
    pages = [
        make_html_page(
            rng, "<nav>{other}</nav><article><h1>{title}</h1>{ps}{links}</article>"
        )
        for _ in range(30)
    ]
    rows = [(markup, article + "\nLink" * 5) for markup, article in pages]
    trained_model = fit_extractor(
        make_df(spark, "html string, main_text string", rows[1:])
    )
    assert extract_texts(DEFAULT_MODEL, rows[0][:1]) == [pages[0][1]]
    assert extract_texts(trained_model, rows[0][:1]) == [rows[0][1]]


@pytest.mark.parametrize(
    "markup, blocks",
    [
        (
            "<P> a\n&nbsp;<b>b</b>c &amp;lt; &#x41;&#66 &bogus; 1 < 2</P>",
            ["a bc &lt; AB &bogus; 1 < 2"],
        ),
        (
            "a<script>var t='</p>'</script >b<!-- <p>c --><style>p{}</style><!-->d<!-- open",
            ["abd"],
        ),
        (
            '<p title="a > b">c<span hidden>d<p>e<svg><text>f</text></svg><svg/>g<i style="display: none">h',
            ["c", "eg"],
        ),
        (
            "<ul><li>a<ul><li>b</ul>c<li>d</ul></div></p>e<br/>f<a href=",
            ["a", "b", "c", "d", "e", "f"],
        ),
        (f"&#{'0' * 5000}65;&#{'9' * 5000};", ["A\ufffd"]),
    ],
    ids=["references", "raw text", "hidden", "implied ends", "huge numbers"],
)
def test_parses_visible_text_blocks_from_malformed_html(markup, blocks):
    assert list(filter(None, PageTree(markup).texts)) == blocks


def test_handles_empty_deeply_nested_and_very_long_pages(spark, model):
    lines = [f"Line {i}." for i in range(30_000)]
    expected = {
        None: "",
        "": "",
        "<nav><a href=/>Home</a></nav><footer>Small print.</footer>": "",
        "Plain text.": "Plain text.",
        "<div>" * 20_000 + "Deep text.": "Deep text.",
        "<article><p>" + "<p>".join(lines): "\n".join(lines),
    }
    assert (
        dict(
            extract_main_text(
                make_df(spark, "html string", zip(expected)), model
            ).collect()
        )
        == expected
    )


@pytest.mark.parametrize("layout", ["semantic", "nested", "named"])
def test_default_model_removes_boilerplate_at_any_nesting_depth(layout):
    markup, article = make_html_page(random.Random(4), LAYOUTS[layout])
    assert (
        extract_texts(
            DEFAULT_MODEL, ["<div>" * depth + markup for depth in (0, 511, 600, 3000)]
        )
        == [article] * 4
    )


def test_list_item_implicitly_closes_previous_item_with_many_unclosed_tags():
    tree = PageTree(f"<ul><li>a{'<b>' * 600}<li>b")
    assert [node[1] for node, text in zip(tree.nodes, tree.texts) if text] == [3, 3]
