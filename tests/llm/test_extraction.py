"""Tests for main-text extraction. All pages are synthetic."""

import html
import itertools
import re

import numpy as np
import pytest

from tallyhouse.llm.extraction import (
    Forest,
    extract_main_text,
    starter_model,
    train_page_model,
)
from tallyhouse.llm.page_tree import parse_page
from tallyhouse.llm.queries import page_texts
from tallyhouse.llm.starter.pages import generate_labelled_pages
from tallyhouse.llm.starter.prose import ProseGenerator
from tallyhouse.llm.tables import SCHEMAS
from tests.helpers import assert_rows, data_dir, create_df
from tests.llm.helpers import LONG_TEXT, supplied, with_conflicting_columns

ARTICLE_TEXT = "The harbour reopened on Monday, three weeks after the storm, and a ferry left at six."
COMMENT_TEXT = (
    "I was on that ferry and have a great deal to say about it, more than the article. "
    * 5
)
MENU = "<ul><li><a href=/a>Home</a><li><a href=/b>World news</a><li><a href=/c>Sport</a></ul>"
TITLE = "<h1>Harbour opens</h1>"
TEXT = f"<p>{ARTICLE_TEXT}<h2>Fares</h2><ul><li>Adults: 4<li>Dogs: 0</ul><p>End.</p>"
BODY = TITLE + TEXT
LAYOUTS = {
    "semantic": f"""<header><h1>The Daily</h1><nav>{MENU}</nav></header><main><article>{BODY}
        <footer>Filed under ports</footer></article><aside><p>{ARTICLE_TEXT}</p></aside></main>
        <footer><p>All rights reserved.</p></footer>""",
    "named": f"""<div id=cookieBanner><p>We use cookies.</p><button>OK</button></div>
        <div class="wrap has-sidebar"><div class=top-menu>{MENU}</div>
        <div class=entry-content>{BODY}</div><div class=sidebar><p>{ARTICLE_TEXT}</p></div></div>""",
    "comments inside": f"""<article>{BODY}<section id=comments><h2>2 comments</h2>
        <article><p>{COMMENT_TEXT}</p></article><div><p>{COMMENT_TEXT}</p></div></section></article>""",
    "interrupted": "<article>"
    + BODY.replace(
        "<h2>", "<div class=ad-slot><p>Buy boats.</p></div><aside>Read on</aside><h2>"
    )
    + "<form><label>Email</label><input><p>Sign up today.</p></form><p hidden>No.</p></article>",
    "plain divs": f"<div>{MENU}</div><div>{BODY}</div><div><a href=/i>Imprint</a></div>",
    "plain notice": f"<div>Closed on Sunday.</div><article>{BODY}</article><div><p>{COMMENT_TEXT}</div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}</table>",
    "one form": f"<form><nav>{MENU}</nav><div role=main>{BODY}</div></form>",
    "bare": BODY,
    "blog": f"""<div id=page><header id=masthead><h1><a href=/>Blog</a></h1></header><main>
        <article class="post tag-social comments-open"><header class=entry-header>{TITLE}</header>
        <div class=entry-content>{TEXT}<div class=share-buttons><h3>Share</h3>{MENU}</div></div>
        <footer class=entry-footer>Filed under ports</footer></article><ol class=comment-list>
        <li><article class=comment-body><p>{COMMENT_TEXT}</article></ol></main></div>""",
    "teasers": f"""<main><article>{BODY}</article><section class=related>
        <article><h2><a href=/d>Storm</a></h2><p>{ARTICLE_TEXT}</article></section></main>""",
    "misleading wrapper": f"""<div class=content-sidebar-wrap><div class=content>{BODY}</div>
        <div class=sidebar><p>{COMMENT_TEXT}</div></div>""",
    "outweighed": f"<div>{MENU}</div><div>{BODY}</div><div id=comments>{f'<p>{COMMENT_TEXT}' * 9}</div>",
    "riddled": f"<article>{BODY}{'<div class=ad>Buy.</div><p><img src=x></p>' * 30}</article>",
    "inline adverts": f"<article>{BODY}<ins class=ad>Buy boats.</ins><a class=share>Share</a>",
    "custom elements": f"<cookie-banner>Agree?</cookie-banner><main>{BODY}<ad-slot>Buy</ad-slot>",
}


def test_belief_propagation_matches_brute_force_marginals():
    page = parse_page("<div><p>a</p>b</div><p>c")
    features = sorted({name for node in page for name in node.features})
    rng = np.random.default_rng(1)
    weights = rng.normal(size=(len(features), 3))
    edge_weights = rng.normal(size=(3, 3))
    node_scores = [
        sum(weights[features.index(name)] for name in node.features) for node in page
    ]

    beliefs = np.zeros((len(page), 3))
    edge_beliefs = np.zeros((3, 3))
    for states in itertools.product(range(3), repeat=len(page)):
        edges = [
            (states[node.parent], state) for node, state in zip(page[1:], states[1:])
        ]
        weight = np.exp(
            sum(map(np.take, node_scores, states))
            + sum(edge_weights[edge] for edge in edges)
        )
        beliefs[range(len(page)), states] += weight
        np.add.at(edge_beliefs, tuple(zip(*edges)), weight)
    normalizer = beliefs[0].sum()

    forest = Forest([page, page], {name: i for i, name in enumerate(features)})
    actual_beliefs, actual_edge_beliefs = forest.marginals(weights, edge_weights)
    assert np.allclose(actual_beliefs, np.vstack([beliefs, beliefs]) / normalizer)
    assert np.allclose(actual_edge_beliefs, 2 * edge_beliefs / normalizer)


def test_text_share_feature_excludes_links_and_boilerplate():
    root, *nodes = parse_page(
        f"{MENU}<section>{ARTICLE_TEXT}</section><div id=comments>{COMMENT_TEXT}</div>"
    )
    shares = {
        node.tag: name for node in nodes for name in node.features if "share" in name
    }
    assert root.plain_chars == len(ARTICLE_TEXT)
    assert shares == {"ul": "share 0", "li": "share 0", "section": "share 5"}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layout(layout):
    expected = ["Harbour opens", ARTICLE_TEXT, "Fares", "Adults: 4", "Dogs: 0", "End."]
    assert starter_model()([LAYOUTS[layout]])[0].split("\n") == expected


@pytest.mark.parametrize(
    ("article", "text"), [("", ""), ("<h1></h1>", ""), ("<p>No.</p>", "No.")]
)
def test_ignores_boilerplate_when_article_is_short_or_missing(article, text):
    boilerplate = (
        f"<nav>{MENU}</nav><div class=ad>{ARTICLE_TEXT}</div>",
        f"<footer>{COMMENT_TEXT}</footer>",
    )
    assert starter_model()(
        [(article and f"<article>{article}</article>").join(boilerplate)]
    ) == [text]


@pytest.mark.parametrize(
    "block",
    [
        "<p>One<span hidden>no <span>no</span> no</span> two.</p>",
        "<p>One two.<span style='display: none'>never closed</p>",
        "<p>One <input hidden><img class=ad>two.</p>",
        "<pre><span class=comment>One</span> two.</pre>",
        "<div>One <a class=search href=/s>two</a>.</div>",
    ],
)
def test_keeps_lines_intact_and_drops_only_hidden_text(block):
    page = f"<body class=sidebar-left><article><p>{ARTICLE_TEXT}</p>{block}<p>End.</article>"
    assert starter_model()([page]) == [f"{ARTICLE_TEXT}\nOne two.\nEnd."]


def test_exact_match_rate_on_held_out_generated_pages():
    pages, texts = zip(*generate_labelled_pages(300, seed=1))
    assert np.mean(np.array(starter_model()(pages)) == texts) > 0.95


def test_extracts_article_blocks_from_supplied_pages(spark):
    expected = []
    for page_id, page in zip(supplied("pages", "page_id"), supplied("pages", "html")):
        blocks = re.split("<[^>]*>", re.search("(?s)<article>(.*)</article>", page)[1])
        text = "\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        expected.append((page_id, text, len(text)))
    assert_rows(page_texts(spark, data_dir("sf0.01")).drop("url"), expected)


def test_learns_site_specific_class_names_from_labels(spark):
    def make_labelled_page(seed):
        content = ProseGenerator(seed).sentences(2)
        boilerplate = ProseGenerator(-seed - 1000).sentences(2)
        parts = [
            f"<div class=kern><p>{content}</div>",
            f"<div class=rand><p>{boilerplate}</div>",
        ]
        return "".join(parts[:: 1 - seed % 2 * 2]), content

    model = train_page_model(
        create_df(
            spark, "html string, text string", map(make_labelled_page, range(60))
        ),
        40,
    )
    pages, texts = zip(*map(make_labelled_page, range(100, 120)))
    assert model(pages) == list(texts)


def test_handles_edge_case_pages(spark):
    cases = {
        None: "",
        "": "",
        "<script>var p = '<p>no</p>'</script><style>p {}</style><!-- <p>no</p> --><title>no": "",
        "<article><p> a&amp;b &lt;i&gt;\n\t&#x1F600;&nbsp;<b>bo</b>ld<br>x": "a&b <i> 😀\xa0bold\nx",
        f"</div><article><![odd]><p>a < b &#{'9' * 5000};</span></p></p>": "a < b \ufffd",
        f"<article><p>{LONG_TEXT}</p>{'<p>Short.' * 5000}": LONG_TEXT
        + "\nShort." * 5000,
        f"<article>{'<div>' * 3000}<p>{ARTICLE_TEXT}": ARTICLE_TEXT,
        f"<article><p>{ARTICLE_TEXT}{'<!-- <a ' * 50_000}": ARTICLE_TEXT,
    }
    rows = [(None, None, page) for page in [*cases, *cases]]
    pages = with_conflicting_columns(create_df(spark, SCHEMAS["pages"], rows), ["text"])
    assert_rows(extract_main_text(pages).select("html", "text"), [*cases.items()] * 2)
    assert_rows(extract_main_text(pages.limit(0)), [])
