from html import escape

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given
from hypothesis import strategies as st

from cardsift.llm import markup
from cardsift.llm.markup import layouts
from cardsift.llm.markup.blocks import extract_leaf_blocks, blocks_to_text
from cardsift.llm.markup.extraction import extract_main_texts
from cardsift.llm.markup.features import LeafBatch
from cardsift.llm.markup.lstm import Labeller
from cardsift.llm.tables import PAGES
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_same_rows, make_df, get_sample_data_dir

# All pages in this file are synthetic.
ARTICLE_TEXT = (
    "The harbour reopens",
    "After three winters of repair the old harbour took in its first boats on Monday, and the town "
    "turned out to watch them tie up along the new quay.",
    "It rained.",
    "The council expects the ferry to return in spring, if the channel can be dredged in time and "
    "the money for a second crane is found.",
)
ARTICLE_HTML = f"<h1>{ARTICLE_TEXT[0]}</h1>" + "".join(
    f"<p>{paragraph}</p>" for paragraph in ARTICLE_TEXT[1:]
)
MENU_HTML = "<ul><li><a href=/>Home</a><li><a href=/n>Local news</a><li><a href=/s>Sport</a></ul>"
COMMENT_HTML = "<p>I grew up there and never thought that I would see a boat in that harbour again.</p>"
HAND_WRITTEN_PAGES = (
    f"<header><h1>Coast Courier</h1></header><nav>{MENU_HTML}</nav><main><article>{ARTICLE_HTML}"
    f"<aside>Try our app today.</aside></article><section id=comments><article>{COMMENT_HTML}</article>"
    "</section></main><footer><p>Printed by the sea.</p></footer>",
    f"<div class=cookieBanner>We store cookies. <button>OK</button></div><div id=menu>{MENU_HTML}"
    f"</div><div class=post-body>{ARTICLE_HTML}<div class='ad slot'>Boots at half price.</div></div>"
    f"<div class=sidebar>{COMMENT_HTML}</div><div class=comment-list>{COMMENT_HTML * 3}</div>",
    f"<div class=a1>{MENU_HTML}</div><div class=b2>{ARTICLE_HTML}</div><div class=c3>{MENU_HTML}</div>"
    "<div class=d4>© Coast Courier. All rights reserved.</div>",
    f"<table><tr><td>{MENU_HTML}<td>{ARTICLE_HTML}</table><form><label>Email</label><button>Go</button></form>",
)
PARAGRAPHS = [f"<p>{paragraph}</p>" for paragraph in ARTICLE_TEXT[1:]]
TEASER_HTML = f"<article><h3><a href=/t>The ferry that never came</a></h3>{COMMENT_HTML}</article>"
ADVERSARIAL_PAGES = {
    "heading of the comments": f"<main><article>{ARTICLE_HTML}</article>"
    f"<section class=comments><h2>Your say</h2>{COMMENT_HTML * 4}</section></main>",
    "comments within the article": f"<nav>{MENU_HTML}</nav><article>{ARTICLE_HTML}<section id=comments>"
    f"<h2>Your say</h2>{f'<article>{COMMENT_HTML * 2}</article>' * 8}</section></article>",
    "teasers": f"<header>{MENU_HTML}</header><div><article>{ARTICLE_HTML}</article>"
    f"<section class=more><h2>Elsewhere</h2>{TEASER_HTML * 4}</section></div>",
    "unnamed prose beside the article": f"<div class=u1>{COMMENT_HTML}</div><nav>{MENU_HTML}</nav>"
    f"<article>{ARTICLE_HTML}</article><div class=u2>{COMMENT_HTML * 3}</div>",
    "names written as one word": f"<div class=cookiebar>{COMMENT_HTML}</div><div class=mainmenu>{MENU_HTML}"
    f"</div><div class=articlebody>{ARTICLE_HTML}</div><div class=usercomments>{COMMENT_HTML * 4}</div>",
    "names that only describe": f"<div class='layout with-sidebar'><div class=topnav>{MENU_HTML}</div>"
    f"<div class='main-col no-ads'>{ARTICLE_HTML}</div></div>",
    "a wrapper for each paragraph": f"<div>{MENU_HTML}</div><div><h1>{ARTICLE_TEXT[0]}</h1>"
    f"{''.join(f'<div class=blk>{paragraph}</div>' for paragraph in PARAGRAPHS)}</div>",
    "a table with a top and a bottom row": "<table><tr><td>Coast Courier</tr>"
    f"<tr><td>{MENU_HTML}<td>{ARTICLE_HTML}<td>{MENU_HTML}</tr><tr><td>© Coast Courier</tr></table>",
}


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        (
            "<p>a <b>b</b>c\n\t d&nbsp;&amp;lt; &#x41;&#066;</p>e<br>f",
            ["a bc d &lt; AB", "e", "f"],
        ),
        (
            "<title>t</title><script>'</p><p>x'</SCRIPT><style>p{}</style><!-- <p>c -->y",
            ["y"],
        ),
        ("<p title='a>b' x=\"<p>\">1 < 2 <3</p></div></p>z<svg/>!", ["1 < 2 <3", "z!"]),
        (
            "<ul><li>a<li>b</ul><select><option>no</select>c<script>never closed",
            ["a", "b", "c"],
        ),
        (
            "<p>a <my-b>b</my-b>, <math><mi>x</mi><annotation>y</annotation></math>",
            ["a b, x"],
        ),
        ("a<svg><svg/><svg><text>b</text></svg><text>c</text></svg>d", ["ad"]),
        ("<p>a <span class=ad>b <span>c</span> d</span> e", ["a e", "b c d"]),
        ("<p>a <span class=ad>never closed<p>b", ["a", "never closed", "b"]),
        ("a&#" + "9" * 5000 + ";<p class='open", ["a\ufffd"]),
    ],
)
def test_extract_leaf_blocks(html, expected):
    assert [block.text for block in extract_leaf_blocks(html)] == expected


def test_blocks_to_text_rejoins_inline_blocks():
    html = "<p>a<b class=meta>b</b> <i class=ad>c</i>.<p><b class=meta>d</b> <i class=ad>e</i>"
    assert blocks_to_text(extract_leaf_blocks(html)) == "ab c.\nd e"


@pytest.fixture(scope="module")
def untrained():
    """Warm up an untrained labeller so Arrow's slow first call doesn't hit the Hypothesis deadline."""
    labeller = Labeller.untrained()
    extract_main_texts([ARTICLE_HTML], labeller)
    return labeller


@given(
    st.lists(
        st.sampled_from(
            [*"<>/=\"' a&;#!-", "<p>", "</p>", "<li>", "<svg>", "<td>", "<!--"]
        )
    )
)
def test_extraction_handles_arbitrary_markup(untrained, parts):
    assert len(extract_main_texts(["".join(parts)], untrained)) == 1


def test_gradients_match_finite_differences():
    leaves = LeafBatch([extract_leaf_blocks(html) for html in HAND_WRITTEN_PAGES])
    model = Labeller(
        {name: w.astype(float) for name, w in Labeller.untrained().weights.items()}
    )
    rng = np.random.default_rng(0)
    inputs = (
        leaves.vectors(0, len(leaves)),
        leaves.offsets,
        rng.integers(0, 2, len(leaves)),
    )
    loss, gradients = model.gradients(*inputs)
    for name, weights in model.weights.items():
        delta = 1e-7 * rng.normal(size=weights.shape)
        perturbed_loss, _ = Labeller(model.weights | {name: weights + delta}).gradients(
            *inputs
        )
        assert perturbed_loss - loss == pytest.approx(
            (gradients[name] * delta).sum(), rel=1e-2
        ), name


def test_accuracy_on_held_out_layouts():
    pages, expected = zip(*layouts.generate_labelled_pages(400, seed=1))
    assert (
        np.mean(
            np.array(extract_main_texts(pages, markup.default_labeller())) == expected
        )
        > 0.95
    )


@pytest.mark.parametrize("layout", ADVERSARIAL_PAGES)
def test_extracts_article_from_adversarial_layouts(layout):
    assert extract_main_texts(
        [ADVERSARIAL_PAGES[layout]], markup.default_labeller()
    ) == ["\n".join(ARTICLE_TEXT)]


@pytest.mark.parametrize("around", ["{}", "<nav>{menu}</nav><article>{}</article>"])
@pytest.mark.parametrize(
    "clutter",
    [
        '<span class="ad">Boots at half price.</span>',
        '<ins class="advertisement">Boots at half price, and only this week.</ins>',
        '<a class="ad" href="/boots">Boots</a>',
        "<span hidden>Words that nobody is meant to see.</span>",
        "<amp-ad>Boots at half price.</amp-ad>",
    ],
)
def test_removes_inline_boilerplate_without_splitting_sentences(around, clutter):
    bodies = (
        ARTICLE_HTML.replace("old harbour", f"old {clutter} harbour"),
        ARTICLE_HTML + clutter,
    )
    pages = [around.format(body, menu=MENU_HTML) for body in bodies]
    assert (
        extract_main_texts(pages, markup.default_labeller())
        == ["\n".join(ARTICLE_TEXT)] * 2
    )


@pytest.mark.parametrize(
    "element",
    ["<my-place>{}</my-place>", "<span class=author>{}</span>", "<b class=text>{}</b>"],
)
def test_preserves_inline_content_elements(element):
    page = f"<article>{ARTICLE_HTML.replace('old harbour', element.format('old harbour'))}</article>"
    assert extract_main_texts([page], markup.default_labeller()) == [
        "\n".join(ARTICLE_TEXT)
    ]


@pytest.mark.parametrize(
    "topic", ["legal-background", "social-impact", "search-algorithms"]
)
def test_topic_ids_are_not_treated_as_boilerplate(topic):
    section = f'<section id="{topic}"><h2 id=search>{ARTICLE_TEXT[2]}</h2>{PARAGRAPHS[2]}</section>'
    page = f"<nav>{MENU_HTML}</nav><article><h1>{ARTICLE_TEXT[0]}</h1>{PARAGRAPHS[0]}{section}</article>"
    assert extract_main_texts([page], markup.default_labeller()) == [
        "\n".join(ARTICLE_TEXT)
    ]


@pytest.mark.parametrize(
    "around", ["{}", "<body>{}</body>", "<html><body><div>{}</div></body>"]
)
def test_pages_without_boilerplate_are_extracted_in_full(around):
    texts = pq.read_table(f"{get_sample_data_dir('sf0.01')}/documents.parquet")[
        "text"
    ].to_pylist()
    articles = [
        [" ".join(s.split()) for s in text.split("\n") if s.strip()] for text in texts
    ]
    pages = [
        around.format("".join(f"<p>{escape(s)}</p>" for s in article))
        for article in articles
    ]
    actual = extract_main_texts(
        [*pages, around.format("<p>One.<p>Two.")], markup.default_labeller()
    )
    assert actual.pop() == "One.\nTwo."
    assert (
        np.mean([text == "\n".join(article) for text, article in zip(actual, articles)])
        >= 0.99
    )


@pytest.mark.parametrize(
    ("name", "same_as"),
    [
        ("sitefooter", "footer"),
        ("adbox", "ad"),
        ("address", "x"),
        ("post no-ads tag-menu", "post"),
    ],
)
def test_equivalent_class_names_produce_same_hints(name, same_as):
    actual, expected = (
        extract_leaf_blocks(f"<div class='{value}'>a")[0] for value in (name, same_as)
    )
    assert actual.element.own == expected.element.own


def test_extract_main_text_handles_typical_and_edge_case_pages(spark):
    long_lines = [f"Paragraph {n} of a very long story." for n in range(3000)]
    text_by_html = {
        **dict.fromkeys(HAND_WRITTEN_PAGES, "\n".join(ARTICLE_TEXT)),
        **dict.fromkeys((None, "", "<html></html>", f"<nav>{MENU_HTML}</nav>"), ""),
        "<article><p>🙂 é</article>": "🙂 é",
        "<article><p>" + "<p>".join(long_lines): "\n".join(long_lines),
        "<div>" * 20_000 + f"<article>{ARTICLE_HTML}": "\n".join(ARTICLE_TEXT),
    }
    rows = [(n or None, None, html) for n, html in enumerate(text_by_html)] * 2
    actual = markup.extract_main_text(
        with_conflicting_columns(make_df(spark, PAGES.schema, rows))
    )
    assert_same_rows(
        actual,
        [
            (n, url, text_by_html[html], len(text_by_html[html]))
            for n, url, html in rows
        ],
    )
    assert markup.extract_main_text(make_df(spark, PAGES.schema, [])).isEmpty()


def test_train_labeller_learns_from_custom_pages(spark):
    rows = [(f"<nav>menu {n}</nav><p>text {n}</p>", f"menu {n}") for n in range(40)] + [
        (None, "")
    ]
    labeller = markup.train_labeller(
        make_df(spark, "html string, text string", rows), max_pages=32
    )
    assert extract_main_texts(["<nav>other</nav><p>words</p>"], labeller) == ["other"]
