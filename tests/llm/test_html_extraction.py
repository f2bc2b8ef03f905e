"""Tests for HTML main-content extraction. All pages are synthetic."""

import re
from html import unescape
from itertools import product

import numpy as np
import pandas as pd
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.dom import DomForest, parse
from riskloom.llm.html_extraction import decode, fit_extractor
from riskloom.llm.page_layouts import CONTENT_ATTRIBUTE, compose_page
from riskloom.llm.queries import main_texts
from riskloom.session import create_small_df
from tests.llm.support import generate_text, with_conflicting_columns
from tests.support import collect_sorted_tuples

FIRST = generate_text(1, 70)
SECOND = generate_text(2, 45)
REMARK = generate_text(3, 160)
BODY_HTML = f"""<p>{FIRST}<h2>A  sub
    title</h2><ul><li>salt &amp; pepper<li>oil</ul><p>{SECOND} <a href=x>more</a>.</p><p>Yes.</p>"""
ARTICLE_TEXT = (
    f"The title\n{FIRST}\nA sub title\nsalt & pepper\noil\n{SECOND} more.\nYes."
)
NAV_LINKS_HTML = "<ul><li><a href=/>Home</a></li><li><a href=/news>News of the day</a></li><li><a href=/us>About</a></li></ul>"
MALFORMED_HTML_FRAGMENTS = [
    *'<>/&;!-["= x',
    "<p>",
    "</p>",
    "<li>",
    "<a>",
    "</div>",
    "<x-y",
    "<![",
    "&#9",
    "9" * 5000,
]

LAYOUTS = {
    "semantic": f"""<title>x</title><script>let a = "<p>no</p>";</script>
        <header><p>Daily Site</p><nav>{NAV_LINKS_HTML}</nav></header>
        <main><article><header><h1>The title</h1></header><div class="ad-slot">{generate_text(4, 20)}</div>{BODY_HTML}
        <p hidden>unseen</p><footer>Filed under things</footer></article>
        <section id="comments"><h3>2 comments</h3><article><p>{REMARK}</p></article></section></main>
        <aside><p>{generate_text(5, 60)}</p></aside><form><label>Your mail</label><button>Go</button></form>
        <footer>© Site</footer>""",
    "classed": f"""<div id="cookieNotice"><p>{generate_text(6, 30)}</p></div><div class="top-menu">{NAV_LINKS_HTML}</div>
        <div class="layout has-sidebar"><div class="post-content"><h1>The title</h1>{BODY_HTML}</div>
        <div class="sidebar"><h3>Popular</h3>{NAV_LINKS_HTML}<p>{generate_text(7, 40)}</p></div></div>
        <div class="comment-list"><div class="comment"><p>{REMARK}</p></div></div>
        <div class="site-footer">Imprint</div>""",
    "mute": f"""<div class=a1>{NAV_LINKS_HTML}</div>
        <div><div class=b2><h1>The title</h1>{BODY_HTML}</div><div>{NAV_LINKS_HTML}</div></div><div>© Site</div>""",
}


@pytest.fixture(scope="module")
def extract(spark):
    """Return an extraction function whose model is fitted on an empty DataFrame, i.e. on synthetic layouts only."""
    extractor = fit_extractor(create_small_df(spark, [], "html string"))

    def extract_texts(*pages):
        pages_df = with_conflicting_columns(
            create_small_df(spark, enumerate(pages), "page_id bigint, html string")
        )
        return [
            text
            for _, text in collect_sorted_tuples(
                extractor.extract(pages_df), "page_id", "text"
            )
        ]

    return extract_texts


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_article_from_handwritten_layouts(extract, layout):
    assert extract(LAYOUTS[layout]) == [ARTICLE_TEXT]


def test_extracts_most_unseen_synthetic_layouts_exactly(extract):
    def get_ground_truth_text(nodes):
        return "\n".join(
            node.text
            for node in nodes
            if node.text and CONTENT_ATTRIBUTE in nodes[node.parent].attributes
        )

    pages = [compose_page(seed) for seed in range(10_000, 10_200)]
    assert (
        np.mean(
            [
                text == get_ground_truth_text(parse(page))
                for page, text in zip(pages, extract(*pages))
            ]
        )
        > 0.85
    )


def test_handles_edge_case_pages(extract):
    long_page = "<article>" + f"<p>{FIRST}</p>" * 5000
    deeply_nested_page = f"<article><h1>Title</h1>{'<div>' * 3000}<p>{FIRST}"
    assert extract() == []
    assert (
        extract(
            None, "", "<script>1</script>", f"<nav>{NAV_LINKS_HTML}</nav>", "<!-- open"
        )
        == [""] * 5
    )
    assert extract(FIRST, FIRST, long_page, deeply_nested_page) == [
        FIRST,
        FIRST,
        "\n".join([FIRST] * 5000),
        f"Title\n{FIRST}",
    ]


def test_parses_malformed_html_into_text_blocks():
    html = "<p><b>one &lt;&#233;&gt;<br>two<p>th<i>r</i>ee</span></div> <table><td>four<td>five</table>six</p>end"
    assert [node.text for node in parse(html) if node.text] == [
        "one <é>",
        "two",
        "three",
        "four",
        "five",
        "six",
        "end",
    ]


@settings(deadline=None, database=None)
@given(st.lists(st.sampled_from(MALFORMED_HTML_FRAGMENTS)))
def test_features_are_finite_for_malformed_html(fragments):
    assert np.isfinite(DomForest(["".join(fragments), None]).features()).all()


@pytest.mark.parametrize("seed", range(5))
def test_decode_selects_highest_scoring_rooted_subtree(seed):
    forest = DomForest(["<div><p>a</p><ul><li>b<li>c</ul></div><p>d"])
    logits = np.random.default_rng(seed).normal(size=len(forest.nodes))
    candidate_masks = (
        np.array([True, *flags])
        for flags in product([False, True], repeat=len(logits) - 1)
    )
    best_mask = max(
        (mask for mask in candidate_masks if mask[forest.parent[mask]].all()),
        key=lambda mask: logits[mask].sum(),
    )
    assert decode(forest, logits).tolist() == best_mask.tolist()


def test_job_returns_article_text_for_each_page(spark, sample_dir):
    def get_article_text(html):
        blocks = re.split(
            "</?(?:p|h1|br)>",
            re.search("(?s)<article>(.*)</article>", html)[1].replace("<b>", ""),
        )
        return "\n".join(
            filter(None, (" ".join(unescape(block).split()) for block in blocks))
        )

    pages_pdf = pd.read_parquet(f"{sample_dir}/pages.parquet")
    expected = [
        (
            page.page_id,
            page.url,
            get_article_text(page.html),
            len(get_article_text(page.html)),
        )
        for page in pages_pdf.itertuples()
    ]
    assert collect_sorted_tuples(main_texts(spark, sample_dir)) == sorted(expected)
