"""Test article extraction on pages not seen in training. The pages are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pytest

from tests.llm.samples import make_corpus_df, random_text
from tests.support import load_rows
from txrisk.llm.dom import BlockTrees
from txrisk.llm.html_extraction import decode, fit_extractor
from txrisk.llm.layouts import ARTICLE_LETTER, LayoutGenerator
from txrisk.llm.queries import extract_main_text

TITLE = random_text(0, 5)
FIRST = f"{random_text(1, 60)}."
SECOND = f"{random_text(2, 30)}, {random_text(3, 20)}."
BODY = f"<h1>{TITLE}</h1><p>{FIRST}</p><h2>Part two</h2><p>{SECOND}<p>Yes."
ARTICLE = "\n".join([TITLE, FIRST, "Part two", SECOND, "Yes."])
MENU = "<ul><li><a href=/>Home</a><li><a href=/news>All news</a><li><a href=/us>About</a></ul>"
ASIDE = f"<p>{random_text(4, 70)}.</p>"
PAGES = {
    "tags": f"<header><h1>Site</h1><nav>{MENU}</nav></header><main><article>{BODY}</article>"
    f"<aside>{ASIDE}</aside></main><footer>&copy; nobody</footer>",
    "names": f'<div id="topNav">{MENU}</div><div class="cookie-notice">{ASIDE}</div>'
    f'<div class="post-content">{BODY}</div><div id="sidebar">{ASIDE}</div>',
    "comments": f'<article>{BODY}<section id="comments"><article>{ASIDE * 4}</article></section>',
    "insets": f'<article>{BODY}<div class="ad">{ASIDE}</div><form><p>Sign up now</form></article>',
    "wrapper": f'<form><div class="has-sidebar"><div>{BODY}</div><aside>{ASIDE}</aside></form>',
    "unmarked": f"<div>{MENU}</div><div>{BODY}</div><div><a>Terms</a> | <a>Privacy</a></div>",
    "table": f"<table><tr><td>{MENU}<td>{BODY}</table>",
    "byline": f"<article><header>{BODY.replace('</h1>', '</h1></header>')}<footer>Tags</footer>",
}


@pytest.fixture(scope="module")
def extractor(spark):
    return fit_extractor(make_corpus_df(spark, [], "page_id bigint, html string"))


@pytest.mark.parametrize(
    ("markup", "blocks"),
    [
        ("<P>a&amp;b&#233;&nbsp;\n c<br>d<B>e</b><p>&lt;p&gt;", ["a&bé c de", "<p>"]),
        (
            '<script>if (a<b) x("</p>")</script><!-- <p>no --><style>p{}</style>yes',
            ["yes"],
        ),
        ("<title>no</title><div title='a>b'>1<p>2</p>3<hr>4", ["1", "2", "3", "4"]),
        ("1 < 2 </span></div> and<svg/> more<a href='cut", ["1 < 2 and more"]),
        (f"&#{'9' * 5000}; <script>never closed", ["�"]),
    ],
    ids=range(5),
)
def test_parses_markup_into_blocks(markup, blocks):
    assert [text for text in BlockTrees([markup]).texts if text] == blocks


def test_decode_finds_best_tree_consistent_labelling():
    trees = BlockTrees(["<div><p>a</p><ul><li>b<li>c</ul></div>d"])
    masks = map(np.array, product([False, True], repeat=len(trees.parent)))
    valid_masks = [mask for mask in masks if (mask <= mask[trees.parent]).all()]
    for margins in np.random.default_rng(0).normal(size=(100, len(trees.parent))):
        assert (
            decode(trees, margins).tolist()
            == max(valid_masks, key=margins.dot).tolist()
        )


@pytest.mark.parametrize("name", PAGES)
def test_extracts_article_across_markup_styles(extractor, name):
    assert extractor.main_texts([PAGES[name]]) == [ARTICLE]


def test_high_precision_and_recall_on_unseen_layouts(extractor):
    pages = [LayoutGenerator(-seed).html() for seed in range(10_000, 10_200)]
    extracted_text = "".join(extractor.main_texts(pages))
    full_text = "".join(BlockTrees(pages).texts)
    assert extracted_text.count(ARTICLE_LETTER) > 0.98 * full_text.count(ARTICLE_LETTER)
    assert extracted_text.count(ARTICLE_LETTER) > 0.98 * sum(
        map(str.isalpha, extracted_text)
    )


def test_handles_edge_case_pages(spark, extractor):
    long_page = "<article>" + f"<p>{FIRST}" * 3000
    expected = {
        None: "",
        "": "",
        f"<nav>{MENU}": "",
        long_page: "\n".join([FIRST] * 3000),
    }
    expected["<div>" * 3000 + f"<article>{BODY}"] = ARTICLE
    pages = make_corpus_df(
        spark, [(None, page) for page in expected] * 2, "page_id bigint, html string"
    )
    extracted = extractor.extract(pages).collect()
    assert len(extracted) == 10 and all(
        row.text == expected[row.html] for row in extracted
    )
    assert extractor.extract(pages.limit(0)).collect() == []


def test_job_returns_article_text_for_each_page(spark, tables):
    def build_expected_row(page):
        article_html = page["html"].partition("<article>")[2].partition("</article>")[0]
        blocks = (
            re.sub("<[^>]*>", "", block)
            for block in re.split("</?(?:p|h1)>", article_html)
        )
        text = "\n".join(
            " ".join(html.unescape(block).split()) for block in blocks if block.strip()
        )
        return page["page_id"], page["url"], text, len(text)

    expected = map(build_expected_row, load_rows(tables, "pages"))
    assert sorted(extract_main_text(spark, tables).collect()) == sorted(expected)
