"""Tests for main text extraction on synthetic layouts and held-out sample pages."""

import html
import random
import re

import numpy as np
import pytest

from backthen.llm import extraction, queries
from backthen.llm.markup import TokenKind
from tests.llm.corpus import SCHEMAS, prose
from tests.support import as_multiset

MENU = (
    "<ul>" + "".join(f'<li><a href="/{n}">Section {n}</a>' for n in range(6)) + "</ul>"
)
COMMENTS_HTML = "<p>What a reader had to say about all this, at some length.</p>" * 5
PAGES = {
    "<p>a &amp; b&nbsp;&#233;&#x41;\n\t c<p>d<b>e</b>f<br>g<br> <br>h": "a & b éA c\n\ndef g\n\nh",
    '<title>t</title><script>"</p>"</script><p title="a>b">1 < 2<!-- <p>no --><style>x': "1 < 2",
    "<article><h1>T</h1><div class=ad-slot>Buy</div><p>One.<aside>See</aside><p>Two.</article>": (
        "T\n\nOne.\n\nTwo."
    ),
    f"<header><h1>Site</h1></header><article><header><h1>T</h1></header>A.</article>{COMMENTS_HTML}": (
        "T\n\nA."
    ),
    f"<article><p>A.</article><section id=comments><article>{COMMENTS_HTML}</article></section>": "A.",
    "<main><h1>T</h1><div class='entry-content'><p>One two <a>three</a></div></main><p>No": (
        "T\n\nOne two three"
    ),
    "<body class=has-sidebar><form><h1>T</h1><p>All in a form.</form><div class=cookieBanner>OK": (
        "T\n\nAll in a form."
    ),
    "<article><ul><li>a<li>b</ul><table><tr><td>c<td>d</table><p hidden>x</p><form>y</form>": (
        "a\n\nb\n\nc\n\nd"
    ),
    f"<nav>{MENU}</nav><article></article><footer>Only furniture</footer>": "",
    "plain text": "plain text",
    "": "",
}


def make_unlabelled_page(rng: random.Random) -> tuple[str, str]:
    """Return the HTML and main text of a page with no landmark tags, classes or IDs."""
    blocks = [
        " ".join(prose(rng, n).split())
        for n in (6, *rng.choices(range(25, 90), k=4), 3)
    ]
    article = f"<h1>{blocks[0]}</h1>" + "".join(
        f"<p>{block}</p>" for block in blocks[1:]
    )
    header = f"<div><div>{prose(rng, 8)}</div>{MENU}</div>"
    sidebar = f"<div><div><p>{prose(rng, rng.randrange(20, 50))}</p></div>{MENU}</div>"
    return (
        f"<body>{header}<div>{article}</div>{sidebar}<div>{prose(rng, 9)}</div>",
        "\n\n".join(blocks),
    )


@pytest.fixture(scope="module")
def sample_pages(spark, data_dir):
    return queries.read_table(spark, f"{data_dir}/sf0.01", "pages")


@pytest.fixture(scope="module")
def weights(sample_pages):
    fitted = extraction.fit_weights(
        sample_pages.filter("page_id % 2 = 0"), sample_size=100
    )
    assert all(
        (weight > 0) == (kind <= TokenKind.ASIDE_WORD)
        for kind, weight in fitted.items()
    )
    return np.array([fitted[kind] for kind in TokenKind])


def test_max_sum_span_matches_brute_force():
    rng = np.random.default_rng(1)
    for size in list(range(12)) * 30:
        scores = rng.integers(-5, 5, size)
        start, end = extraction.find_max_sum_span(scores)
        sums = [scores[a:b].sum() for a in range(size + 1) for b in range(a, size + 1)]
        assert scores[start:end].sum() == max(sums)


@pytest.mark.parametrize("page", PAGES)
def test_extracts_only_article_text(weights, page):
    assert extraction.extract_page_text(page, weights) == PAGES[page]


def test_extracts_held_out_pages_with_and_without_article_tag(sample_pages, weights):
    for (page,) in sample_pages.filter("page_id % 2 = 1").select("html").collect():
        blocks = re.split(
            "<[^>]*>", re.search("<article>(.*)</article>", page, re.DOTALL)[1]
        )
        expected = "\n\n".join(
            filter(None, (" ".join(html.unescape(b).split()) for b in blocks))
        )
        assert extraction.extract_page_text(page, weights) == expected
        assert (
            extraction.extract_page_text(page.replace("article>", "div>"), weights)
            == expected
        )


def test_weights_fitted_on_labels_outperform_prior_on_unseen_pages(table):
    rng = random.Random(2)
    train_rows, test_rows = (
        [make_unlabelled_page(rng) for _ in range(80)] for _ in range(2)
    )
    train_df = table(
        "html string, main string", [*train_rows, (None, "lost"), ("<p>a", None)]
    )
    fitted_weights = extraction.fit_weights(train_df, label="main")

    def count_correct(weights) -> int:
        test_df = table("html string, main string", test_rows)
        return (
            extraction.extract_main_text(test_df, weights).filter("text = main").count()
        )

    assert count_correct(fitted_weights) >= 78 > count_correct(extraction.PRIOR_WEIGHTS)


def test_handles_null_malformed_and_large_pages(table):
    # Deliberately malformed markup, large enough to stall a parser that is not linear-time.
    malformed = [
        part * 30_000
        for part in ("<div>", "</p>", '<a b="', "<!--", "<script ", "<nav>")
    ]
    cases = [
        (None, ""),
        *((page, "") for page in malformed),
        ("&#" + "9" * 5000, "\ufffd"),
    ]
    cases += [("<p>word" * 30_000, "\n\n".join(["word"] * 30_000))] * 2
    pages_df = table(
        f"{SCHEMAS['pages']}, text int", [(None, None, page, 1) for page, _ in cases]
    )
    assert extraction.fit_weights(pages_df) == extraction.PRIOR_WEIGHTS
    assert as_multiset(
        extraction.extract_main_text(pages_df).select("html", "text")
    ) == as_multiset(cases)
