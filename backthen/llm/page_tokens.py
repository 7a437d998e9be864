"""Build a page's token sequence for scoring, classifying tokens by the page's HTML landmarks."""

from bisect import bisect_left
from dataclasses import dataclass

import numpy as np

from backthen.llm.markup import Element, TokenKind, Page, ElementRole
from backthen.llm.words import run_offsets

Span = tuple[int, int]


@dataclass(frozen=True)
class Tokens:
    """A page's tokens with the kinds and counts used for scoring: one count per word or tag.

    Boilerplate tokens (`furniture`) have a count of zero, so an inline ad doesn't split an article.
    `article` is the span of the element that the page marks up as its article, if any.
    """

    page: Page
    kinds: np.ndarray
    counts: np.ndarray
    furniture: np.ndarray
    article: Span | None = None

    @classmethod
    def plain(cls, page: Page) -> "Tokens":
        """Build tokens without landmark or boilerplate detection."""
        kinds = np.array(page.kinds, np.int8)
        word_counts = np.array([len(text.split()) for text in page.texts], np.int64)
        counts = np.where(kinds <= TokenKind.ASIDE_WORD, word_counts, 1)
        return cls(page, kinds, counts, np.zeros(len(kinds), bool))

    @classmethod
    def marked(cls, page: Page) -> "Tokens":
        """Build tokens labelled as inside or outside the page's landmark, masking boilerplate."""
        plain = cls.plain(page)
        is_word = plain.kinds <= TokenKind.ASIDE_WORD
        is_boilerplate = _boilerplate_mask(page, plain.counts * is_word)
        word_counts = plain.counts * is_word * ~is_boilerplate
        article = _find_landmark_span(page, word_counts, ElementRole.ARTICLE)
        start, end = (
            article
            or _find_landmark_span(page, word_counts, ElementRole.MAIN)
            or (0, len(word_counts))
        )
        inner_kinds = (
            np.where(is_word, TokenKind.ARTICLE_WORD, TokenKind.ARTICLE_TAG)
            if article
            else plain.kinds
        )
        kinds = np.where(is_word, TokenKind.ASIDE_WORD, TokenKind.ASIDE_TAG)
        kinds[start:end] = inner_kinds[start:end]
        return cls(page, kinds, plain.counts * ~is_boilerplate, is_boilerplate, article)

    def text(self, span: Span) -> str:
        """Return a span's text blocks with whitespace collapsed, joined by blank lines.

        A single line break becomes a space; two consecutive line breaks end the block.
        """
        blocks, after_break = [[]], False
        token_slice = slice(*span)
        for kind, text, is_boilerplate in zip(
            self.page.kinds[token_slice],
            self.page.texts[token_slice],
            self.furniture[token_slice].tolist(),
        ):
            if kind >= TokenKind.PARAGRAPH_TAG or (
                kind == TokenKind.BREAK_TAG and after_break
            ):
                blocks.append([])
            elif kind == TokenKind.BREAK_TAG:
                blocks[-1].append(" ")
                after_break = True
            elif text and not is_boilerplate:
                blocks[-1].append(text)
                after_break = after_break and text.isspace()
        return "\n\n".join(
            filter(None, (" ".join("".join(block).split()) for block in blocks))
        )


def _boilerplate_mask(page: Page, word_counts: np.ndarray) -> np.ndarray:
    """Return a mask of the tokens in boilerplate such as menus, footers, ads and comments."""
    word_offsets = run_offsets(word_counts)
    n_tokens = len(word_counts)
    in_landmark = _coverage_mask(
        [e for e in page.marked if e.role in (ElementRole.ARTICLE, ElementRole.MAIN)],
        n_tokens,
    )
    content_starts = [e.start for e in page.marked if e.name in ("h1", "main")]

    def is_boilerplate(element: Element) -> bool:
        if element.role is ElementRole.HEADER and in_landmark[element.start]:
            return False
        if element.role in (ElementRole.HEADER, ElementRole.LIKELY_FURNITURE):
            # Keep a form or layout container that wraps an <h1> or <main> and most of the words.
            wraps_content = bisect_left(content_starts, element.start) < bisect_left(
                content_starts, element.end
            )
            return not (
                wraps_content
                and 2 * (word_offsets[element.end] - word_offsets[element.start])
                > word_offsets[-1]
            )
        return element.role is ElementRole.FURNITURE

    return _coverage_mask(list(filter(is_boilerplate, page.marked)), n_tokens)


def _find_landmark_span(
    page: Page, word_counts: np.ndarray, role: ElementRole
) -> Span | None:
    """Return the text span of the `role` element with the most words, including its headline.

    An element matched only by class name must contain over a third of the page's words. Its score
    is halved because it often wraps the real landmark along with unrelated content.
    """
    word_offsets = run_offsets(word_counts)

    def score_element(element: Element) -> float:
        n_words = word_offsets[element.end] - word_offsets[element.start]
        if element.name in ("article", "main"):
            return n_words
        return n_words / 2 if 3 * n_words > word_offsets[-1] else 0

    best = max(
        (element for element in page.marked if element.role is role),
        key=score_element,
        default=None,
    )
    if best is None or not score_element(best):
        return None
    headlines = [
        e
        for e in page.marked
        if e.name == "h1" and word_offsets[e.end] > word_offsets[e.start]
    ]
    start = best.start
    if not any(best.start < headline.start < best.end for headline in headlines):
        start = next(
            (e.start for e in headlines if word_offsets[e.end] == word_offsets[start]),
            start,
        )
    text_indices = start + np.flatnonzero(word_counts[start : best.end])
    return int(text_indices[0]), int(text_indices[-1]) + 1


def _coverage_mask(elements: list[Element], n_tokens: int) -> np.ndarray:
    """Return a mask of the tokens inside any of `elements`, which must be sorted by start."""
    mask, max_end = np.zeros(n_tokens, bool), 0
    for element in elements:
        if element.end > max_end:
            mask[element.start : element.end] = True
            max_end = element.end
    return mask
