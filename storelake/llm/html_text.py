"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han, 2010).

1. Compute each line's ratio of prose characters to tags. Prose excludes link text and boilerplate:
   comment threads and elements marked as menus, adverts or similar.
2. Smooth the ratios with a Gaussian kernel, then use two-means clustering to find the threshold
   between dense and sparse lines.
3. Select the element with the most dense text as the content region. Its boundaries come from the
   markup, so the headline and short paragraphs are kept while distant dense text is dropped.
"""

from collections import Counter, defaultdict
from collections.abc import Iterable

import numpy as np
from pyspark.sql import DataFrame

from storelake.llm.batches import lengths_to_offsets, to_valid_utf8, with_mapped_columns
from storelake.llm.html_lines import Element, ParsedPage, parse_page

# Weight multiplier for the dense text that follows the headline, so that a short article
# outweighs a long sidebar.
_HEADLINE_WEIGHT = 8

# Lines with fewer characters are treated as labels, names or dates rather than body text.
_SHORT_LINE = 60


def smooth(ratios: np.ndarray, sigma: float) -> np.ndarray:
    """Convolve with a Gaussian kernel, padding both ends with the edge values."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    padded = ratios.take(np.arange(-radius, len(ratios) + radius), mode="clip")
    return np.convolve(padded, kernel / kernel.sum(), "valid")


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster, with the lower centroid fixed at zero.

    Markup has a ratio near zero on any page. Fixing its centroid there avoids splitting a page that
    is all prose. In one dimension, an exhaustive search finds the optimal split.
    """
    sorted_desc = np.sort(values)[::-1]
    split_scores = np.cumsum(sorted_desc) ** 2 / np.arange(1, len(values) + 1)
    return float(sorted_desc[split_scores.argmax()])


class _LineClassifier:
    """Classifies the lines of a page as boilerplate, dense or sparse."""

    def __init__(self, page: ParsedPage, sigma: float):
        self._lines = page.lines
        self._alike = defaultdict(list)
        for block in page.blocks:
            self._alike[block.parent, block.tag, block.classes].append(block)
        self._prose = np.array(
            [max(len(line.text) - line.link_chars, 0) for line in page.lines]
        )
        self._prose_before = lengths_to_offsets(self._prose)

        headings = [b.start for b in page.blocks if b.tag == "h1" and b.start < b.stop]
        main_starts = [block.start for block in page.blocks if block.tag == "main"]
        self._titled = [i for i in headings if self._is_title(i, page.title)][-1:]
        self._cores = [*(self._titled or headings)[-1:], *main_starts[:1]]
        self._readable = ~self._furniture(page.blocks, headings)
        self._prose *= self._readable
        self._headlines = [i for i in [*self._titled, *headings] if self._readable[i]]

        ratios = self._prose / np.maximum([line.n_tags for line in page.lines], 1)
        # Paragraph lengths differ by orders of magnitude, so compare ratios on a log scale.
        smoothed = smooth(np.log1p(ratios), sigma) * (self._prose > 0)
        self._dense = (smoothed >= two_means_threshold(smoothed)) & (self._prose > 0)

    def content(self) -> list[str]:
        if not self._dense.any():
            return []
        region = np.flatnonzero(
            self._within(self._widened(self._densest())) & self._readable
        )
        body = [i for i in region.tolist() if not self._is_navigation(i)]
        return [
            self._lines[i].text for i in [*self._lead_in(region[0], region[-1]), *body]
        ]

    def _within(self, blocks: Iterable[Element]) -> np.ndarray:
        depth_change = np.zeros(len(self._lines) + 1, int)
        for block in blocks:
            depth_change[block.start] += 1
            depth_change[block.stop] -= 1
        return np.cumsum(depth_change[:-1]) > 0

    def _is_title(self, i: int, title: str) -> bool:
        return 3 * len(self._lines[i].text) > len(title) and title.startswith(
            self._lines[i].text
        )

    def _holds_most_prose(self, block: Element) -> bool:
        prose_chars = self._prose_before[block.stop] - self._prose_before[block.start]
        return 2 * prose_chars > self._prose_before[-1]

    def _furniture(self, blocks: list[Element], headings: list[int]) -> np.ndarray:
        """Return a boilerplate line mask: marked elements and comments, except the headline."""

        def wraps_article(block: Element) -> bool:
            """Detect an article wrapper wrongly marked as boilerplate, e.g. by "with-sidebar"."""
            if self._holds_most_prose(block) and block.tag != "header":
                return block.spans_any(self._cores)
            return block.spans_any(self._titled) and block.marks != {"header"}

        def is_article_header(block: Element) -> bool:
            is_nested = block.parent.tag not in ("", "body") and block.spans_any(
                self._titled
            )
            return block.marks == {"header"} and (
                block.article is not None or is_nested
            )

        marked = [block for block in blocks if block.marks and not wraps_article(block)]
        excluded = self._within(
            [b for b in marked if not is_article_header(b)] + self._comments()
        )
        in_headers = self._within(filter(is_article_header, marked))
        in_headers[headings] = False
        return excluded | in_headers

    def _comments(self) -> list[Element]:
        """Find comments: similar sibling elements that each start or end with a name or date."""

        def is_byline(i: int) -> bool:
            line = self._lines[i]
            return len(line.text) < _SHORT_LINE and (
                line.link_chars > 0 or not line.is_passage
            )

        def is_comment(block: Element) -> bool:
            is_candidate = (
                block.tag in ("div", "article") and block.stop - block.start > 1
            )
            has_byline = is_candidate and (
                is_byline(block.start) or is_byline(block.stop - 1)
            )
            return has_byline and not (
                block.spans_any(self._cores) or self._holds_most_prose(block)
            )

        threads = [
            g for g in self._alike.values() if len(g) > 1 and all(map(is_comment, g))
        ]
        return [block for thread in threads for block in thread]

    def _densest(self) -> Element:
        dense_indices = np.flatnonzero(self._dense).tolist()
        weights = Counter()
        for i in dense_indices:
            weights[self._lines[i].container] += self._prose[i]
        if self._headlines:
            headline = self._headlines[0]
            article = self._lines[headline].container.article
            after_headline = range(
                headline + 1, article.stop if article else len(self._lines)
            )
            lead = next(
                (i for i in after_headline if self._prose[i] >= _SHORT_LINE), headline
            )
            container = self._lines[lead].container
            weights[container] = _HEADLINE_WEIGHT * max(
                weights[container], self._prose[lead]
            )
        return max(weights, key=weights.get)

    def _widened(self, block: Element) -> list[Element]:
        """Expand a block to its enclosing article, or to similar siblings if it is a section."""
        if block.article:
            return [block.article]
        if block.tag == "section" or (
            block.classes and not block.spans_any(self._headlines)
        ):
            return self._alike[block.parent, block.tag, block.classes]
        return [block]

    def _is_navigation(self, i: int) -> bool:
        """Return whether a line is mostly links and is not a headline or an isolated passage."""

        def is_link_heavy(index: int) -> bool:
            readable = 0 <= index < len(self._lines) and self._readable[index]
            return readable and self._prose[index] < min(
                self._lines[index].link_chars, _SHORT_LINE
            )

        isolated = (
            self._lines[i].is_passage
            and not is_link_heavy(i - 1)
            and not is_link_heavy(i + 1)
        )
        return is_link_heavy(i) and not isolated and i not in self._headlines

    def _lead_in(self, first: int, last: int) -> list[int]:
        """Return the indices of a headline preceding the region and the dense lines after it."""
        headline = max((i for i in self._headlines if i <= last), default=first)
        if headline >= first or not self._prose[headline]:
            return []
        container = self._lines[headline].container
        dense_indices = [i for i in range(headline + 1, first) if self._dense[i]]
        return [
            headline,
            *[i for i in dense_indices if self._lines[i].container is container],
        ]


def extract_article_text(html: str | None, sigma: float = 1.0) -> str:
    """Return a page's article, one block per line, with entities decoded and whitespace collapsed.

    ``sigma`` is the smoothing width in lines. Null or empty pages and pages without prose return an
    empty string. Truncated pages return the text that is available.
    """
    page = parse_page(html or "")
    return "\n".join(_LineClassifier(page, sigma).content()) if page.lines else ""


def extract_main_text(
    pages: DataFrame, html_col: str = "html", sigma: float = 1.0
) -> DataFrame:
    """Add each page's article ``text`` and its code point count ``n_chars``, without a shuffle."""

    def extract_page(html: str | None) -> tuple[str, int]:
        text = extract_article_text(html, sigma)
        return text, len(text)

    return with_mapped_columns(
        pages, [to_valid_utf8(html_col)], "text string, n_chars long", extract_page
    )
