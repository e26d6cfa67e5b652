"""Main text of web pages: parser events, text-to-tag ratio per line, smoothing and clustering.

The standard library's parser streams events. Text between block-level tags is one line,
scored by its characters per tag. Scores are smoothed with a Gaussian over neighbouring
lines; lines above the threshold form the content cluster. The region to keep is the
article or main element that holds most of the cluster, else the smallest container of the
whole cluster. Every line of the region is kept, short ones too, except those inside parts that are
never content: menus, headers, footers, sidebars, notices, adverts, forms and comments. A
part that looks like one of these but holds the article, or most of the cluster, is a wrapper
and is kept.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

# Tags that end a line of text.
BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 head header hr html legend li main menu nav ol option p pre section summary table tbody td tfoot th "
    "thead title tr ul".split()
)
# Tags whose text is never content.
UNREAD_TAGS = frozenset("button canvas datalist head iframe noscript object script select style svg template textarea title".split())
# Tags whose text is no content unless they wrap it.
SKIPPED_TAGS = UNREAD_TAGS | frozenset("aside dialog footer form header menu nav".split())
# Open elements that a start tag ends, besides paragraphs, which every block ends.
ENDED_BY = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "td": {"td", "th"}, "th": {"td", "th"},
    "tr": {"tr", "td", "th"}, **dict.fromkeys(("tbody", "tfoot", "thead"), {"tbody", "tfoot", "thead", "tr", "td", "th"}),
}
# Elements that a start tag inside them does not look beyond.
SCOPES = frozenset("button dl menu object ol select table template ul".split())
VOID_TAGS = frozenset("area base br col embed hr img input link meta source track wbr".split())
SKIPPED_ROLES = frozenset("alert banner complementary contentinfo dialog form menu menubar navigation search".split())
# Words of a class or id that mark such parts.
SKIPPED_NAMES = re.compile(
    r"(?:^|[\s_-])(?:ads?|advert\w*|banner|breadcrumbs?|comments?|consent|cookies?|disqus|footer|masthead|menu|modal|nav|navbar|"
    r"navigation|newsletter|notices?|popup|promo\w*|recommend\w*|related|replies|respond|share|sharing|sidebar|signup|social|"
    r"sponsor\w*|subscribe|toolbar|widgets?)(?=$|[\s_-])",
    re.IGNORECASE,
)
# Whole names of what readers wrote, which can be longer than the article and wraps nothing else.
READER_NAMES = re.compile(r"(?:^|\s)(?:comments?|disqus|disqus_thread|replies|respond)(?=$|\s)", re.IGNORECASE)
CONTENT_TAGS = frozenset(("article", "main"))
# Elements that hold one paragraph or item of a text, never all of it.
PARTS = frozenset("blockquote caption dd dt figcaption figure h1 h2 h3 h4 h5 h6 li p pre summary".split())
# Characters per tag from which a line counts as a full paragraph, so that a very long one leaves the others in the cluster.
FULL_RATIO = 300
SMOOTHING = 1.5
REACH = 3
_KERNEL = np.array([math.exp(-(i**2) / (2 * SMOOTHING**2)) for i in range(-REACH, REACH + 1)])


class LineReader(HTMLParser):
    """Collects lines: text, number of tags, and the open elements around them."""

    def __init__(self, wrappers: frozenset[int] | None = frozenset()) -> None:
        """Elements numbered in ``wrappers`` are read though they look like parts to skip; with None, all such parts are."""
        super().__init__(convert_charrefs=True)
        self.wrappers = wrappers
        self.doubtful: set[int] = set()
        self.unread = 0
        self.left_out = 0
        self.lines: list[tuple[str, int, tuple[int, ...]]] = []
        self.open: list[tuple[str, int, bool]] = []
        self.elements: dict[int, str] = {}
        self.skipping = 0
        self.text: list[str] = []
        self.tags = 0

    def end_line(self) -> None:
        text = " ".join("".join(self.text).split())
        if text:
            self.lines.append((text, self.tags, tuple(number for _, number, _ in self.open)))
            self.tags = 0
        self.text = []

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
            self._end_implied(tag)
        self.tags += 1
        if tag == "br":
            self.text.append(" ")
        if tag in VOID_TAGS or (tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS and not attrs) or tag == "p" and not attrs:
            return
        number, named = len(self.elements), dict(attrs)
        names = f"{named.get('class') or ''} {named.get('id') or ''}"
        unread = tag in UNREAD_TAGS or "hidden" in named or named.get("aria-hidden") == "true" or bool(READER_NAMES.search(names))
        skipped = self._is_skipped(tag, named)
        if skipped and not unread:
            self.doubtful.add(number)
            skipped = self.wrappers is not None and number not in self.wrappers
        self.open.append((tag, number, skipped))
        self.elements[number] = tag
        self.skipping += skipped
        self.unread += skipped and unread

    def _end_implied(self, tag: str) -> None:
        """End the paragraph, list item or cell that this start tag ends without an end tag."""
        ended = ENDED_BY.get(tag, set()) | {"p"}
        first = None
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] in SCOPES:
                break
            if self.open[at][0] in ended:
                first = at
        if first is not None:
            self._close(first)

    def _close(self, first: int) -> None:
        for _, number, skipped in self.open[first:]:
            self.skipping -= skipped
            self.unread -= skipped and number not in self.doubtful
        del self.open[first:]

    def _is_skipped(self, tag: str, attrs: dict[str, str | None]) -> bool:
        if tag in ("html", "body", "article", "main"):
            return False
        if tag == "header" and any(t in CONTENT_TAGS for t, _, _ in self.open):
            return False  # the heading of the article itself
        names = f"{attrs.get('class') or ''} {attrs.get('id') or ''}"
        return (
            tag in SKIPPED_TAGS or "hidden" in attrs or attrs.get("aria-hidden") == "true"
            or (attrs.get("role") or "").lower() in SKIPPED_ROLES or bool(SKIPPED_NAMES.search(names))
        )

    def handle_endtag(self, tag: str) -> None:
        if tag in BLOCK_TAGS:
            self.end_line()
        self.tags += 1
        for at in range(len(self.open) - 1, -1, -1):
            if self.open[at][0] == tag:
                self._close(at)
                break
            if self.open[at][0] in BLOCK_TAGS and tag not in BLOCK_TAGS and tag not in SKIPPED_TAGS:
                break  # an inline end tag does not close the block around it

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.text.append(data)
        elif not self.unread:
            self.left_out += len(data.strip())


def content_lines(lines: list[tuple[str, int, tuple[int, ...]]]) -> np.ndarray:
    """Which lines belong to the content cluster: smoothed text-to-tag ratio of at least half the mean, or the longest."""
    ratio = np.array([min(FULL_RATIO, len(text) / max(1, tags)) for text, tags, _ in lines])
    weight = np.convolve(np.ones(len(ratio)), _KERNEL)[REACH : REACH + len(ratio)]
    smooth = np.convolve(ratio, _KERNEL)[REACH : REACH + len(ratio)] / weight
    return smooth >= min(smooth.mean() / 2, smooth.max())


def read(html: str, wrappers: frozenset[int] | None = frozenset()) -> LineReader:
    reader = LineReader(wrappers)
    reader.feed(html)
    reader.close()
    reader.end_line()
    return reader


def cluster_sizes(reader: LineReader) -> tuple[Counter[int], int]:
    """Characters of the content cluster in each element, and in all."""
    inside: Counter[int] = Counter()
    total = 0
    for (text, _, path), content in zip(reader.lines, content_lines(reader.lines), strict=True):
        if content:
            total += len(text)
            for number in path:
                inside[number] += len(text)
    return inside, total


def find_wrappers(html: str) -> frozenset[int]:
    """Elements that look like parts to skip but hold the article, or most of the content cluster."""
    reader = read(html, None)
    if not reader.lines:
        return frozenset()
    inside, total = cluster_sizes(reader)
    article = max((n for n in inside if reader.elements[n] in CONTENT_TAGS), key=lambda n: inside[n], default=None)
    around = {n for _, _, path in reader.lines if article in path for n in path[: path.index(article)]}
    return frozenset(n for n in reader.doubtful if n in around or 10 * inside[n] >= 8 * total)


def main_text(html: str | None) -> str:
    """The main text of one page, one line per block; empty for a page without text."""
    reader = read(html or "")
    # Only a page that loses much of its text can have lost its content.
    if 2 * reader.left_out >= sum(len(text) for text, _, _ in reader.lines) and (wrappers := find_wrappers(html or "")):
        reader = read(html or "", wrappers)
    lines = reader.lines
    if not lines:
        return ""
    inside, total = cluster_sizes(reader)
    main = {n for n in inside if reader.elements[n] in CONTENT_TAGS}
    if 2 * sum(len(t) for t, _, path in lines if main.intersection(path)) >= total and main:
        return "\n".join(text for text, _, path in lines if main.intersection(path))
    # Elements are numbered in page order, so the last one with all of the content is the innermost.
    region = max((n for n, size in inside.items() if size == total and reader.elements[n] in BLOCK_TAGS - PARTS), default=None)
    return "\n".join(text for text, _, path in lines if region is None or region in path)


def extract_text(pages: DataFrame, html: str = "html") -> DataFrame:
    """Add ``text``, the main text of each page, and ``n_chars``, its length in code points, in place of the markup.

    Returns the other columns of ``pages`` unchanged (columns of those names are replaced). A
    null or empty page has an empty text.
    """
    kept = [c for c in pages.columns if c not in (html, "text", "n_chars")]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [main_text(page.as_py()) for page in batch.column(0)]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[1:], pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                names=[*kept, "text", "n_chars"],
            )

    source = pages.select(html, *kept)
    schema = source.select(*kept).schema.add("text", "string").add("n_chars", "long")
    return source.mapInArrow(run, schema)
