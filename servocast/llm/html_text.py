"""Extract the main text of web pages using text-to-tag ratios.

Based on Weninger, Hsu and Han, "CETR: Content Extraction via Tag Ratios" (2010). Each line's ratio is smoothed
over neighbouring lines, and a threshold found by clustering identifies the text-dense lines. These determine
the page's content region. The whole region is kept to preserve its headings and short paragraphs.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from servocast.llm.batches import rebatch_by_bytes, limit_arrow_batch_size
from servocast.llm.html_lines import (
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Element,
    Line,
    parse_lines,
)

SMOOTHING_LINES = 1.0

_KERNEL_RADIUS = 3
_KERNEL = np.exp(
    -0.5 * (np.arange(-_KERNEL_RADIUS, _KERNEL_RADIUS + 1) / SMOOTHING_LINES) ** 2
)
# Region score multipliers for dense lines, lines in <article> or <main>, and the headline's region.
_DENSE_BONUS = 4
_LANDMARK_BONUS = 4
_HEADLINE_BONUS = 8
_MENU_LINK_DENSITY = 0.6
_ADVERT_LINES = 3
_SIGNATURE_CHARS = 80
_CHUNK_BYTES = 4 * 2**20

# Labels that introduce an advert or a comment section, and classes that identify an article header.
_ADVERT_LABEL = re.compile(
    r"(?:advertisement|sponsored(?: content| links?)?|anzeige|publicité|publicidad):?",
    re.I,
)
_COMMENTS_LABEL = re.compile(
    r"(?:\d+ |readers?'? )?(?:comments|kommentare|commentaires|comentarios)(?: \(\d+\))?:?"
    r"|\d+ (?:comment|responses?|replies)|leave a (?:comment|reply)",
    re.I,
)
_ARTICLE_CLASS = re.compile(r"\b(?:article|entry|post|story)(?![a-z])")
# Signature line above or below a user comment: an author byline, a relative timestamp or a reply link.
_SIGNATURE = re.compile(
    r"\b(?:says|said|wrote|schrieb|a écrit|escribió) ?:$|\d ?\w+ ago\b|^(?:reply|antworten|répondre|responder)$",
    re.I,
)


def gaussian_smooth(values: np.ndarray) -> np.ndarray:
    """Return the Gaussian-weighted moving average of ``values``."""
    return (np.convolve(values, _KERNEL) / np.convolve(np.ones(len(values)), _KERNEL))[
        _KERNEL_RADIUS:-_KERNEL_RADIUS
    ]


def cluster_threshold(values: np.ndarray) -> float:
    """Return the upper cluster's minimum for the two-way split that minimises within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) < 2:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    separation = (
        np.cumsum(sorted_values)[:-1] - lower_sizes * sorted_values.mean()
    ) ** 2 / (lower_sizes * lower_sizes[::-1])
    return sorted_values[separation.argmax() + 1]


def _is_article_header(header: Element) -> bool:
    """Return whether a header outside ``article`` or ``main`` belongs to an article rather than the site."""
    return header.tag in HEADING_TAGS - {"h1"} or bool(
        _ARTICLE_CLASS.search(f"{header.classes} {header.parent.classes}")
    )


def _find_labelled_boilerplate(
    lines: Sequence[Line], is_candidate: Sequence[bool]
) -> Iterator[tuple[int, int]]:
    """Yield the line ranges of adverts and comment sections identifiable only by a label on their first line."""
    next_index_by_tag: dict[str, int] = {}
    for i, (text, _, _, owner) in reversed(list(enumerate(lines))):
        container = owner if owner.tag in CONTAINER_TAGS else owner.parent
        if is_candidate[i] and owner.tag != "h1":
            precedes_headline = next_index_by_tag.get("h1", len(lines)) < container.stop
            if _ADVERT_LABEL.fullmatch(text):
                is_advert = (
                    container.tag in ("div", "section")
                    and container.start == i
                    and container.stop - i <= _ADVERT_LINES
                )
                yield i, (
                    container.stop if is_advert and not precedes_headline else i + 1
                )
            # User comments come last, so a later heading of the same level means this is an article section.
            elif (
                owner.tag in HEADING_TAGS
                and _COMMENTS_LABEL.fullmatch(text)
                and not precedes_headline
            ):
                if next_index_by_tag.get(owner.tag, len(lines)) >= container.stop:
                    yield i, container.stop
        next_index_by_tag[owner.tag] = i


def _find_comment_ranges(
    lines: Sequence[Line], elements: Sequence[Element]
) -> Iterator[tuple[int, int]]:
    """Yield the line ranges of user comments: siblings with the same tag and classes, each with text and a signature."""
    signature_elements = [
        owner
        for text, _, link_chars, owner in lines
        if len(text) <= _SIGNATURE_CHARS
        and (link_chars or owner.tag in ("div", "li"))
        and _SIGNATURE.search(text)
    ]
    if len(signature_elements) < 2:
        return
    enclosing_blocks: dict[Element, Element] = {}
    for element in elements:
        is_root_or_multiline = (
            element.parent is None or element.stop - element.start > 1
        )
        enclosing_blocks[element] = (
            element if is_root_or_multiline else enclosing_blocks[element.parent]
        )
    threads = defaultdict(list)
    heading_indices = [
        i for i, line in enumerate(lines) if line.owner.tag in ("h1", "h2")
    ]
    for block in {enclosing_blocks[owner] for owner in signature_elements}:
        if block.tag in ("div", "li") and bisect_left(
            heading_indices, block.start
        ) == bisect_left(heading_indices, block.stop):
            threads[_sibling_key(block)].append((block.start, block.stop))
    for thread in threads.values():
        yield from thread if len(thread) > 1 else ()


def _find_menu_lines(
    lines: Sequence[Line], landmarks: Sequence[Element | None]
) -> Iterator[int]:
    """Yield the indices of link-heavy lines, except headings and paragraphs within an article or body text."""
    is_link_heavy = [
        line.linked > _MENU_LINK_DENSITY * len(line.text) for line in lines
    ]
    prose_ranges: dict[Element, range] = {}
    for i, (_, _, _, owner) in enumerate(lines):
        if owner.tag == "p" and not is_link_heavy[i]:
            prose_ranges[owner.parent] = range(
                prose_ranges.get(owner.parent, range(i, i)).start, i
            )
    for i, (_, _, _, owner) in enumerate(lines):
        if is_link_heavy[i] and owner.tag != "h1":
            is_in_content = landmarks[i] or i in prose_ranges.get(owner.parent, ())
            if not (is_in_content and (owner.tag == "p" or owner.tag in HEADING_TAGS)):
                yield i


def _classify_lines(
    lines: Sequence[Line], elements: Sequence[Element]
) -> tuple[list[bool], list[Element | None]]:
    """Return a mask of non-boilerplate lines and each line's enclosing ``article`` or ``main`` element, if any."""
    is_candidate = [True] * len(lines)
    landmarks = [None] * len(lines)
    cumulative_chars = np.cumsum(
        [0, *(len(line.text) - line.linked for line in lines)]
    ).tolist()
    content_starts = [
        element.start for element in elements if element.tag in ("h1", "main")
    ]
    content_starts = (
        content_starts
        or [element.start for element in elements if element.tag in ("h2", "article")][
            :1
        ]
    )
    for element in elements:
        start, stop, boilerplate_word = element.start, element.stop, element.furniture
        if start == stop or not is_candidate[start]:
            continue
        outer_landmark = landmarks[start]
        if boilerplate_word == "header" and (
            outer_landmark or _is_article_header(element)
        ):
            is_candidate[start:stop] = [
                line.owner.tag in HEADING_TAGS for line in lines[start:stop]
            ]
            continue
        # An element containing the headline and most of the text is a page wrapper, even if named like boilerplate.
        has_most_text = (
            2 * (cumulative_chars[stop] - cumulative_chars[start])
            > cumulative_chars[-1]
        )
        is_wrapper = (
            has_most_text
            and boilerplate_word != "header"
            and bisect_left(content_starts, start) < bisect_left(content_starts, stop)
        )
        is_reply = (
            element.tag == "article"
            and outer_landmark is not None
            and outer_landmark.tag == "article"
        )
        if (
            (boilerplate_word or is_reply)
            and not is_wrapper
            and element.tag not in ("body", "main")
        ):
            is_candidate[start:stop] = [False] * (stop - start)
        elif element.tag in ("article", "main"):
            landmarks[start:stop] = [element] * (stop - start)
    for start, stop in chain(
        _find_labelled_boilerplate(lines, is_candidate),
        _find_comment_ranges(lines, elements),
    ):
        is_candidate[start:stop] = [False] * (stop - start)
    for i in _find_menu_lines(lines, landmarks):
        is_candidate[i] = False
    return is_candidate, landmarks


def _find_containers(
    elements: Sequence[Element],
) -> dict[Element, tuple[Element, Element]]:
    """Map each element to its nearest multi-line container and that container's child on the path to the element."""
    containers = {}
    for element in elements:
        if (
            element.parent is None
            or element.tag in CONTAINER_TAGS
            and element.stop - element.start > 1
        ):
            containers[element] = element, element
        else:
            container, child = containers[element.parent]
            containers[element] = container, element if child is container else child
    return containers


def _sibling_key(element: Element) -> tuple:
    return element.parent, element.tag, element.classes


def _get_container_span(
    region: Element,
    line_containers: dict[int, tuple[Element, Element]],
    lengths: Sequence[int],
    is_dense: Sequence[bool],
) -> tuple[int, int]:
    """Return the first and last content line index across a non-landmark container and its matching dense siblings."""
    selected = {region}
    if region.tag == "section" or region.classes:
        selected |= {
            container
            for i, (container, _) in line_containers.items()
            if is_dense[i] and _sibling_key(container) == _sibling_key(region)
        }
    child_by_line = {
        i: child
        for i, (container, child) in line_containers.items()
        if container in selected
    }
    content_indices = {
        i
        for i, child in child_by_line.items()
        if child in selected or child.tag in PROSE_TAGS
    }
    # Include non-prose children only if they contain more text than the paragraphs.
    non_prose_chars: Counter[tuple] = Counter()
    for i in child_by_line.keys() - content_indices:
        non_prose_chars[_sibling_key(child_by_line[i])] += lengths[i]
    if non_prose_chars and non_prose_chars.total() > sum(
        lengths[i] for i in content_indices if child_by_line[i].tag in ("p", region.tag)
    ):
        dominant_key = max(non_prose_chars, key=non_prose_chars.get)
        starts_with_text = region.start in line_containers
        content_indices |= {
            i
            for i, child in child_by_line.items()
            if is_dense[i]
            or _sibling_key(child) == dominant_key
            and (child.classes or starts_with_text)
        }
    return min(content_indices or child_by_line), max(content_indices or child_by_line)


def main_text(html: str) -> str:
    """Return the article's text blocks in document order, one per line, or an empty string if there are none."""
    lines, elements = parse_lines(html)
    is_candidate, landmarks = _classify_lines(lines, elements)
    if not any(is_candidate):
        return ""
    lengths = [len(line.text) - line.linked for line in lines]
    ratios = np.divide(lengths, [max(line.tags, 1) for line in lines]) * is_candidate
    density = gaussian_smooth(np.log1p(ratios))
    is_dense = (density >= cluster_threshold(density)).tolist()

    containers = _find_containers(elements)
    line_containers = {
        i: containers[line.owner] for i, line in enumerate(lines) if is_candidate[i]
    }
    scores: Counter[Element] = Counter()
    for i, (container, _) in line_containers.items():
        weight = (_DENSE_BONUS if is_dense[i] else 1) * (
            _LANDMARK_BONUS if landmarks[i] else 1
        )
        scores[landmarks[i] or container] += weight * lengths[i]
    headline_index = next(
        (i for i in line_containers if lines[i].owner.tag == "h1"), None
    )
    if headline_index is not None:
        body_start = next(
            (i for i in line_containers if i > headline_index and is_dense[i]),
            headline_index,
        )
        scores[
            landmarks[headline_index]
            or landmarks[body_start]
            or line_containers[body_start][0]
        ] *= _HEADLINE_BONUS

    best_region = max(scores, key=scores.get)
    is_landmark = best_region.tag in ("article", "main")
    first, last = (
        (best_region.start, best_region.stop - 1)
        if is_landmark
        else _get_container_span(best_region, line_containers, lengths, is_dense)
    )
    previous = max((i for i in line_containers if i < first), default=first)
    if lines[previous].owner.tag == "h1" and lines[first].owner.tag != "h1":
        first = previous
    return "\n".join(lines[i].text for i in line_containers if first <= i <= last)


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return each page's ``page_id``, ``url``, main ``text`` and ``n_chars``, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed. Null, empty and textless
    pages produce an empty string, and malformed HTML is parsed on a best-effort basis. Pages are never
    truncated. Each input row produces one output row, even with a null or duplicate id. Other columns are ignored.
    """

    def extract_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in rebatch_by_bytes(batches, "html", _CHUNK_BYTES):
            texts = pa.array(map(main_text, batch["html"].to_pylist()), pa.string())
            yield batch.drop_columns("html").append_column("text", texts)

    limit_arrow_batch_size(pages.sparkSession)
    html = F.coalesce(F.col("html").cast("string"), F.lit(""))
    return (
        pages.select(
            F.col("page_id").cast("long"),
            F.col("url").cast("string"),
            html.alias("html"),
        )
        .mapInArrow(extract_batches, "page_id long, url string, text string")
        .withColumn("n_chars", F.length("text").cast("long"))
    )
