"""Main content extraction from web pages using tag path ratios, based on Wu et al. (CIKM 2013).

An article's text blocks share a few tag paths, and those paths contain long, punctuated text. Text
length and punctuation counts are aggregated per path and combined into one score. Scores are then
smoothed over the path tree, which boosts headings, lists and tables between paragraphs. Blocks
whose paths score above a threshold make up the article.

Each page is processed independently, so extraction is a single scan with no shuffle.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from shoptrail.llm.blocks import iter_text_blocks
from shoptrail.llm.documents import valid_utf8_text
from shoptrail.llm.markup import (
    BOILERPLATE_TAGS,
    BOILERPLATE_PATTERN,
    HEADING_TAGS,
    PageParser,
    TagPath,
)

THRESHOLD = 0.4
MAX_LINK_DENSITY = 0.6
CONTAINER_DECAY = 0.2
OUTSIDE_WEIGHT = 0.25
LEAD_CHARS = 150
MIN_PROSE_BLOCKS = 3

_PUNCTUATION = re.compile(r"[.,;:!?…、。，；：！？،؟।]")
_CONTAINER_TAGS = ("article", "body", "main", "td")
_HEADINGS = (*HEADING_TAGS, "th", "thead")
_ARTICLE_WORDS = frozenset(("article", "entry", "post", "story"))


def _get_subtree_paths(roots: Iterable[TagPath], paths: list[TagPath]) -> set[TagPath]:
    """Return ``roots`` and all their descendant paths."""
    subtree_paths = set(roots)
    for path in paths:
        if path.parent in subtree_paths:
            subtree_paths.add(path)
    return subtree_paths


def _sum_subtrees(paths: list[TagPath], value_fn: Callable[[TagPath], int]) -> Counter:
    """Sum ``value_fn`` over the subtree rooted at each path."""
    totals = Counter()
    for path in reversed(paths):
        totals[path] += value_fn(path)
        totals[path.parent] += totals[path]
    return totals


def _get_boilerplate_labels(path: TagPath) -> set[str]:
    return {
        *filter(BOILERPLATE_PATTERN.fullmatch, path.names),
        *BOILERPLATE_TAGS & {path.tag},
    }


def _find_content_wrappers(
    flagged: list[TagPath], paths: list[TagPath], headline_counts: Counter
) -> set[TagPath]:
    """Return the paths flagged as boilerplate that actually wrap the main content.

    A wrapper contains the headline and most of the page's text. If almost all text is flagged, it
    only needs ``LEAD_CHARS`` of non-link text plus every headline or, on a page with no headlines,
    the only article.
    """
    chars = _sum_subtrees(paths, lambda path: path.chars)
    non_link_chars = _sum_subtrees(paths, lambda path: path.chars - path.link_chars)
    article_counts = _sum_subtrees(
        paths, lambda path: path.elements * (path.tag == "article")
    )
    unflagged_chars = sum(
        path.chars - path.link_chars
        for path in set(paths) - _get_subtree_paths(flagged, paths)
    )

    def is_wrapper(path: TagPath) -> bool:
        if headline_counts[path] and (
            path.tag in ("article", "main") or chars[path] * 2 > chars[None]
        ):
            return True
        if (
            path.tag in BOILERPLATE_TAGS
            or not unflagged_chars < LEAD_CHARS <= non_link_chars[path]
        ):
            return False
        if headline_counts[None]:
            return headline_counts[path] == headline_counts[None]
        return article_counts[path] == article_counts[None] == 1

    return set(filter(is_wrapper, flagged))


def _remove_boilerplate(
    paths: list[TagPath], article_paths: set[TagPath], main_paths: set[TagPath]
) -> list[TagPath]:
    """Drop the subtrees flagged as boilerplate, such as menus, ads and comments.

    An article's own header is kept. A nested article is treated as a comment.
    """
    headline_counts = _sum_subtrees(paths, lambda path: path.tag in ("h1", "main"))
    nested_articles = {
        path
        for path in article_paths
        if path.tag == "article" and path.parent in article_paths
    }
    flagged = [
        path
        for path in paths
        if path in nested_articles or _get_boilerplate_labels(path)
    ]
    wrappers = _find_content_wrappers(flagged, paths, headline_counts)

    def is_boilerplate(path: TagPath) -> bool:
        if _get_boilerplate_labels(path) != {"header"}:
            return path not in wrappers
        is_content_header = headline_counts[path] and (
            path in main_paths or _ARTICLE_WORDS & set(path.names)
        )
        return not (is_content_header or path in article_paths or path.tag in _HEADINGS)

    boilerplate = _get_subtree_paths(filter(is_boilerplate, flagged), paths)
    return [path for path in paths if path not in boilerplate]


def _count_parent_elements(path: TagPath) -> int:
    return path.parent.elements if path.parent else 1


def _score_path(path: TagPath, punctuation_count: int) -> float:
    """Score a path as non-link length times punctuation per block, divided by parent element count.

    An article's paragraphs share a parent, whereas each comment or teaser has its own.
    """
    return (
        (path.chars - path.link_chars)
        * (punctuation_count + 1)
        / (path.blocks * _count_parent_elements(path))
    )


def _find_landmarks(
    text_paths: list[TagPath],
    paths: list[TagPath],
    article_paths: set[TagPath],
    main_paths: set[TagPath],
) -> list[set]:
    """Return the content regions indicated by the markup: articles, main and the headline's section.

    Among multiple headlines, one with its own body text is preferred over the site name. A
    landmark that contains prose is listed twice, so it carries more weight.
    """
    is_text = set(text_paths).__contains__
    text_counts = _sum_subtrees(paths, is_text)
    chars = _sum_subtrees(paths, lambda path: path.chars * is_text(path))
    sections = {None: None}
    for path in paths:
        sections[path] = (
            sections[path.parent]
            if text_counts[path] < 2 or path.parent in article_paths
            else path
        )

    def rank_headline(path: TagPath) -> tuple[bool, ...]:
        return (
            path in article_paths,
            path in main_paths,
            LEAD_CHARS <= chars[sections[path]] < chars[None],
        )

    headline_section = sections[
        max(
            (path for path in text_paths if path.tag == "h1"),
            key=rank_headline,
            default=None,
        )
    ]
    regions = (
        article_paths,
        main_paths,
        _get_subtree_paths([headline_section] if headline_section else [], paths),
    )
    prose_paths = [
        path
        for path in text_paths
        if path.blocks >= MIN_PROSE_BLOCKS * _count_parent_elements(path)
        and path.chars >= LEAD_CHARS
    ]
    return [
        region
        for evidence in (text_paths, prose_paths)
        for region in regions
        if region.intersection(evidence)
    ]


def _exclude_replies(
    blocks: list[tuple[TagPath, str]], content_paths: set[TagPath]
) -> set[TagPath]:
    """Return block paths, except those under repeated elements that first occur after the lead text."""
    preceding_chars, chars = {}, 0
    for path, text in blocks:
        preceding_chars.setdefault(path, chars)
        chars += len(text) if path in content_paths else 0
    return {
        path
        for path in preceding_chars
        if _count_parent_elements(path) == 1 or preceding_chars[path] < LEAD_CHARS
    }


def _is_container(path: TagPath) -> bool:
    """Return whether a path ends in a layout container rather than a paragraph or text section."""
    if path.tag == "div":
        return bool(path.children or path.breaks)
    return bool(path.names) if path.tag == "section" else path.tag in _CONTAINER_TAGS


def _smooth_scores(
    scores: dict[TagPath, float], paths: list[TagPath], article_paths: set[TagPath]
) -> dict[TagPath, float]:
    """Average each path's score with the total score of its context.

    A score propagates throughout its container and decays at container boundaries. An article
    counts as one container regardless of its structure. The page itself is not a container, so
    top-level containers are scored independently. A headline may sit just outside the container of
    its text. When the main text uses semantic markup, bare text in a div is treated as inserted
    content and gets no boost from its context.
    """
    subtree_scores = Counter(scores)
    context_scores = Counter()
    max_child_scores = Counter()
    for path in reversed(paths):
        is_boundary = _is_container(path) and path.parent not in article_paths
        subtree_scores[path.parent] += subtree_scores[path] * (
            CONTAINER_DECAY if is_boundary else 1
        )
    for path in paths:
        is_top_level = _is_container(path) and path.parent in (None, paths[0])
        context_scores[path] = max(
            subtree_scores[path], 0 if is_top_level else context_scores[path.parent]
        )
        max_child_scores[path.parent] = max(
            max_child_scores[path.parent], context_scores[path]
        )
    main_tag = max(scores, key=scores.get, default=paths[0]).tag

    def get_context_score(path: TagPath) -> float:
        if path.tag == "div" and main_tag != "div":
            return subtree_scores[path]
        return (
            max_child_scores[path.parent] if path.tag == "h1" else context_scores[path]
        )

    return {
        path: (score + get_context_score(path)) / 2 for path, score in scores.items()
    }


def extract_main_text(
    html: str, threshold: float = THRESHOLD, separator: str = " "
) -> str:
    """Join the text blocks whose paths score at least ``threshold`` times the page's top score."""
    page = PageParser()
    page.feed(html)
    page.close()
    punctuation_counts = Counter()
    for path, text in page.blocks:
        punctuation_counts[path] += len(_PUNCTUATION.findall(text))
    article_paths = _get_subtree_paths(
        (path for path in page.paths if path.tag == "article"), page.paths
    )
    main_paths = _get_subtree_paths(
        (path for path in page.paths if path.tag == "main"), page.paths
    )
    paths = _remove_boilerplate(page.paths, article_paths, main_paths)
    title_paths = {path for path in article_paths if path.tag == "h1" and path.chars}
    text_paths = [
        p
        for p in paths
        if p in title_paths or p.link_chars < MAX_LINK_DENSITY * p.chars
    ]
    landmarks = _find_landmarks(text_paths, paths, article_paths, main_paths)
    landmarks.append(
        _exclude_replies(page.blocks, set(text_paths).intersection(*landmarks))
    )
    scores = {
        path: _score_path(path, punctuation_counts[path])
        * OUTSIDE_WEIGHT ** sum(path not in x for x in landmarks)
        for path in text_paths
    }
    smoothed = _smooth_scores(scores, paths, article_paths)
    min_score = threshold * max(smoothed.values(), default=0)
    return separator.join(
        text for path, text in page.blocks if smoothed.get(path, -1) >= min_score
    )


def extract_articles(
    pages: DataFrame, threshold: float = THRESHOLD, separator: str = " "
) -> DataFrame:
    """Extract articles from ``html``, returning ``page_id``, ``url``, ``text`` and ``n_chars``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined
    by ``separator`` in document order. Pages are parsed in full regardless of length or nesting
    depth, and malformed markup is parsed on a best-effort basis. Null, empty and boilerplate-only
    pages produce empty text. The threshold is inclusive. Null IDs, null URLs and duplicate rows are
    preserved. Other columns are ignored, and empty input produces empty output.
    """

    def extract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for block in iter_text_blocks(batches):
            texts = [
                extract_main_text(html, threshold, separator)
                for html in block["text"].to_pylist()
            ]
            yield block.set_column(2, "text", pa.array(texts, block["text"].type))

    html_df = pages.select("page_id", "url", valid_utf8_text("html"))
    articles_df = html_df.mapInArrow(extract_partition, html_df.schema.toNullable())
    return articles_df.withColumn("n_chars", length("text").cast("long"))
