"""Select a page's main text after diffing has separated its unique lines from shared template lines.

Shared lines are dropped, except for paragraphs in the page's article, since two articles can legitimately share one.
Markup is used to remove boilerplate that diffing misses because it varies between pages, such as ads and comments.
"""

from collections import defaultdict
from collections.abc import Callable, Collection

from verigrid.llm.html_lines import FURNITURE, HEADLINE, LINK, MAIN, PROSE, Line, Page


def select_main_lines(page: Page, shared_indices: Collection[int]) -> list[int]:
    """Return the indices of the main text lines, given the indices of the shared lines."""
    lines = page.lines
    indices = filter_boilerplate_lines(page, shared_indices)
    if article_indices := _select_article_lines(lines, indices, shared_indices):
        return [
            idx
            for idx in article_indices
            if idx not in shared_indices or lines[idx].flags & (PROSE | LINK) == PROSE
        ]
    unique_indices = [
        idx for idx in indices if idx not in shared_indices and not lines[idx].article
    ]
    unique_indices = [
        idx for idx in unique_indices if lines[idx].flags & (LINK | HEADLINE) != LINK
    ]
    return [idx for idx in unique_indices if lines[idx].flags & MAIN] or unique_indices


def filter_boilerplate_lines(
    page: Page, shared_indices: Collection[int] = ()
) -> list[int]:
    """Return the indices of non-boilerplate lines, keeping candidate blocks that hold most of the page's unique text.

    A block with an unambiguous name, such as `comments`, is dropped regardless of size, unless no content is marked up
    outside such blocks and it contains the headline or, on a page with no other text, an article.
    """
    lines, candidates = page
    visible_indices = [
        idx for idx, line in enumerate(lines) if not line.flags & FURNITURE
    ]

    def get_unique_length(idx: int) -> int:
        return _non_link_length(lines[idx]) * (idx not in shared_indices)

    def is_primary_content(idx: int) -> bool:
        return bool(
            lines[idx].flags & HEADLINE or (lines[idx].article and not has_text)
        )

    indices = _exclude_boilerplate_blocks(
        page, visible_indices, lambda candidate: candidates[candidate].is_plain
    )
    if not any(
        lines[idx].article or lines[idx].flags & (MAIN | HEADLINE) for idx in indices
    ):
        has_text = any(map(get_unique_length, indices))
        n_primary_lines = _sum_by_candidate(page, visible_indices, is_primary_content)
        indices = _exclude_boilerplate_blocks(
            page,
            visible_indices,
            lambda candidate: candidates[candidate].is_plain
            and not n_primary_lines[candidate],
        )
    sizes = _sum_by_candidate(page, indices, get_unique_length)
    return _exclude_boilerplate_blocks(
        page, indices, lambda candidate: 2 * sizes[candidate] <= sizes[0]
    )


def _select_article_lines(
    lines: list[Line], indices: list[int], shared_indices: Collection[int]
) -> list[int]:
    """Select the lines of articles with a unique headline, else of articles totalling at least the unique text outside them."""
    indices_by_article = defaultdict(list)
    for idx in indices:
        indices_by_article[lines[idx].article].append(idx)
    non_article_length = sum(
        _non_link_length(lines[idx])
        for idx in indices_by_article.pop(0, ())
        if idx not in shared_indices
    )

    def filter_articles(predicate: Callable[[int], bool]) -> list[int]:
        return sorted(
            idx
            for article in indices_by_article.values()
            if any(map(predicate, article))
            for idx in article
        )

    if headline_article_indices := filter_articles(
        lambda idx: idx not in shared_indices and bool(lines[idx].flags & HEADLINE)
    ):
        return headline_article_indices
    # An article with only shared lines is part of the template, unless it may duplicate the paired page's article.
    article_indices = filter_articles(
        lambda idx: idx not in shared_indices or bool(lines[idx].flags & HEADLINE)
    )
    return (
        article_indices
        if sum(_non_link_length(lines[idx]) for idx in article_indices)
        >= non_article_length
        else []
    )


def _exclude_boilerplate_blocks(
    page: Page, indices: list[int], is_boilerplate: Callable[[int], bool]
) -> list[int]:
    is_excluded = [False]
    for candidate in range(1, len(page.suspects)):
        is_excluded.append(
            is_excluded[page.suspects[candidate].parent] or is_boilerplate(candidate)
        )
    return [idx for idx in indices if not is_excluded[page.lines[idx].suspect]]


def _sum_by_candidate(
    page: Page, indices: list[int], metric: Callable[[int], int]
) -> list[int]:
    """Sum `metric` over the given lines for each candidate boilerplate block, including its nested blocks."""
    totals = [0] * len(page.suspects)
    for idx in indices:
        totals[page.lines[idx].suspect] += metric(idx)
    for candidate in range(len(totals) - 1, 0, -1):
        totals[page.suspects[candidate].parent] += totals[candidate]
    return totals


def _non_link_length(line: Line) -> int:
    return 0 if line.flags & LINK else len(line.text)
