"""Extract the main text of web pages by diffing each page against the nearest URL on the same host.

Neighbouring pages of a site tend to share a template, so the lines in their longest common
subsequence are boilerplate. See `main_text` for the additional markup-based rules.
"""

from collections.abc import Iterator, Sequence
from os.path import commonprefix

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from verigrid.llm import arrays
from verigrid.llm.corpus import keyed, to_utf8_bytes
from verigrid.llm.html_lines import LINK, Page, parse_page
from verigrid.llm.main_text import select_main_lines, filter_boilerplate_lines
from verigrid.operators.ranking import with_row_index
from verigrid.runtime import materialize, releasing_stages

_URL_PATTERN = (
    r"(?s)^\s*(?:[A-Za-z][\w+.-]*://|//)?(?:[^/?#@]*@)?([^/?#:]*)[^/?#]*([^#]*)"
)
# Tracking query parameters, which do not affect which page is served.
_TRACKING_PARAM_PATTERN = r"[?&](?:utm_\w+|ref|fbclid|gclid)=[^&]*"


@releasing_stages
def extract_main_text(pages: DataFrame) -> DataFrame:
    """Return `page_id`, `url`, `text`, `n_lines` and `n_shared` for each input row of `page_id`, `url` and `html`.

    `text` is the remaining lines in page order, joined by spaces; `n_shared` counts the lines removed by
    the diff. A page is diffed against the previous or next URL in its host's sorted paths, whichever has
    the longer common prefix, with ties going to the previous one. A neighbour that shares all of the
    page's candidate content is skipped as a duplicate. Pages with the same normalized URL have the same
    neighbours, and the first by id represents that URL. A page without a host or a neighbour is extracted
    using its markup alone. Null html gives an empty text, ids may be null or duplicated, and empty input
    returns no rows.
    """
    keyed_df = keyed(
        pages.select("page_id", "url", to_utf8_bytes("html")), "page_id", "html"
    )
    outlines_df = materialize(_build_page_outlines(keyed_df))
    paired_df = outlines_df.join(
        materialize(_find_neighbour_pages(outlines_df)), ["host", "path"]
    )
    aligned_df = paired_df.mapInArrow(_align_pages, "key long, shared array<int>")
    # Never broadcast: these arrays grow with the pages and compress so well that file size underestimates them.
    shared_lines_df = materialize(aligned_df.where("size(shared) > 0")).hint("merge")

    def extract_text(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "html"):
            results = map(
                _extract_page_text, _parse_pages(batch), batch["shared"].to_pylist()
            )
            columns = [batch["page_id"], batch["url"], *map(pa.array, zip(*results))]
            yield pa.record_batch(
                columns, ["page_id", "url", "text", "n_lines", "n_shared"]
            )

    joined_df = keyed_df.withColumn("page_id", F.col("page_id").cast("long")).join(
        shared_lines_df, "key", "left"
    )
    return joined_df.mapInArrow(
        extract_text,
        "page_id long, url string, text string, n_lines long, n_shared long",
    )


def longest_common_subsequence(
    lines: Sequence[int], other_lines: Sequence[int]
) -> list[int]:
    """Return the indices in `lines` of a longest common subsequence, using linear space (Hirschberg 1975)."""
    common = set(lines) & set(other_lines)
    indices = [i for i, line in enumerate(lines) if line in common]
    lines, other_lines = [lines[i] for i in indices], [
        line for line in other_lines if line in common
    ]
    remaining = iter(other_lines)
    if all(line in remaining for line in lines):
        return indices
    mid = len(lines) // 2
    split = np.argmax(
        _compute_lcs_lengths(lines[:mid], other_lines)
        + _compute_lcs_lengths(lines[mid:][::-1], other_lines[::-1])[::-1]
    )
    right_indices = [
        mid + i for i in longest_common_subsequence(lines[mid:], other_lines[split:])
    ]
    return [
        indices[i]
        for i in longest_common_subsequence(lines[:mid], other_lines[:split])
        + right_indices
    ]


def _compute_lcs_lengths(
    lines: Sequence[int], other_lines: Sequence[int]
) -> np.ndarray:
    """Return the length of a longest common subsequence of `lines` and each prefix of `other_lines`."""
    other_lines, lengths = np.array(other_lines), np.zeros(
        len(other_lines) + 1, np.int32
    )
    for line in lines:
        lengths[1:] = np.maximum.accumulate(
            np.maximum(lengths[1:], lengths[:-1] + (other_lines == line))
        )
    return lengths


def _parse_pages(batch: pa.RecordBatch) -> list[Page]:
    return [
        parse_page(html.decode(errors="replace")) for html in batch["html"].to_pylist()
    ]


def _build_page_outlines(pages_df: DataFrame) -> DataFrame:
    """Reduce each page to its host, path, line `hashes` and the indices of its candidate `content` lines."""

    def build_outlines(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in arrays.slice_batches(batches, "html"):
            pages = _parse_pages(batch)
            texts = [line.text.encode() for page in pages for line in page.lines]
            hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, texts), np.uint64).view(
                np.int64
            )
            offsets = arrays.lengths_to_offsets([len(page.lines) for page in pages])
            content_indices = [
                [
                    i
                    for i in filter_boilerplate_lines(page)
                    if not page.lines[i].flags & LINK
                ]
                for page in pages
            ]
            outline_columns = [
                arrays.to_list_array(hashes, offsets),
                pa.array(content_indices, pa.list_(pa.int32())),
            ]
            yield pa.record_batch(
                [*batch.columns[:3], *outline_columns],
                ["key", "host", "path", "hashes", "content"],
            )

    host = F.lower(F.regexp_extract("url", _URL_PATTERN, 1)).alias("host")
    path = F.regexp_replace(
        F.regexp_extract("url", _URL_PATTERN, 2), _TRACKING_PARAM_PATTERN, ""
    ).alias("path")
    with_host_df = pages_df.select("key", host, path, "html").where("host <> ''")
    return with_host_df.mapInArrow(
        build_outlines,
        "key long, host string, path string, hashes array<long>, content array<int>",
    )


def _find_neighbour_pages(outlines_df: DataFrame) -> DataFrame:
    """For each URL, return the paths and line hashes of the one or two adjacent URLs on the same host.

    URLs are numbered with a range-partitioned sort, so that no task has to hold an entire host.
    """
    urls_df = outlines_df.groupBy("host", "path").agg(F.min("key").alias("key"))
    indexed_df = with_row_index(urls_df, ["host", "path"])
    adjacent_df = indexed_df.select(
        "host", "key", F.explode(F.expr("array(place - 1, place + 1)")).alias("place")
    )
    neighbours_df = outlines_df.select(
        "key", F.struct("path", "hashes").alias("partner")
    )
    pairs_df = (
        indexed_df.drop("key")
        .join(adjacent_df, ["host", "place"])
        .join(neighbours_df, "key")
    )
    return pairs_df.groupBy("host", "path").agg(
        F.sort_array(F.collect_list("partner")).alias("partners")
    )


def _align_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in arrays.split_by_weight(
            batch["hashes"].value_lengths().to_numpy() + 1, 1 << 16
        ):
            shared = [_find_shared_lines(page) for page in batch[start:end].to_pylist()]
            yield pa.record_batch(
                {
                    "key": batch["key"][start:end],
                    "shared": pa.array(shared, pa.list_(pa.int32())),
                }
            )


def _find_shared_lines(page: dict) -> list[int]:
    """Return the indices of the lines that a page shares with its nearest non-duplicate neighbour."""
    for neighbour in sorted(
        page["partners"],
        key=lambda other: -len(commonprefix([other["path"], page["path"]])),
    ):
        shared = longest_common_subsequence(page["hashes"], neighbour["hashes"])
        if not set(shared).issuperset(page["content"]):
            return shared
    return []


def _extract_page_text(page: Page, shared: list[int] | None) -> tuple[str, int, int]:
    shared = set(shared or ())
    main_indices = select_main_lines(page, shared)
    return (
        " ".join(page.lines[i].text for i in main_indices),
        len(page.lines),
        len(shared.difference(main_indices)),
    )
