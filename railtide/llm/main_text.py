"""Extract the main text of web pages by diffing each page against the page with the nearest URL.

Pages on the same host with similar paths share a template. Each page is paired with its nearest neighbour in path
order, their lines are aligned by longest common subsequence, and the shared lines are removed. This detects templates
regardless of markup or language. Markup heuristics handle the two cases that diffing cannot: boilerplate that varies
between pages, such as adverts and comments, and article paragraphs that also appear in the neighbour.

A first pass over the URLs alone range-partitions them into equal-sized ranges, so a large host can span several
partitions. Each page is then parsed once and shuffled once, without its markup. The few pages near a range boundary
are also replicated to the adjacent range.
"""

from __future__ import annotations

import marshal
import zlib
from bisect import bisect_left, bisect_right
from collections import Counter, deque
from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby, repeat
from os.path import commonprefix
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    lit,
    lower,
    lpad,
    regexp_extract,
)
from pyspark.sql.pandas.types import from_arrow_schema

from railtide.llm.alignment import longest_common_subsequence
from railtide.llm.arrays import rows_to_batches, batches_to_rows
from railtide.llm.markup import Line, parse_page
from railtide.operators.ordering import with_table_offset
from railtide.schemas import require_columns
from railtide.scratch import materialize
from railtide.session import get_parallelism

NEIGHBOUR_RADIUS = 4

_URL_PATTERN = r"^\s*(?:(?:[A-Za-z][A-Za-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#]*?)(?::[0-9]*)?((?:[/?][^#]*)?)(?:#|\z)"
_PARSED_SCHEMA = pa.schema(
    {
        "range": pa.int32(),
        "is_visitor": pa.bool_(),
        "key": pa.binary(),
        "page_id": pa.int64(),
        "url": pa.binary(),
        "content": pa.binary(),
    }
)
_EXTRACTED_SCHEMA = pa.schema(
    {
        "page_id": pa.int64(),
        "url": pa.binary(),
        "text": pa.string(),
        "partner_id": pa.int64(),
        "n_shared": pa.int64(),
    }
)


class _RangeBounds(NamedTuple):
    """The first key of each range (``starts``) and its inclusive bounds with overlap (``lows`` and ``highs``)."""

    starts: list[bytes]
    lows: list[bytes]
    highs: list[bytes]


class _ParsedPage(NamedTuple):
    """A parsed page. ``owed`` is the number of output rows the current task must emit for it."""

    key: bytes
    page_id: int | None
    url: bytes | None
    title: str
    lines: list[Line]
    hashes: list[int]
    owed: int


def extract_main_text(
    pages: DataFrame, reach: int = NEIGHBOUR_RADIUS, ranges: int | None = None
) -> DataFrame:
    """Extract the article text from a DataFrame of ``page_id``, ``url`` and ``html``.

    Returns one row per input row with ``page_id``, ``url``, ``text``, ``partner_id`` and ``n_shared``. ``text`` is the
    article, one line per block in page order. ``partner_id`` is the page it was diffed against, and ``n_shared`` counts
    the lines removed because both pages contain them. The partner is the same-host page with the longest common path
    prefix among the ``reach`` pages on either side. Ties are broken by closest path length, then by distance in sort
    order, then in favour of the earlier page. Other versions of the same article are skipped.

    A page without a partner, such as one with a null URL, falls back to markup heuristics alone. Pages are never
    truncated, and null, empty or textless pages produce an empty text. Null ids are processed normally, and duplicate
    rows get identical results. Other columns are ignored, and empty input produces empty output. ``ranges`` sets the
    number of partitions and does not affect the result.
    """
    require_columns(pages, ("page_id", "url", "html"), "the table of pages")
    if reach < 1:
        raise ValueError("the reach must be at least 1 page")
    typed = pages.select(
        col("page_id").cast("long"),
        col("url").cast("string"),
        col("html").cast("string"),
    )
    keyed = typed.select(
        _sort_key().alias("key"),
        "page_id",
        col("url").cast("binary"),
        col("html").cast("binary"),
    )
    n_partitions = ranges or get_parallelism(pages.sparkSession)
    parsed = keyed.mapInArrow(
        partial(_parse_pages, ranges=_compute_range_bounds(keyed, n_partitions, reach)),
        from_arrow_schema(_PARSED_SCHEMA),
    )
    sorted_pages = parsed.repartitionById(n_partitions, "range").sortWithinPartitions(
        "key", "url", "content"
    )
    extracted = sorted_pages.mapInArrow(
        partial(_remove_boilerplate, reach=reach), from_arrow_schema(_EXTRACTED_SCHEMA)
    )
    return extracted.withColumn("url", col("url").cast("string"))


def _sort_key() -> Column:
    """Build a NUL-separated sort key from host, path with query, and page id. Scheme, port and fragment are ignored."""
    host, path = (
        coalesce(regexp_extract("url", _URL_PATTERN, group), lit(""))
        for group in (1, 2)
    )
    padded_id = coalesce(lpad(F.hex("page_id"), 16, "0"), lit(""))
    return concat_ws("\0", lower(host), path, padded_id).cast("binary")


def _compute_range_bounds(
    keyed: DataFrame, n_partitions: int, reach: int
) -> _RangeBounds:
    """Split the distinct keys into at most ``n_partitions`` ranges, collecting three keys per range to the driver."""
    keys = materialize(keyed.select("key").distinct(), "page-keys")
    n_keys = keys.count()
    range_size = n_keys // n_partitions + 1
    starts = range(0, n_keys, range_size)
    lows = [max(start - reach, 0) for start in starts]
    highs = [min(start + range_size + reach, n_keys) - 1 for start in starts]
    indexed_keys = with_table_offset(keys, ["key"], lit(1))
    position = col("preceding")
    is_boundary = (position % range_size).isin(
        0, -reach % range_size, (reach - 1) % range_size
    ) | (position == n_keys - 1)
    key_by_position = dict(
        indexed_keys.where(is_boundary).select(position, "key").collect()
    )
    return _RangeBounds(
        *(
            [bytes(key_by_position[pos]) for pos in positions]
            for positions in (starts, lows, highs)
        )
    )


def _parse_pages(
    batches: Iterator[pa.RecordBatch], ranges: _RangeBounds
) -> Iterator[pa.RecordBatch]:
    """Parse each page and emit its compressed title and lines once per range whose bounds include it."""

    def iter_parsed_rows() -> Iterator[tuple]:
        for key, page_id, url, html in batches_to_rows(batches):
            title, lines = parse_page((html or b"").decode(errors="replace"))
            # Marshal format version 2 is deterministic: equal values serialize to equal bytes.
            content = zlib.compress(marshal.dumps((title, list(map(tuple, lines))), 2))
            primary_range_id = bisect_right(ranges.starts, key) - 1
            for range_id in range(
                bisect_left(ranges.highs, key), bisect_right(ranges.lows, key)
            ):
                yield range_id, range_id != primary_range_id, key, page_id, url, content

    return rows_to_batches(iter_parsed_rows(), _PARSED_SCHEMA, "content")


def _iter_distinct_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[_ParsedPage]:
    for (_, is_replica, key, page_id, url, content), rows in groupby(
        batches_to_rows(batches)
    ):
        title, line_tuples = marshal.loads(zlib.decompress(content))
        lines = list(map(Line._make, line_tuples))
        hashes = [xxhash.xxh3_64_intdigest(line.text.encode()) for line in lines]
        yield _ParsedPage(
            key,
            page_id,
            url,
            title,
            lines,
            hashes,
            0 if is_replica else sum(1 for _ in rows),
        )


def _remove_boilerplate(
    batches: Iterator[pa.RecordBatch], reach: int
) -> Iterator[pa.RecordBatch]:
    """Extract text from a sorted range with a sliding window, buffering only ``reach`` pages on either side."""

    def iter_extracted_rows() -> Iterator[tuple]:
        window = deque(repeat(None, 2 * reach), maxlen=2 * reach + 1)
        for next_page in chain(_iter_distinct_pages(batches), repeat(None, reach)):
            window.append(next_page)
            if (page := window[reach]) and page.owed:
                neighbours = (
                    window[reach + direction * distance]
                    for distance in range(1, reach + 1)
                    for direction in (-1, 1)
                )
                partner_id, shared_indices = _find_partner_page(
                    page, list(filter(None, neighbours))
                )
                article_indices = _select_article_lines(page.lines, shared_indices)
                text = "\n".join(page.lines[i].text for i in article_indices)
                yield from repeat(
                    (
                        page.page_id,
                        page.url,
                        text,
                        partner_id,
                        len(shared_indices.difference(article_indices)),
                    ),
                    page.owed,
                )

    return rows_to_batches(iter_extracted_rows(), _EXTRACTED_SCHEMA, "text")


def _find_partner_page(
    page: _ParsedPage, neighbours: Sequence[_ParsedPage]
) -> tuple[int | None, set[int]]:
    """Return the id of the page's partner and the indices of the page's lines that the partner shares."""

    def path_distance(other: _ParsedPage) -> tuple[int, int]:
        paths = [key.rpartition(b"\0")[0] for key in (page.key, other.key)]
        return -len(commonprefix(paths)), abs(len(paths[0]) - len(paths[1]))

    host = page.key.partition(b"\0")[0]
    text_lengths = [
        len(line.text) * (line.role in ("headline", "text")) for line in page.lines
    ]
    for other in sorted(
        (other for other in neighbours if host and other.key.startswith(host + b"\0")),
        key=path_distance,
    ):
        shared_indices = longest_common_subsequence(page.hashes, other.hashes)
        # Skip near-duplicates: pages that contain all of this page's text, or have its title and at least half its text.
        if sum(text_lengths[i] for i in shared_indices) < sum(text_lengths) / (
            2 if page.title == other.title != "" else 1
        ):
            return other.page_id, set(shared_indices)
    return None, set()


def _select_article_lines(lines: Sequence[Line], shared_indices: set[int]) -> list[int]:
    """Return the indices of the article's lines, given the indices of the lines shared with the partner page.

    The body is the container (``box``) with the most prose after excluding shared lines and links. The article is the
    enclosing article element if the page declares one, and otherwise spans from the headline to the body's last line.
    Within that span, shared lines and links are kept only if they are part of the body's running text. Any other
    container that includes such a line is dropped as boilerplate, except for its headlines.
    """
    content_indices = [i for i, line in enumerate(lines) if line.role != "furniture"]
    unique_indices = [
        i
        for i in content_indices
        if i not in shared_indices and lines[i].role != "links"
    ]
    weights = Counter()
    for line in (lines[i] for i in unique_indices or content_indices):
        weights[line.article, line.box] += line.weight * (line.role == "text")
    article, body_container = max(weights, key=weights.get, default=(0, None))
    body_indices = [
        i
        for i in unique_indices
        if (lines[i].article, lines[i].box) == (article, body_container)
    ]
    span_indices = (
        [i for i in content_indices if lines[i].article == article]
        if article
        else body_indices
    )
    if not span_indices:
        return []
    headline_indices = [
        i
        for i in unique_indices
        if lines[i].role == "headline" and i <= span_indices[-1]
    ]
    start = min([span_indices[0], *headline_indices[-1:]])

    boilerplate_candidates = set(content_indices).difference(unique_indices)
    body_styles = {"", *(lines[i].style for i in body_indices)}
    template_containers = {lines[i].box for i in boilerplate_candidates} - {
        body_container
    }

    def is_article_line(i: int) -> bool:
        line = lines[i]
        if line.role == "headline":
            return True
        return (
            line.box == body_container and line.style in body_styles
            if i in boilerplate_candidates
            else line.box not in template_containers
        )

    return [
        i
        for i in content_indices
        if start <= i <= span_indices[-1] and is_article_line(i)
    ]
