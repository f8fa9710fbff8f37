"""Extract the main text of web pages using a wrapper (page template) inferred from all pages of each host.

Inference never shuffles the pages. Each task merges pages with the same shape, then each host's distinct shapes
are aligned in two stages, in an order independent of partitioning. This spreads a skewed host across many tasks,
none of which holds more than two of its wrapper expressions at a time.
"""

from __future__ import annotations

import json
from collections.abc import Iterable, Iterator
from functools import lru_cache, reduce
from itertools import groupby
from operator import itemgetter
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    lower,
    pmod,
    regexp_extract,
)

from ledgerfold.llm.columns import unique_column_name, with_struct_fields, with_lookup
from ledgerfold.llm.html_tokens import FURNITURE, SUSPECT, parse_page, tag_of
from ledgerfold.llm.rows import limit_arrow_batch_bytes, map_rows
from ledgerfold.llm.texts import struct_array
from ledgerfold.llm.wrappers import (
    TEXT,
    WrapperNode,
    generalize,
    match_children,
    prune_wrapper,
)
from ledgerfold.sources.scratch import materialize

MAX_WRAPPER_PARTS = 2_000
SHAPES_PER_TASK = 2_000
PARTITIONS_PER_HOST = 64
MIN_TEMPLATE_PAGES = 3
MAX_LINK_DENSITY = 0.7
# Minimum fraction of its parent's text a container needs to count as the article, without and with the title.
DOMINANT_SHARE, TITLED_SHARE = 0.7, 0.2
CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)

_EXPRESSION_SCHEMA = "host string, shape long, wrapper string, story long"


class _MatchedPart(NamedTuple):
    """A non-boilerplate part of a page. ``weight`` is its average non-link text length per page of the host."""

    tag: str
    weight: float
    has_title: bool
    has_article: bool
    inner: list[_MatchedPart]
    blocks: list[int]


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Infer a JSON ``wrapper`` for each ``host`` (parsed from ``url``) that matches the ``html`` of all its pages.

    Hosts whose pages all contain the same article are omitted, since template and content are indistinguishable.
    Wrappers larger than ``MAX_WRAPPER_PARTS`` have their rarest parts pruned; pages with those parts lose no text.
    """
    shapes = map_rows(
        pages.select(_extract_host().alias("host"), "html"),
        _page_expressions,
        _EXPRESSION_SCHEMA,
    )
    salted_shapes = shapes.withColumn("share", pmod("shape", lit(PARTITIONS_PER_HOST)))
    host_wrappers = _align_expressions(
        _align_expressions(salted_shapes, "host", "share"), "host"
    )
    return host_wrappers.where("story IS NULL").select("host", "wrapper")


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Add each page's main ``text`` and its length ``n_chars``, using stored ``wrappers`` or inferring them.

    Each page is matched against its host's wrapper. Text that is constant across the host, slots with high link
    density, and elements marked as boilerplate (menus, ads, comments, etc.) are dropped. The innermost remaining
    container with most of the host's text is the article, and its blocks are joined with newlines in document order.
    Parts that match no wrapper are classified from the page alone. Text shared only by duplicates of one article is
    never treated as template text, regardless of the number of duplicates.

    Null or empty HTML yields an empty string, and long HTML is never truncated. Pages without a host are treated as
    one site. Every input row, including duplicates, produces one output row. Other columns pass through unless an
    output column has the same name.
    """
    wrappers = (
        materialize(infer_wrappers(pages))
        if wrappers is None
        else wrappers.select("host", "wrapper")
    )

    def extract(htmls: pa.Array, wrappers_json: pa.Array) -> pa.Array:
        parse_wrapper = lru_cache(256)(
            lambda wrapper_json: wrapper_json
            and WrapperNode.from_lists(json.loads(wrapper_json))
        )
        texts = [
            main_text(html.as_py() or "", parse_wrapper(wrapper_json.as_py()))
            for html, wrapper_json in zip(htmls, wrappers_json)
        ]
        return struct_array(
            text=pa.array(texts, pa.string()),
            n_chars=pa.array(map(len, texts), pa.int64()),
        )

    site_column = unique_column_name(pages, "_site")
    result = arrow_udf(extract, "text string, n_chars long")(
        col("html").cast("string"), col(site_column).wrapper
    )
    return with_struct_fields(
        with_lookup(
            limit_arrow_batch_bytes(pages), _extract_host(), wrappers, site_column
        ),
        result,
    ).drop(site_column)


def main_text(html: str, wrapper: WrapperNode | None) -> str:
    """Extract the main text of one page, using its host's wrapper if available."""
    return "\n".join(_extract_main_blocks(*parse_page(html), wrapper))


def _extract_main_blocks(
    page: WrapperNode, blocks: list[str], wrapper: WrapperNode | None
) -> list[str]:
    region = _match_wrapper(
        wrapper, page, max(MIN_TEMPLATE_PAGES, wrapper.pages / 2 if wrapper else 0)
    )
    while region and (container := _find_article_container(region)):
        region = container
    return [blocks[index] for index in sorted(region.blocks)] if region else []


def _extract_host() -> Column:
    return coalesce(
        lower(regexp_extract("url", r"^\s*(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:\s]*)", 1)),
        lit(""),
    )


def _page_expressions(pages: Iterator[dict]) -> Iterator[dict]:
    """Pre-aggregate pages into wrapper expressions by host and shape.

    Each article is identified by a hash of its longest block, extracted without a wrapper.
    """
    buffer: dict[tuple[str, int], WrapperNode] = {}
    for row in pages:
        page, blocks = parse_page(row["html"] or "")
        key = row["host"], xxhash.xxh3_64_intdigest(page.shape().encode()) >> 1
        page.credit(
            xxhash.xxh32_intdigest(
                max(
                    _extract_main_blocks(page, blocks, None), key=len, default=""
                ).encode()
            )
        )
        buffer[key] = generalize(buffer[key], page) if key in buffer else page
        if len(buffer) >= SHAPES_PER_TASK:
            yield from (_as_row(*key, buffer.pop(key)) for key in list(buffer))
    yield from (_as_row(*key, wrapper) for key, wrapper in buffer.items())


def _align_expressions(expressions: DataFrame, *keys: str) -> DataFrame:
    """Align the expressions in each ``keys`` group: merge identical shapes first, then combine them in shape order."""

    def merge_wrappers(rows: Iterable[dict]) -> WrapperNode:
        return reduce(
            generalize,
            (WrapperNode.from_lists(json.loads(row["wrapper"])) for row in rows),
        )

    def align(rows: Iterator[dict]) -> Iterator[dict]:
        for _, group in groupby(rows, itemgetter(*keys)):
            wrapper = None
            for shape_key, shape_rows in groupby(group, itemgetter("host", "shape")):
                wrapper = prune_wrapper(
                    (
                        generalize(wrapper, merge_wrappers(shape_rows))
                        if wrapper
                        else merge_wrappers(shape_rows)
                    ),
                    MAX_WRAPPER_PARTS,
                )
            yield _as_row(*shape_key, wrapper)

    return map_rows(
        expressions.repartition(*keys).sortWithinPartitions(*keys, "shape"),
        align,
        _EXPRESSION_SCHEMA,
    )


def _as_row(host: str, shape: int, wrapper: WrapperNode) -> dict:
    wrapper_json = json.dumps(wrapper.as_lists(), separators=(",", ":"))
    return {
        "host": host,
        "shape": shape,
        "wrapper": wrapper_json,
        "story": wrapper.story,
    }


def _match_wrapper(
    wrapper: WrapperNode | None,
    part: WrapperNode,
    min_template_pages: float,
    in_title: bool = False,
) -> _MatchedPart | None:
    """Strip boilerplate from ``part`` using its matching ``wrapper`` node. Return None if nothing remains."""
    if part.key == TEXT:
        slot = wrapper or part
        is_constant = slot.constant is not None and slot.constant == part.constant
        is_template = (
            is_constant and slot.story is None and slot.pages >= min_template_pages
        )
        if is_template or (
            slot.link_chars > MAX_LINK_DENSITY * slot.chars and not in_title
        ):
            return None
        return _MatchedPart(
            TEXT,
            (slot.chars - slot.link_chars) / slot.pages,
            in_title,
            False,
            [],
            part.blocks,
        )
    if part.key[0] == FURNITURE:
        return None
    tag = tag_of(part.key)
    matches = (
        _match_wrapper(*pair, min_template_pages, in_title or tag == "h1")
        for pair in match_children(wrapper, part)
    )
    children = [child for child in matches if child]
    has_title = any(child.has_title for child in children)
    has_article = tag in ("article", "main") or any(
        child.has_article for child in children
    )
    blocks = [index for child in children for index in child.blocks]
    # A suspect element (a form, or a name like "sidebar-layout") may wrap the whole page.
    # Keep it if it contains both a title and body text.
    if not children or (
        part.key[0] == SUSPECT and not (has_title and (has_article or len(blocks) > 3))
    ):
        return None
    return _MatchedPart(
        tag,
        sum(child.weight for child in children),
        has_title,
        has_article,
        children,
        blocks,
    )


def _find_article_container(region: _MatchedPart) -> _MatchedPart | None:
    """Return the child container that holds the whole article, or None if ``region`` itself is the article."""
    if region.tag == "article":
        return None
    containers = [
        child
        for child in region.inner
        if child.tag in CONTAINER_TAGS or child.has_article
    ]
    article_containers = [child for child in containers if child.has_article]
    if article_containers:
        best = max(
            article_containers, key=lambda child: (child.has_title, child.weight)
        )
        if best.has_title or best.weight >= TITLED_SHARE * region.weight:
            return best
    non_container_weight = sum(child.weight for child in region.inner) - sum(
        child.weight for child in containers
    )
    if non_container_weight > (1 - DOMINANT_SHARE) * region.weight:
        return None
    if region.has_title:
        titled = [
            child for child in containers if child.has_title and len(child.blocks) > 1
        ]
        titled = [
            child for child in titled if child.weight >= TITLED_SHARE * region.weight
        ]
        return titled[0] if len(titled) == 1 and titled[0].tag != "section" else None
    return next(
        (
            child
            for child in containers
            if child.weight >= DOMINANT_SHARE * region.weight
        ),
        None,
    )
