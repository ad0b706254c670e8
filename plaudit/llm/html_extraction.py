"""Extract the main content of web pages using per-host wrapper induction.

1. Reduce each page to a DOM outline. For each host, pick a pivot (reference page) with the most common layout.
2. Align every distinct page with its host's pivot using simple tree matching. Each page votes for the
   nodes whose text matches the pivot, and for the node containing most of its variable text.
3. Nodes that are constant across most pages form the template; the top-voted node is the content slot.
4. Align each page with its wrapper and extract the non-template text in the slot.

Pages are aligned independently and votes are aggregated map-side, so large hosts are spread across tasks.
HTML is shuffled only when the wrappers are too large to broadcast, and even then not for hot hosts.
"""

from __future__ import annotations

import json
import zlib
from collections import Counter
from collections.abc import Collection, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plaudit.llm.batches import limit_arrow_batch_size, iter_text_chunks
from plaudit.llm.dom import TEXT_TAG, Node, parse_page
from plaudit.llm.tree_matching import match_trees
from plaudit.operators.scaling import join_group_aggregates
from plaudit.session import materialize

_HOST_PATTERN = r"^\s*(?:[a-z][a-z0-9+.-]*:)?(?://)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def _parse_html_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.RecordBatch, Iterator[Node]]]:
    for batch in batches:
        for chunk in iter_text_chunks(batch["html"]):
            yield batch[chunk], map(parse_page, batch["html"][chunk].to_pylist())


def _align(page: Node, pivot_outline: str) -> tuple[dict[Node, int], set[Node]]:
    """Return the pivot index of each matched page node, and the text nodes identical to the pivot's."""
    pivot = Node.from_outline(json.loads(pivot_outline))
    pivot_indices = {node: idx for idx, node in enumerate(pivot.walk())}
    _, pairs = match_trees(page, pivot)
    identical_nodes = {
        node
        for node, pivot_node in pairs
        if node.label == TEXT_TAG and node.digest == pivot_node.digest
    }
    return {
        node: pivot_indices[pivot_node] for node, pivot_node in pairs
    }, identical_nodes


def _has_title(node: Node) -> bool:
    return any(descendant.tag == "h1" for descendant in node.walk())


def _find_content_node(page: Node, constant_nodes: Collection[Node]) -> Node:
    """Return the main ``article`` element, falling back to the deepest node with most of the variable text."""
    variable_mass: dict[Node, int] = {}
    has_title: dict[Node, bool] = {}
    for node in reversed(list(page.walk())):
        variable_mass[node] = (
            0
            if node in constant_nodes
            else node.mass + sum(variable_mass[child] for child in node.children)
        )
        has_title[node] = node.tag == "h1" or any(
            has_title[child] for child in node.children
        )
    articles = [node for node in variable_mass if node.tag == "article"]
    article = max(
        articles, key=lambda node: (has_title[node], variable_mass[node]), default=None
    )
    if article:
        # Multiple small untitled articles are teasers. A single article counts even if other pages duplicate it.
        article_mass = (
            sum(node.mass for node in article.walk())
            if len(articles) == 1
            else variable_mass[article]
        )
        if has_title[article] or 5 * article_mass >= variable_mass[page]:
            return article
    node = page
    while candidates := [child for child in node.children if variable_mass[child]]:
        largest = max(candidates, key=variable_mass.get)
        has_prose = node is not page and any(
            child.tag in (TEXT_TAG, "h1") for child in candidates
        )
        is_repeated = (
            largest.label != "div"
            and sum(child.label == largest.label for child in candidates) > 1
        )
        if (
            largest.tag in (TEXT_TAG, "h1")
            or has_prose
            or is_repeated
            or 2 * variable_mass[largest] <= variable_mass[node]
        ):
            break
        node = largest
    return node


def _outline_pages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, trees in _parse_html_batches(batches):
        layouts, outlines = [], []
        for tree in trees:
            layouts.append(
                zlib.crc32(
                    "/".join(sorted({node.label for node in tree.walk()})).encode()
                )
            )
            outlines.append(
                json.dumps(tree.outline(), separators=(",", ":"))
                if tree.children
                else None
            )
        yield pa.record_batch(
            {
                "host": rows["host"],
                "layout": layouts,
                "outline": pa.array(outlines, pa.string()),
            }
        )


def _count_template_votes(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Aggregate ``constant`` page counts and ``slot`` votes per host and pivot node. The root is always constant.

    Slot votes are weighted by the log of the variable text size, so stubs count little and no long page dominates.
    """
    for batch in batches:
        constant_counts, slot_votes = Counter(), Counter()
        for host, outline, pivot in zip(
            *(batch[name].to_pylist() for name in ("host", "outline", "pivot"))
        ):
            page = Node.from_outline(json.loads(outline))
            pivot_indices, identical_nodes = _align(page, pivot)
            constant_counts.update(
                (host, pivot_indices[node]) for node in (page, *identical_nodes)
            )
            if (
                content_node := _find_content_node(page, identical_nodes)
            ) in pivot_indices:
                variable_mass = sum(
                    node.mass
                    for node in content_node.walk()
                    if node not in identical_nodes
                )
                slot_votes[host, pivot_indices[content_node]] += max(
                    variable_mass.bit_length(), 1
                )
        if votes := [
            (*key, constant_counts[key], slot_votes[key])
            for key in constant_counts | slot_votes
        ]:
            yield pa.record_batch(
                [list(values) for values in zip(*votes)],
                ["host", "node", "constant", "slot"],
            )


def _extract_page_text(
    page: Node, pivot: str | None, template: list[int] | None, slot_number: int | None
) -> str:
    pivot_indices, identical_nodes = _align(page, pivot) if pivot else ({}, set())
    template_indices = set(template or ())
    constant_nodes = {
        node for node in identical_nodes if pivot_indices[node] in template_indices
    }
    slot = next(
        (node for node, idx in pivot_indices.items() if idx == slot_number), None
    )
    if slot is None or slot.tag != "article":
        fallback = _find_content_node(page, constant_nodes)
        slot = fallback if slot is None or fallback.tag == "article" else slot

    # Always keep the slot's direct text and title, even if they are duplicated across the host.
    titles = [
        node for node in (slot if _has_title(slot) else page).walk() if node.tag == "h1"
    ]
    slot_nodes = set(slot.walk())
    required_nodes = {
        *slot.children,
        *(leaf for title in titles if title in slot_nodes for leaf in title.children),
    }
    variable_nodes = (
        slot_nodes.union(*(title.children for title in titles)) - constant_nodes
    )
    content_nodes = required_nodes | {
        node for node in variable_nodes if node.mass or slot.tag == "article"
    }
    return "\n".join(
        block for node in page.walk() if node in content_nodes for block in node.blocks
    )


def _apply_wrappers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, trees in _parse_html_batches(batches):
        texts = map(
            _extract_page_text,
            trees,
            *(rows[name].to_pylist() for name in ("pivot", "template", "slot")),
        )
        yield pa.record_batch(
            {
                "page_id": rows["page_id"],
                "url": rows["url"],
                "text": pa.array(texts, pa.string()),
            }
        )


def _with_host(pages: DataFrame) -> DataFrame:
    host = F.coalesce(F.regexp_extract(F.lower("url"), _HOST_PATTERN, 1), F.lit(""))
    html = F.make_valid_utf8("html").alias("html")
    return pages.select(F.col("page_id").cast("long"), "url", html, host.alias("host"))


def induce_wrappers(pages: DataFrame, min_support: float = 0.6) -> DataFrame:
    """Return one wrapper per host, with columns ``host``, ``n_pages``, ``pivot``, ``template`` and ``slot``.

    A node belongs to the template if its text matches the pivot in at least a ``min_support`` fraction of
    the host's other pages. Duplicate pages count once, and hosts with fewer than two distinct pages have
    no template or slot.
    """
    limit_arrow_batch_size(pages.sparkSession)
    host_pages = _with_host(pages).select("host", "html")
    outlines = host_pages.mapInArrow(
        _outline_pages, "host string, layout long, outline string"
    )
    outlines = materialize(
        outlines.groupBy("host", "layout", "outline").agg(F.count("*").alias("n_pages"))
    )
    layouts = outlines.groupBy("host", "layout").agg(
        F.sum("n_pages").alias("n_pages"),
        F.count("outline").alias("n_different"),
        F.min_by("outline", F.struct(F.length("outline"), "outline")).alias("pivot"),
    )
    top_layout_pivot = F.max_by("pivot", F.struct("n_different", "layout")).alias(
        "pivot"
    )
    pivots = materialize(
        layouts.groupBy("host").agg(F.sum("n_pages").alias("n_pages"), top_layout_pivot)
    )

    with_pivot = join_group_aggregates(
        outlines.select("host", "outline"),
        pivots,
        ["host"],
        F.col("n_pages"),
        stored=True,
    )
    non_pivot_pages = with_pivot.where(F.col("outline") != F.col("pivot"))
    votes = non_pivot_pages.mapInArrow(
        _count_template_votes, "host string, node long, constant long, slot long"
    )
    vote_totals = votes.groupBy("host", "node").agg(
        F.sum("constant").alias("constant"), F.sum("slot").alias("slot")
    )
    nodes = F.collect_list(F.struct("node", "constant"))
    template = F.filter(
        nodes, lambda node: node["constant"] >= min_support * F.max("constant")
    )
    wrappers = vote_totals.groupBy("host").agg(
        F.sort_array(template["node"]).alias("template"),
        F.max_by(
            "node", F.when(F.col("slot") > 0, F.struct("slot", -F.col("node")))
        ).alias("slot"),
    )
    return pivots.join(wrappers.hint("merge"), "host", "left")


def extract_main_text(pages: DataFrame, min_support: float = 0.6) -> DataFrame:
    """Extract the main text from ``pages`` (``page_id``, ``url``, ``html``).

    Returns one row per input row, with columns ``page_id``, ``url`` and ``text``.

    Character references are decoded, whitespace within each block is collapsed, and trimmed blocks
    are joined with newlines in document order. Elements marked as menus, headers, footers, sidebars,
    notices, ads, forms or comments are removed first, since they often vary between pages like content.
    If the host has no wrapper or the wrapper does not match, extraction falls back to the page's own DOM.

    Null, empty or text-free HTML yields an empty string. Pages with a null or empty URL are grouped as
    one host. IDs may be null or duplicated; duplicate rows get identical results. Layout ties go to the
    larger hash, and slot ties to the outer node. Pages are never truncated by length or depth, extra
    columns are ignored, and empty input produces empty output.
    """
    with_wrappers = join_group_aggregates(
        _with_host(pages),
        induce_wrappers(pages, min_support),
        ["host"],
        F.col("n_pages"),
    )
    return with_wrappers.mapInArrow(
        _apply_wrappers, "page_id long, url string, text string"
    )
