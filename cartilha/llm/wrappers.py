"""Extract the main text of web pages using per-host wrapper induction.

Each page is aligned with its host's most common layout. Nodes whose text is identical on most pages
form the template. The remaining nodes are slots, and the subtree containing most of their text is
the content region. Menus, ads and comments often vary too, so slots that the markup identifies as
such are excluded as boilerplate.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Mapping
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from cartilha.llm.dom import Node, Page, align_trees, parse_page
from cartilha.llm.tasks import (
    Columns,
    with_computed_columns,
    map_batches,
    iter_chunks,
    materialize,
    clean_text,
)
from cartilha.operators.joins import prepare_for_skew_join

# Template text must appear on more than half of a host's pages, and on at least this many.
MIN_TEMPLATE_PAGES = 3
# Narrow the content region to a child that holds at least this fraction of its variable text.
REGION_SHARE = 0.7

_CONTAINER_TAGS = frozenset(
    "article center div form main section table tbody td tr".split()
)
_PROSE_TAGS = frozenset("h1 h2 h3 p".split())
_SLOTS_SCHEMA = "array<struct<node: int, text_hash: bigint, chars: bigint>>"
_WRAPPERS_SCHEMA = "host string, layout string, region int, template map<int, bigint>"
_HOST_PATTERN = r"^\s*(?:(?:[A-Za-z][\w+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"


def extract_main_text(pages: DataFrame, wrappers: DataFrame | None = None) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with blocks joined by newlines.

    If ``wrappers`` is omitted, they are induced from ``pages``. A page is processed on its own if
    it has no URL, its host has no wrapper, or it does not match the wrapper. Null HTML or HTML with
    no main text produces an empty string. Duplicate rows are preserved; other columns are ignored.
    """
    wrappers = materialize(induce_wrappers(pages)) if wrappers is None else wrappers
    pages_with_host = pages.select(
        "page_id",
        "url",
        clean_text("html").alias("html"),
        _extract_host().alias("host"),
    )

    def extract_batch(batch: pa.RecordBatch) -> Iterator[Columns]:
        for chunk in iter_chunks(batch["html"]):
            rows = (
                batch[chunk]
                .select(["html", "layout", "region", "template"])
                .to_pylist()
            )
            yield batch["page_id"][chunk], batch["url"][chunk], [
                _extract_page_text(**row) for row in rows
            ]

    schema = "page_id bigint, url string, text string"
    return map_batches(
        pages_with_host.join(wrappers, "host", "left"), extract_batch, schema
    )


def induce_wrappers(pages: DataFrame) -> DataFrame:
    """Infer each host's ``layout``, content ``region`` and ``template`` text hashes.

    Nodes are indexed in preorder. All pages are used after deduplication, and ties for the most
    common layout go to the one that sorts last. Pages are aligned independently and only counts are
    aggregated, so this scales to hosts of any size.
    """
    pages_with_host = pages.select(_extract_host().alias("host"), "html").filter(
        F.col("host") != ""
    )
    parsed = with_computed_columns(
        pages_with_host,
        "html",
        _extract_layouts,
        f"own_layout string, slots {_SLOTS_SCHEMA}",
    )
    page_layouts = materialize(
        parsed.drop("html").filter(F.size("slots") > 0).distinct()
    )
    host_layouts = materialize(
        page_layouts.groupBy("host", "own_layout")
        .count()
        .groupBy("host")
        .agg(
            F.max(F.struct("count", "own_layout"))["own_layout"].alias("layout"),
            F.sum("count").alias("pages"),
        )
    )
    aligned = map_batches(
        page_layouts.join(host_layouts, "host"),
        _align_slots,
        f"host string, slots {_SLOTS_SCHEMA}",
    )
    node_stats = (
        aligned.select("host", F.inline("slots"))
        .groupBy("host", "node", "text_hash")
        .agg(F.count("*").alias("pages"), F.sum("chars").alias("chars"))
        .groupBy("host", "node")
        .agg(
            F.max(F.struct("pages", "chars", "text_hash")).alias("usual"),
            F.sum("chars").alias("chars"),
        )
        .groupBy("host")
        .agg(F.collect_list(F.struct("node", "usual", "chars")).alias("nodes"))
    )
    return map_batches(
        host_layouts.join(prepare_for_skew_join(node_stats), "host"),
        _build_wrappers,
        _WRAPPERS_SCHEMA,
    )


def _extract_host() -> Column:
    return F.lower(F.regexp_extract(clean_text("url"), _HOST_PATTERN, 1))


def _extract_layouts(htmls: pa.Array) -> Columns:
    """Return each page's layout, plus the text hash and non-link character count of its nodes."""
    layouts, slots = [], []
    for page in map(parse_page, htmls.to_pylist()):
        hashes, char_counts = _hash_node_texts(page), _count_non_link_chars(page)
        indexed_nodes = enumerate(page.root.walk())
        layouts.append(page.root.layout())
        slots.append(
            [
                (i, hashes[node], char_counts[node])
                for i, node in indexed_nodes
                if node in hashes
            ]
        )
    return layouts, slots


def _align_slots(batch: pa.RecordBatch) -> Iterator[Columns]:
    """Map each page's slots to node indices in the host layout, dropping unmatched slots."""
    aligned_slots = []
    for row in batch.select(["own_layout", "layout", "slots"]).to_pylist():
        index_map = _match_nodes(row["own_layout"], row["layout"])
        matched_slots = [slot for slot in row["slots"] if slot["node"] in index_map]
        aligned_slots.append(
            [slot | {"node": index_map[slot["node"]]} for slot in matched_slots]
        )
    yield batch["host"], aligned_slots


def _build_wrappers(batch: pa.RecordBatch) -> Iterator[Columns]:
    regions, templates = [], []
    for host in batch.to_pylist():
        nodes = list(Node.from_layout(host["layout"]).walk())
        template, variable_char_counts = {}, Counter()
        for slot in host["nodes"]:
            most_common = slot["usual"]
            node = nodes[slot["node"]]
            variable_char_counts[node] = slot["chars"]
            if (
                most_common["pages"] >= MIN_TEMPLATE_PAGES
                and 2 * most_common["pages"] > host["pages"]
            ):
                template[slot["node"]] = most_common["text_hash"]
                variable_char_counts[node] -= most_common["chars"]
        region = _find_content_region(nodes[0], variable_char_counts)
        # If no content varies, the pages are duplicates of one article, so emit no template.
        regions.append(nodes.index(region) if region else None)
        templates.append(list(template.items()) if region else [])
    yield batch["host"], batch["layout"], regions, templates


def _extract_page_text(
    html: str,
    layout: str | None,
    region: int | None,
    template: list[tuple[int, int]] | None,
) -> str:
    page = parse_page(html)
    page_nodes = list(page.root.walk())
    index_map = _match_nodes(page.root.layout(), layout) if layout else {}
    matched_nodes = {
        host_index: page_nodes[page_index]
        for page_index, host_index in index_map.items()
    }
    hashes = _hash_node_texts(page) if template else {}
    template_nodes = {
        matched_nodes[i]
        for i, text_hash in template or ()
        if hashes.get(matched_nodes.get(i)) == text_hash
    }

    filtered_page = Page(
        page.root, [block for block in page.blocks if block.node not in template_nodes]
    )
    char_counts = _count_non_link_chars(filtered_page)
    content_root = matched_nodes.get(region)
    if content_root is None or not any(
        char_counts[node] for node in _content_nodes(content_root)
    ):
        content_root = _find_content_region(page.root, char_counts)
    content_nodes = set(_content_nodes(content_root)) if content_root else ()
    return "\n".join(
        block.text for block in filtered_page.blocks if block.node in content_nodes
    )


def _find_content_region(root: Node, char_counts: Mapping[Node, int]) -> Node | None:
    """Return the deepest container holding most of the variable non-link text, if there is any.

    The search stops at an article, or at a node with its own heading or prose.
    """

    def count_chars(node: Node) -> int:
        return sum(char_counts[descendant] for descendant in _content_nodes(node))

    region = root if count_chars(root) else None
    while region and region.tag != "article":
        sizes = {child: count_chars(child) for child in _content_children(region)}
        article_children = [
            child for child, size in sizes.items() if size and _contains_article(child)
        ]
        largest_child = max(sizes, key=sizes.get, default=None)
        if len(article_children) == 1 and sizes[article_children[0]] >= (
            1 - REGION_SHARE
        ) * count_chars(region):
            region = article_children[0]
        elif (
            largest_child
            and largest_child.tag in _CONTAINER_TAGS
            and sizes[largest_child] >= REGION_SHARE * count_chars(region)
            and not any(
                size and child.tag in _PROSE_TAGS for child, size in sizes.items()
            )
        ):
            region = largest_child
        else:
            break
    return region


def _contains_article(node: Node) -> bool:
    return any(
        descendant.tag in ("article", "main") for descendant in _content_nodes(node)
    )


def _content_children(node: Node) -> Iterator[Node]:
    """Yield non-boilerplate children, plus any div or form child that wraps the main content."""
    for child in node.children.values():
        wraps_content = (
            child.tag in ("div", "form")
            and child.is_furniture
            and _wraps_main_content(child)
        )
        if wraps_content or not child.is_furniture:
            yield child


def _wraps_main_content(node: Node) -> bool:
    tags = {descendant.tag for descendant in node.walk()}
    return "main" in tags or (
        "h1" in tags and (node.tag == "form" or "article" in tags)
    )


def _content_nodes(region: Node) -> Iterator[Node]:
    yield region
    for child in _content_children(region):
        yield from _content_nodes(child)


def _count_non_link_chars(page: Page) -> Counter[Node]:
    char_counts = Counter()
    for block in page.blocks:
        char_counts[block.node] += block.plain_chars
    return char_counts


def _hash_node_texts(page: Page) -> dict[Node, int]:
    texts_by_node = defaultdict(list)
    for block in page.blocks:
        texts_by_node[block.node].append(block.text)
    return {
        node: xxh3_64_intdigest("\n".join(texts).encode()) >> 1
        for node, texts in texts_by_node.items()
    }


@lru_cache(maxsize=256)
def _match_nodes(layout: str, other: str) -> dict[int, int]:
    """Map node indices in ``layout`` to matching indices in ``other``, omitting unmatched nodes."""
    trees = Node.from_layout(layout), Node.from_layout(other)
    indices = {node: index for tree in trees for index, node in enumerate(tree.walk())}
    return {indices[node]: indices[match] for node, match in align_trees(*trees)}
