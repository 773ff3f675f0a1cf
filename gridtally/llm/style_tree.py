"""Main-text extraction from web pages using site style trees (Yi, Liu and Li, 2003).

The DOM trees of a host's pages are merged into one tree. A node's importance reflects how much it varies across
pages. Presentation importance is the entropy of its styles (sequences of children), and content importance is one
minus the entropy of its texts' distribution across pages. Each page is then matched against its host's tree, and
low-importance branches are pruned.

The tree is built with grouped aggregations on nodes, so no task has to hold all of a host's pages in memory.
"""

import math
from collections import Counter
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gridtally.llm.corpus import extract_host, sanitize_text
from gridtally.llm.dom import CONTAINER_TAGS, Element, MarkupHint, Page, digest
from gridtally.llm.workers import flat_map_batches
from gridtally.operators.joins import lookup
from gridtally.session import materialize

_FEATURE_SCHEMA = "host string, node long, feature long, is_style boolean, uses long, chars long, crowding double"
_PAGE_NODE_SCHEMA = "page_key binary, host string, node long"
_ATTENUATION = 0.9
_PRIOR_PAGES = 0.5
_ARTICLE_FACTOR, _HEADLINE_CHARS = 4, 200


@dataclass(frozen=True)
class PruningConfig:
    """Thresholds for pruning low-importance branches.

    A branch is pruned if its importance is below ``min_importance`` times that of the highest-scoring sibling (or of
    the parent's own text, if no sibling outscores it). A ``div`` with a different label from that sibling must reach
    ``min_inset_importance``, because rotating adverts repeat only occasionally. A branch is also pruned if a sibling
    holds ``main_share`` of the informative text at that level, unless it is that sibling's title, lead or continuation.

    Entropy cannot distinguish reader comments from the article, and gives no signal for single-page hosts. With
    ``markup_hints``, branches marked up as menus, adverts, comments and similar therefore get zero importance, and
    branches marked up as the article are boosted.
    """

    min_importance: float = 0.45
    min_inset_importance: float = 0.8
    main_share: float = 0.4
    markup_hints: bool = True


class StyleNode(NamedTuple):
    """Statistics for one layout position across a host's pages. ``chars`` is the mean length of the node's own text."""

    pages: int
    styles: int
    presentation: float
    content: float
    chars: float


class _Weight(NamedTuple):
    """Mean text length, informative text length and composite importance for part of a page."""

    chars: float
    informative: float
    importance: float


def build_site_style_trees(pages: DataFrame) -> DataFrame:
    """Return one row per ``host`` and ``node`` shared by multiple pages, with the fields of :class:`StyleNode`."""
    hosted_pages = pages.select(
        extract_host("url").alias("host"), sanitize_text("html").alias("html")
    ).filter(F.isnotnull("host"))
    features = (
        flat_map_batches(hosted_pages, _extract_features, _FEATURE_SCHEMA)
        .groupBy("host", "node", "feature", "is_style")
        .agg(*[F.sum(name).alias(name) for name in ("uses", "chars", "crowding")])
    )
    frequency = F.col("uses")
    is_style = F.col("is_style")
    feature_entropy = F.log(frequency) - F.col("crowding") / frequency
    nodes = features.groupBy("host", "node").agg(
        F.sum(F.when(is_style, frequency)).alias("pages"),
        F.count_if(is_style).alias("styles"),
        F.sum(F.when(is_style, frequency * F.log(frequency))).alias("style_crowding"),
        F.sum("chars").alias("all_chars"),
        F.sum(F.col("chars") * feature_entropy).alias("spread"),
    )
    page_count = F.col("pages")
    max_entropy = F.log("pages")
    return nodes.filter(page_count > 1).select(
        "host",
        "node",
        "pages",
        "styles",
        (1 - F.col("style_crowding") / (page_count * max_entropy)).alias(
            "presentation"
        ),
        (1 - F.col("spread") / (F.greatest("all_chars", F.lit(1)) * max_entropy)).alias(
            "content"
        ),
        (F.col("all_chars") / page_count).alias("chars"),
    )


def extract_main_text(
    pages: DataFrame, pruning: PruningConfig = PruningConfig()
) -> DataFrame:
    """Return each page's ``page_id``, ``url`` and main ``text``, with one line per block that remains after pruning.

    Character references are decoded, and whitespace within a block is collapsed to one space. Every node found on two
    or more of a host's pages is used, regardless of host size. Each page is joined only to its own nodes, so no row
    holds a host's entire tree.

    Null or empty ``html`` yields empty text, and pages are never truncated by length or depth. A page without a host
    is scored in isolation. Each input row yields one output row, including duplicates and rows without an id. If all
    of a host's pages are identical, the highest-scoring branch is kept, along with any equal branches. Empty input
    yields an empty result.
    """
    nodes = materialize(build_site_style_trees(pages))
    sanitized_pages = pages.select(
        "page_id",
        "url",
        extract_host("url").alias("host"),
        sanitize_text("html").alias("html"),
    )
    # Ids may be null or duplicated, so derive the join key from the host and HTML, which determine a page's nodes.
    hash_input = F.concat(sanitize_text("host"), F.lit(" "), "html")
    keyed_pages = sanitized_pages.withColumn(
        "page_key", F.unhex(F.sha2(hash_input, 256))
    )
    hosted_pages = keyed_pages.filter(F.isnotnull("host")).select(
        "page_key", "host", "html"
    )
    page_nodes = materialize(
        flat_map_batches(hosted_pages, _extract_page_nodes, _PAGE_NODE_SCHEMA)
    )
    shared_nodes = lookup(page_nodes, nodes, ["host", "node"], "inner")
    trees = materialize(
        shared_nodes.groupBy("page_key").agg(
            F.collect_set(F.struct("node", *StyleNode._fields)).alias("tree")
        )
    )
    # Pass the URL as binary, since it may not be valid UTF-8.
    pages_with_trees = lookup(keyed_pages, trees, ["page_key"]).select(
        "page_id", F.col("url").cast("binary"), "html", "tree"
    )
    # A UDF would start a second pool of Python workers in addition to the one used by the steps above.
    output_schema = (
        f"page_id {dict(sanitized_pages.dtypes)['page_id']}, url binary, text string"
    )
    return flat_map_batches(
        pages_with_trees, partial(_extract_text_batch, pruning), output_schema
    ).withColumn("url", F.col("url").cast("string"))


def extract_page_text(
    page: Page, site_tree: Mapping[int, StyleNode], pruning: PruningConfig
) -> str:
    """Prune a page's low-importance branches and return the remaining text."""
    own_weights, branch_weights = _compute_weights(
        page, site_tree, pruning.markup_hints
    )
    retained_elements = {page.elements[0]}
    text_elements = set()
    for element in page.elements:
        if element not in retained_elements:
            continue
        branches, keep_own_text = _prune(
            element, own_weights[element], branch_weights, pruning
        )
        retained_elements.update(branches)
        if keep_own_text:
            text_elements.add(element)
    return "\n".join(text for element, text in page.blocks if element in text_elements)


def _prune(
    element: Element,
    own_weight: _Weight,
    branch_weights: Mapping[Element, _Weight],
    pruning: PruningConfig,
) -> tuple[list[Element], bool]:
    """Return the child branches to keep, and whether to keep the element's own text."""
    scores = {
        child: _content_score(child, branch_weights[child])
        for child in element.children
        if branch_weights[child].informative
    }
    top_branch = max(
        (child for child in scores if scores[child] > own_weight.informative),
        key=scores.get,
        default=None,
    )
    baseline, top_label = (
        (branch_weights[top_branch].importance, top_branch.label)
        if top_branch
        else (own_weight.importance, None)
    )

    def is_important(branch: Element) -> bool:
        is_inset = (
            branch.tag == "div"
            and branch.label != top_label
            and not branch.has_headline
        )
        min_ratio = pruning.min_inset_importance if is_inset else pruning.min_importance
        return branch_weights[branch].importance >= min_ratio * baseline

    branches, keep_own_text = (
        list(filter(is_important, scores)),
        own_weight.importance >= pruning.min_importance * baseline,
    )
    if pruning.markup_hints and element.in_article:
        return branches, True
    if (
        top_branch
        and top_branch.tag in CONTAINER_TAGS
        and scores[top_branch]
        >= pruning.main_share * sum(scores.values(), own_weight.informative)
    ):
        top_index = branches.index(top_branch)
        branches = [
            branch
            for i, branch in enumerate(branches)
            if _belongs_to_main_content(branch, top_branch, precedes=i < top_index)
        ]
        return branches, keep_own_text and not top_branch.has_headline
    return branches, keep_own_text


def _compute_weights(
    page: Page, site_tree: Mapping[int, StyleNode], markup_hints: bool
) -> tuple[dict[Element, _Weight], dict[Element, _Weight]]:
    """Compute the weights of each element's own text and of its entire branch, bottom-up."""
    own_weights, branch_weights = {}, {}
    non_link_chars = {
        element: max(element.chars - element.link_chars, 0) for element in page.elements
    }
    page_chars = sum(non_link_chars.values())
    main_ancestors = set()
    for element in reversed(page.elements):
        node = site_tree.get(element.key) or StyleNode(1, 1, 1.0, 1.0, element.chars)
        content_importance = ((node.pages - 1) * node.content + _PRIOR_PAGES) / (
            node.pages - 1 + _PRIOR_PAGES
        )
        content_importance *= max(1 - element.link_chars / max(element.chars, 1), 0)
        own_weights[element] = _Weight(
            node.chars, node.chars * content_importance, content_importance
        )

        chars, informative_chars, _ = own_weights[element]
        for child in element.children:
            chars += branch_weights[child].chars
            informative_chars += branch_weights[child].informative
            non_link_chars[element] += non_link_chars[child]
            element.has_headline |= (
                child.has_headline
                and 2 * branch_weights[child].informative > branch_weights[child].chars
            )
            if child.hint is MarkupHint.MAIN or child in main_ancestors:
                main_ancestors.add(element)
        attenuation = _ATTENUATION**node.styles
        importance = (1 - attenuation) * node.presentation + attenuation * (
            informative_chars / chars if chars else 1
        )

        is_page_wrapper = (
            element in main_ancestors
            or element.has_headline
            and 2 * non_link_chars[element] > page_chars
        )
        if (
            element.hint is MarkupHint.INVISIBLE
            or markup_hints
            and _is_boilerplate(element, node, is_page_wrapper)
        ):
            branch_weights[element] = _Weight(0, 0, 0)
        elif markup_hints and element.hint in (MarkupHint.ARTICLE, MarkupHint.MAIN):
            chars, informative_chars = (
                _ARTICLE_FACTOR * size + _HEADLINE_CHARS
                for size in (chars, informative_chars)
            )
            branch_weights[element] = _Weight(chars, informative_chars, importance)
        else:
            branch_weights[element] = _Weight(chars, informative_chars, importance)
    return own_weights, branch_weights


def _is_boilerplate(element: Element, node: StyleNode, is_page_wrapper: bool) -> bool:
    """Return whether markup hints identify an element as boilerplate.

    A nested article is treated as a comment. A header's headline may belong to the article or to the site; when the
    markup is ambiguous, entropy decides, provided the node appears on multiple pages.
    """
    if element.hint is MarkupHint.ARTICLE:
        return element.parent.in_article and not is_page_wrapper
    if element.hint is MarkupHint.HEADER:
        return not (
            element.has_headline
            and (
                element.in_article
                or element.parent.hint is MarkupHint.MAIN
                or node.pages > 1
            )
        )
    return element.hint is MarkupHint.FURNITURE and not is_page_wrapper


def _content_score(branch: Element, weight: _Weight) -> float:
    """Score a branch as a main-content candidate: its informative text length, boosted if under a headline."""
    return weight.informative * (
        _ARTICLE_FACTOR
        if branch.has_headline and weight.informative > _HEADLINE_CHARS
        else 1
    )


def _belongs_to_main_content(
    branch: Element, top_branch: Element, precedes: bool
) -> bool:
    """Return whether a branch is the top-scoring one, continues it, or adds a title, lead or unwrapped text it lacks."""
    has_similar_style = branch.style == top_branch.style or not set(
        branch.style
    ).isdisjoint(top_branch.style)
    if has_similar_style and branch.label == top_branch.label:
        return True
    if top_branch.has_headline:
        return False
    is_lead = precedes and has_similar_style and branch.parent.has_headline
    return (
        is_lead
        or branch.has_headline
        or branch.hint is MarkupHint.TITLE
        or branch.tag not in CONTAINER_TAGS
    )


def _extract_features(hosts: list[str], pages: list[str]) -> Iterator[Iterator[tuple]]:
    """Yield each element's style and text features. ``crowding`` is the ``n log n`` term later summed for entropy."""
    rows = []
    for host, html in zip(hosts, pages):
        for element in Page(html).elements:
            rows.append(
                (host, element.key, digest(" ".join(element.style)), True, 1, 0, 0.0)
            )
            for text, count in (
                Counter(element.blocks).items() if element.blocks else ()
            ):
                rows.append(
                    (
                        host,
                        element.key,
                        digest(text),
                        False,
                        count,
                        count * len(text),
                        count * math.log(count),
                    )
                )
    yield zip(*rows)


def _extract_page_nodes(
    page_keys: list[bytes], hosts: list[str], pages: list[str]
) -> Iterator[Iterator[tuple]]:
    """Yield the page key, host and style tree node key for every element of each page."""
    rows = []
    for page_key, host, html in zip(page_keys, hosts, pages):
        rows += [(page_key, host, element.key) for element in Page(html).elements]
    yield zip(*rows)


def _extract_text_batch(
    pruning: PruningConfig,
    page_ids: list,
    urls: list[bytes | None],
    pages: list[str],
    trees: list[list[dict] | None],
) -> Iterator[tuple]:
    site_trees = (
        {node.pop("node"): StyleNode(**node) for node in tree or ()} for tree in trees
    )
    yield page_ids, urls, [
        extract_page_text(Page(html), site_tree, pruning)
        for html, site_tree in zip(pages, site_trees)
    ]
