"""Extract the main text of web pages from the article slots of each host's template."""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Container, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lendlake.llm.batches import annotate, temp_column_name, sanitise_text
from lendlake.llm.markup import (
    WRAPPER_TAGS,
    Block,
    Element,
    Page,
    self_and_ancestors,
    parse_page,
    subtree_sums,
)
from lendlake.llm.templates import page_host, prepare_template_lookup

# Slots with a link density above this threshold are treated as navigation.
MAX_LINK_SHARE = 0.5

# The minimum fraction of the page's weight for an article, and the minimum fraction of its
# parent's weight for a wrapper to be selected as the article.
MIN_ARTICLE_SHARE = 0.2
DOMINANT_SHARE = 0.6

PROSE_TAGS = frozenset("p h2 h3 h4 h5 h6 pre blockquote".split())


def extract_main_text(pages: DataFrame, templates: DataFrame) -> DataFrame:
    """Add the article `text` of each full page (`url`, `html`), using `infer_templates` output.

    Removes scripts, styles, elements marked as boilerplate, static template text and link-heavy
    slots. Of the remaining slots, keeps the headline and those inside the host's usual content
    element. Character references are decoded, and block breaks and whitespace become single spaces.

    If a host has no template, the page's own slot statistics are used. Null, empty or malformed
    HTML yields any recoverable text, or an empty string. Duplicate rows are preserved, and an
    existing `text` column is overwritten.
    """
    host_col, fixed_text_col, slots_col = (temp_column_name() for _ in range(3))
    template_lookup = prepare_template_lookup(templates).toDF(
        host_col, fixed_text_col, slots_col
    )
    joined = pages.withColumn(host_col, page_host()).join(
        template_lookup, host_col, "left"
    )
    inputs = sanitise_text("html"), col(host_col), col(fixed_text_col), col(slots_col)
    return annotate(joined, _extract_batch, "text string", *inputs).drop(
        host_col, fixed_text_col, slots_col
    )


def _extract_batch(
    htmls: pa.Array, hosts: pa.Array, fixed_text: pa.Array, slots: pa.Array
) -> list[list[str]]:
    template_cache, texts = {}, []
    for row_index, (html, host) in enumerate(zip(htmls.to_pylist(), hosts.to_pylist())):
        if host not in template_cache:
            slot_stats = {
                slot["element"]: (slot["weight"], slot["link_share"])
                for slot in slots[row_index].as_py() or ()
            }
            template_cache[host] = set(fixed_text[row_index].as_py() or ()), slot_stats
        blocks = select_article_blocks(parse_page(html, host), *template_cache[host])
        texts.append(" ".join(block.text for block in blocks))
    return [texts]


def select_article_blocks(
    page: Page, fixed_text: Container[int], slots: Mapping[int, tuple[float, float]]
) -> list[Block]:
    """Return the article's blocks. `slots` maps known element tokens to (weight, link density)."""
    blocks = [block for block in page.blocks if block.token not in fixed_text]
    slots = {**_compute_slot_stats(page, blocks), **slots}
    blocks = [
        block
        for block in blocks
        if block.element.tag == "h1" or slots[block.element.token][1] <= MAX_LINK_SHARE
    ]
    element_weights = {
        block.element: slots[block.element.token][0]
        for block in blocks
        if block.element.tag != "h1"
    }
    headlines = [block.element for block in blocks if block.element.tag == "h1"]

    article_root = _find_article_element(
        page.elements, subtree_sums(page.elements, element_weights), headlines
    )
    selected = {article_root}
    preceding = set(page.elements[: page.elements.index(article_root)])
    for element in page.elements:
        if element.parent in selected:
            selected.add(element)
    if selected.isdisjoint(headlines):
        selected.update(
            [headline for headline in headlines if headline in preceding][-1:]
        )
    return [block for block in blocks if block.element in selected]


def _compute_slot_stats(
    page: Page, blocks: list[Block]
) -> dict[int, tuple[float, float]]:
    """Compute the (weight, link density) of each slot on a page.

    Weights are normalised so that a list of repeated records counts as a single record.
    """
    token_counts = Counter(element.token for element in page.elements)
    record_counts = {}
    for element in page.elements:
        parent = element.parent
        record_counts[element.token] = (
            max(record_counts[parent.token], token_counts[parent.token])
            if parent
            else 1
        )
    blocks_by_slot = defaultdict(list)
    for block in blocks:
        blocks_by_slot[block.element.token].append(block)
    slot_stats = {}
    for token, slot_blocks in blocks_by_slot.items():
        total_chars = sum(len(block.text) for block in slot_blocks)
        link_chars = sum(block.linked for block in slot_blocks)
        elements = {block.element for block in slot_blocks}
        slot_stats[token] = (total_chars - link_chars) / len(elements) / record_counts[
            token
        ], link_chars / total_chars
    return slot_stats


def _find_article_element(
    elements: list[Element], weights: dict[Element, float], headlines: list[Element]
) -> Element:
    """Return the best `<article>`, or the innermost wrapper of most body text near a headline."""
    min_weight = MIN_ARTICLE_SHARE * weights[elements[0]]
    headline_counts = subtree_sums(elements, dict.fromkeys(headlines, 1))
    articles = [element for element in elements if element.tag == "article"]
    token_counts = Counter(article.token for article in articles)
    # If the page has its own headline, repeated <article> elements are teasers or comments.
    repeated = {
        article for article in articles if headlines and token_counts[article.token] > 1
    }
    candidates = [
        a
        for a in articles
        if headline_counts[a] or (weights[a] >= min_weight and a not in repeated)
    ]
    if candidates:
        return max(
            candidates,
            key=lambda element: (headline_counts[element] > 0, weights[element]),
        )

    children = defaultdict(list)
    for element in elements[1:]:
        if weights[element]:
            children[element.parent].append(element)
    ancestors = self_and_ancestors(headlines[0].parent) if headlines else elements[:1]
    current = next(element for element in ancestors if weights[element] >= min_weight)
    while children[current] and not any(
        child.tag in PROSE_TAGS for child in children[current]
    ):
        best_child = max(children[current], key=weights.get)
        is_unique = (
            sum(child.token == best_child.token for child in children[current]) == 1
        )
        if not (
            is_unique
            and best_child.tag in WRAPPER_TAGS
            and weights[best_child] >= DOMINANT_SHARE * weights[current]
        ):
            break
        current = best_child
    return current
