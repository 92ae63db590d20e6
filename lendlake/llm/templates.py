"""Infer each host's page template from equivalence classes (Arasu and Garcia-Molina, 2003).

Tokens that a template emits together occur equally often on every page of the host: they share an
occurrence vector. A class of such tokens is valid if they always appear in the same order and it
nests properly within the other classes. The nested valid classes form the template. The gaps
between their tokens are its slots, which hold the content of each page.

Vectors are aggregated as order-independent hashes and every check aggregates per-page votes, so a
host's pages never need to be collected into a single task.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    bit_xor,
    col,
    collect_list,
    count_if,
    exists,
    flatten,
    inline,
    lit,
    lower,
    monotonically_increasing_id,
    regexp_extract,
    struct,
    transform,
    xxhash64,
)
from xxhash import xxh64_intdigest

from lendlake.llm.batches import annotate, make_row_kernel, sanitise_text
from lendlake.llm.markup import parse_page
from lendlake.operators.joins import hint_join_strategy
from lendlake.sources.scratch import materialize

MIN_PAGES = 3
MIN_SHARE = 0.05

# Maximum fraction of a valid class's pages that may have ordering or nesting violations.
MAX_VIOLATION_SHARE = 0.1

_OUTLINE_SCHEMA = (
    "page long, sequence array<long>, "
    "tokens array<struct<"
    "token: long, element: long, times: int, place: int, chars: int, linked: int>>"
)
_TEMPLATE_SCHEMA = (
    "classes array<struct<tokens: array<long>, parent: int, repeats: boolean>>, "
    "fixed_text array<long>, "
    "slots array<struct<element: long, weight: double, link_share: double>>"
)


def page_host() -> Column:
    """Extract the lower-case host from the `url` column, or an empty string if there is none."""
    return lower(
        regexp_extract(
            sanitise_text("url"), r"^(?:[^/?#]*//)?(?:[^/?#]*@)?([^/?#:]*)", 1
        )
    )


def infer_templates(
    pages: DataFrame, min_pages: int = MIN_PAGES, min_share: float = MIN_SHARE
) -> DataFrame:
    """Infer and materialize one template row per host with at least `min_pages` distinct pages.

    `pages` needs `url` and `html` columns and is deduplicated by text. In the result, `classes`
    holds the nested classes, `fixed_text` the boilerplate text tokens, and `slots` the content
    elements, with their average non-link text length and link density. Only tokens on at least
    `min_share` of a host's pages are considered, so a template is at most 1 / `min_share` times
    the size of an average page.
    """
    pages_with_host = pages.select(
        page_host().alias("host"), sanitise_text("html").alias("html")
    )
    parsed = annotate(
        pages_with_host,
        make_row_kernel(_build_outline),
        _OUTLINE_SCHEMA,
        col("html"),
        col("host"),
    )
    outlines = materialize(
        parsed.drop("html").withColumn("copy", monotonically_increasing_id())
    )
    canonical_id = F.min(struct(xxhash64("sequence"), "copy"))["copy"].alias("copy")
    canonical_pages = outlines.groupBy("host", "page").agg(canonical_id)
    duplicates = outlines.select("copy").join(canonical_pages, "copy", "left_anti")
    outlines = outlines.join(
        _with_join_hint(materialize(duplicates), lit(1)), "copy", "left_anti"
    )

    candidates = materialize(_equivalence_classes(outlines, min_pages, min_share))
    with_votes = candidates.join(_aggregate_nesting_votes(outlines, candidates), "host")
    templates = annotate(
        with_votes,
        make_row_kernel(_build_template),
        _TEMPLATE_SCHEMA,
        col("candidates"),
        col("votes"),
    )
    return materialize(templates.drop("candidates", "votes"))


def _aggregate_nesting_votes(outlines: DataFrame, candidates: DataFrame) -> DataFrame:
    """Find the most common parent and count the pages with violations, per host and class."""
    tokens = transform("candidates", lambda candidate: candidate["members"]["token"])
    orders = _with_join_hint(
        candidates.select("host", tokens.alias("orders")), F.size(flatten("orders"))
    )
    page_sequences = outlines.select("host", "sequence").join(orders, "host")
    votes_schema = "votes array<struct<number: int, parent: int, faulty: boolean>>"
    return (
        annotate(
            page_sequences,
            _compute_batch_votes,
            votes_schema,
            col("sequence"),
            col("host"),
            col("orders"),
        )
        .select("host", inline("votes"))
        .groupBy("host", "number", "parent")
        .agg(F.count("*").alias("pages"), count_if("faulty").alias("faults"))
        .groupBy("host", "number")
        .agg(
            F.max(struct("pages", "parent"))["parent"].alias("parent"),
            F.sum("faults").alias("faults"),
        )
        .groupBy("host")
        .agg(
            array_sort(collect_list(struct("number", "parent", "faults"))).alias(
                "votes"
            )
        )
    )


def prepare_template_lookup(templates: DataFrame) -> DataFrame:
    """Select the template columns needed for extraction, with a broadcast hint only if small."""
    return _with_join_hint(
        templates.select("host", "fixed_text", "slots"),
        F.size("fixed_text") + 4 * F.size("slots"),
    )


def _with_join_hint(df: DataFrame, values_per_row: Column) -> DataFrame:
    return hint_join_strategy(df, df.agg(F.sum(values_per_row + 8)).first()[0] or 0)


def _equivalence_classes(
    outlines: DataFrame, min_pages: int, min_share: float
) -> DataFrame:
    """Group each host's frequent tokens by occurrence vector, ordered by descending support.

    Classes without a tag are dropped: they are text shared between articles, not template parts.
    """
    vectors = materialize(
        outlines.select("host", "page", inline("tokens"))
        .groupBy("host", "token", "element")
        .agg(
            F.count("*").alias("pages"),
            bit_xor(xxhash64("page", "times")).alias("vector"),
            *(
                F.sum(name).alias(name)
                for name in ("times", "place", "chars", "linked")
            ),
        )
        .filter(col("pages") >= min_pages)
    )
    hosts = materialize(vectors.groupBy("host").agg(F.max("pages").alias("host_pages")))
    members = array_sort(
        collect_list(struct("place", "token", "element", "chars", "linked"))
    )
    candidate = struct((-col("pages")).alias("rank"), "times", "members", "pages")
    return (
        vectors.join(hosts, "host")
        .filter(col("pages") >= min_share * col("host_pages"))
        .groupBy("host", "vector", "pages", "times")
        .agg(members.alias("members"))
        .filter(exists("members", lambda member: member["token"] == member["element"]))
        .groupBy("host")
        .agg(array_sort(collect_list(candidate)).alias("candidates"))
    )


def _build_outline(html: str, host: str) -> tuple:
    """Return a page's text hash, its token sequence, and statistics for each distinct token."""
    page = parse_page(html, host)
    element_by_token = {
        element.token + end: element.token
        for element in page.elements
        for end in (0, 1)
    }
    chars, link_chars = Counter(), Counter()
    for block in page.blocks:
        element_by_token[block.token] = block.element.token
        for token in (block.token, block.element.token):
            chars[token] += len(block.text)
            link_chars[token] += block.linked
    first_position = dict(zip(reversed(page.tokens), range(len(page.tokens), 0, -1)))
    token_stats = [
        (
            token,
            element_by_token[token],
            count,
            first_position[token],
            chars[token],
            link_chars[token],
        )
        for token, count in Counter(page.tokens).items()
    ]
    digest = xxh64_intdigest("\n".join(block.text for block in page.blocks)) >> 1
    return digest, page.tokens, token_stats


def _compute_batch_votes(
    sequences: pa.Array, hosts: pa.Array, orders: pa.Array
) -> list[list]:
    lookup_by_host, votes = {}, []
    for sequence, host, host_orders in zip(sequences, hosts.to_pylist(), orders):
        if host not in lookup_by_host:
            lookup_by_host[host] = {
                token: (class_id, rank, len(tokens))
                for class_id, tokens in enumerate(host_orders.as_py())
                for rank, token in enumerate(tokens)
            }
        votes.append(
            check_nesting(sequence.values.to_numpy().tolist(), lookup_by_host[host])
        )
    return [votes]


def check_nesting(
    sequence: Sequence[int], token_lookup: dict[int, tuple[int, int, int]]
) -> list[tuple]:
    """Return (class ID, parent class ID or -1, violation flag) for each class on a page.

    `token_lookup` maps each token to (class ID, rank in class, class size). A class is flagged if
    its tokens are out of order, or if it is still open when an enclosing class continues.
    """
    open_classes: dict[int, int] = {}
    parents, violations = {}, set()
    for class_id, rank, size in filter(None, map(token_lookup.get, sequence)):
        parents.setdefault(class_id, next(reversed(open_classes), -1))
        if open_classes.get(class_id, 0) != rank:
            violations.add(class_id)
            continue
        open_classes[class_id] = rank + 1
        while next(reversed(open_classes)) != class_id:
            violations.add(open_classes.popitem()[0])
        if rank + 1 == size:
            open_classes.popitem()
    return [
        (class_id, parent, class_id in violations or class_id in open_classes)
        for class_id, parent in parents.items()
    ]


def _build_template(candidates: list[dict], votes: list[dict]) -> tuple:
    """Build a host's template, splitting each invalid class into one class per element."""
    parts = []
    for candidate, vote in zip(candidates, votes, strict=True):
        is_valid = vote["faults"] <= MAX_VIOLATION_SHARE * candidate["pages"]
        grouped = defaultdict(list)
        for member in candidate["members"]:
            grouped[is_valid or member["element"]].append(member)
        parts += [(candidate, vote, members) for members in grouped.values()]
    index_by_class_id = {
        vote["number"]: index
        for index, (_, vote, _) in reversed(list(enumerate(parts)))
    }
    classes = [
        (
            [member["token"] for member in members],
            index_by_class_id.get(vote["parent"]),
            candidate["times"] > candidate["pages"],
        )
        for candidate, vote, members in parts
    ]

    fixed_members = [
        member
        for _, _, members in parts
        for member in members
        if member["token"] // 2 != member["element"] // 2
    ]
    fixed_chars = Counter()
    fixed_link_chars = Counter()
    for member in fixed_members:
        fixed_chars[member["element"]] += member["chars"]
        fixed_link_chars[member["element"]] += member["linked"]

    slots = []
    parent_indices = {parent for _, parent, _ in classes}
    for index, (candidate, _, members) in enumerate(parts):
        # Weight a list of repeated records, such as comments or teasers, as a single record.
        records_per_page = [
            parts[ancestor][0]["times"] / parts[ancestor][0]["pages"]
            for ancestor in _class_and_ancestors(index, classes)
            if ancestor in parent_indices
            or sum(map(_is_opening_tag, parts[ancestor][2])) > 1
        ]
        for member in filter(_is_opening_tag, members):
            chars = member["chars"] - fixed_chars[member["token"]]
            link_chars = member["linked"] - fixed_link_chars[member["token"]]
            if chars:
                weight = (
                    (chars - link_chars)
                    / candidate["times"]
                    / max(records_per_page, default=1)
                )
                slots.append((member["token"], weight, link_chars / chars))
    return classes, [member["token"] for member in fixed_members], slots


def _is_opening_tag(member: dict) -> bool:
    return member["token"] == member["element"]


def _class_and_ancestors(index: int | None, classes: list[tuple]) -> set[int]:
    """Return the indices of a class and all its ancestors."""
    visited: set[int] = set()
    while index is not None and index not in visited:
        visited.add(index)
        index = classes[index][1]
    return visited
