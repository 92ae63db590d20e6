"""Test SimHash clustering against a brute-force pairwise comparison."""

from __future__ import annotations

import random
import re

import pytest
import xxhash

from lendlake.llm.components import EDGE_SCHEMA, connected_components
from lendlake.llm.queries import simhash_components
from lendlake.llm.simhash import drop_near_duplicates
from lendlake.llm.trie_join import link_fingerprints
from lendlake.sources.scratch import create_small_dataframe
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_supplied_documents,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_PLANS, assert_same_rows, session_settings


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [words[i : i + 3] for i in range(max(len(words) - 2, 1))] if words else []
    )
    hashes = [
        xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles
    ]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
    )


def brute_force_groups(fingerprints: list[int], max_distance: int) -> list[set[int]]:
    groups: list[set[int]] = []
    for fingerprint in set(fingerprints):
        matching_groups = [
            g
            for g in groups
            if any(
                ((fingerprint ^ other) % 2**64).bit_count() <= max_distance
                for other in g
            )
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {fingerprint}.union(*matching_groups)
        ]
    return groups


def make_clustered_fingerprints(
    seed: int, num_clusters: int, cluster_size: int
) -> list[int]:
    rng = random.Random(seed)
    fingerprints = {0, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(num_clusters):
        centre = rng.getrandbits(64)
        for _ in range(cluster_size):
            fingerprints.add(
                centre
                ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 3)))
            )
    return [value - 2**64 * (value >> 63) for value in fingerprints]


@pytest.mark.parametrize(
    ("centres", "members", "max_distance", "pair_rows"),
    [(150, 4, 3, 10**5), (150, 4, 4, 10**5), (50, 4, 0, 10**5), (1, 400, 3, 130)],
)
def test_trie_join_components_match_brute_force(
    spark, centres, members, max_distance, pair_rows
):
    fingerprints = make_clustered_fingerprints(max_distance, centres, members)
    fingerprints_df = create_small_dataframe(
        spark, [(value,) for value in fingerprints], "fingerprint long"
    ).coalesce(2)
    components_df = connected_components(
        link_fingerprints(fingerprints_df, max_distance, pair_rows)
    )
    groups = brute_force_groups(fingerprints, max_distance)
    assert_same_rows(
        components_df,
        [(value, min(group)) for group in groups for value in group - {min(group)}],
    )


def test_connected_components_resolves_chain_and_star_graphs_across_partitions(spark):
    chain = random.Random(4).sample(range(1000), 1000)
    edges = [(max(pair), min(pair)) for pair in zip(chain, chain[1:])] + [
        (5000, i) for i in range(2000, 2500)
    ]
    with session_settings(spark, LARGE_SCALE_PLANS):
        components_df = connected_components(
            create_small_dataframe(spark, edges, EDGE_SCHEMA)
        )
    expected = [(node, 0) for node in range(1, 1000)] + [
        (node, 2000) for node in (*range(2001, 2500), 5000)
    ]
    assert_same_rows(components_df, expected)


@pytest.mark.parametrize("corpus", ["small_books", "odd_corpus"])
def test_simhash_components_match_brute_force(spark, request, corpus):
    corpus_dir = request.getfixturevalue(corpus)
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text))
        for doc_id, text in read_supplied_documents(corpus_dir)
    ]
    expected = []
    for group in brute_force_groups([value for _, value in doc_fingerprints], 3):
        members = [
            (doc_id, f"{value:016x}")
            for doc_id, value in doc_fingerprints
            if value in group
        ]
        min_doc_id = min(
            (doc_id for doc_id, _ in members if doc_id is not None), default=None
        )
        expected += [(*member, min_doc_id) for member in members]
    assert_same_rows(simhash_components(spark, corpus_dir), expected)


def test_drop_near_duplicates_keeps_one_row_per_group(spark):
    near_duplicate = (40, generate_text(7, 30_000) + " One more line.")
    rows = [
        *make_edge_case_documents(),
        near_duplicate,
        (41, generate_text(41)),
        (41, generate_text(41)),
    ]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["fingerprint", "row_key", "stays", "count"]
    )
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    expected = {
        row for row in rows if row[0] not in (2, 3, 9, 40) and row != (None, None)
    }
    assert_same_rows(
        deduplicated_df.filter("fingerprint = 'mine'").select("doc_id", "text"),
        list(expected),
    )
