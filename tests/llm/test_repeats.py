"""Test suffix-sort deduplication against a brute-force sliding-window count."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lendlake.llm import repeats
from lendlake.llm.batches import flatten_to_bytes
from lendlake.llm.queries import repeated_passages
from lendlake.llm.repeats import remove_repeats
from lendlake.llm.spans import merge_spans
from lendlake.llm.suffixes import SuffixRecords, multikey_quicksort
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    generate_text,
    read_supplied_documents,
    with_conflicting_columns,
)
from tests.support import LARGE_SCALE_PLANS, assert_same_rows, session_settings

ANY_TEXT = st.text("ab\0", max_size=70)
REPEATED_SEGMENT = st.builds(
    str.__mul__, st.text("abc", min_size=1, max_size=5), st.integers(1, 25)
)
PERIODIC_TEXT = st.lists(REPEATED_SEGMENT, max_size=3).map("".join)


def reference_removal_masks(texts: list[bytes], length: int) -> list[np.ndarray]:
    """Return a mask per text marking the bytes in any window that occurs more than once."""
    counts = Counter(
        text[i : i + length] for text in texts for i in range(len(text) - length + 1)
    )
    masks = [np.zeros(len(text), bool) for text in texts]
    for text, mask in zip(texts, masks):
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                mask[i : i + length] = True
    return masks


def runs(mask: np.ndarray) -> list[tuple[int, int]]:
    boundaries = np.flatnonzero(np.diff(mask, prepend=False, append=False)).tolist()
    return list(zip(boundaries[::2], boundaries[1::2]))


def expected_rows(rows, length):
    texts = [(text or "").encode() for _, text in rows]
    return [
        (
            doc_id,
            len(text),
            int(mask.sum()),
            len(runs(mask)),
            np.frombuffer(text, "u1")[~mask].tobytes(),
        )
        for (doc_id, _), text, mask in zip(
            rows, texts, reference_removal_masks(texts, length)
        )
    ]


def summary(deduplicated_df):
    return deduplicated_df.selectExpr(
        "doc_id", "n_bytes", "n_removed", "size(spans)", "kept"
    )


@pytest.mark.parametrize(("rows", "width"), [(0, 3), (1, 8), (500, 5), (500, 21)])
def test_multikey_quicksort_matches_builtin_sort(rows, width):
    strings = (np.random.default_rng(rows).random((rows, width)) < 0.1).astype(
        np.uint8
    ) * 200
    assert strings[multikey_quicksort(strings)].tolist() == sorted(strings.tolist())


@pytest.mark.parametrize("text", [ANY_TEXT, PERIODIC_TEXT], ids=["any", "periodic"])
@settings(max_examples=400, deadline=None, database=None)
@given(
    data=st.data(),
    length=st.integers(2, 14),
    buckets=st.lists(st.integers(2, 9), max_size=3),
)
def test_finds_all_repeats_regardless_of_bucket_boundaries(text, data, length, buckets):
    texts = data.draw(st.lists(text.map(str.encode), min_size=1, max_size=6))
    layout = SuffixRecords(length)
    keys = np.column_stack([np.arange(len(texts))] * 2)
    batches, spans = list(layout.of_texts(*flatten_to_bytes(pa.array(texts)), keys)), []
    for num_buckets in [*buckets, 1]:
        records = np.concatenate([np.empty(0, layout.dtype), *batches])
        records = records[np.argsort(records.view(f"S{records.itemsize}"))]
        bucket_results = [
            layout.compare(bucket)
            for bucket in np.array_split(records, num_buckets)
            if len(bucket)
        ]
        batches = [carryover for _, carryover in bucket_results]
        spans += [
            span for bucket_spans, _ in bucket_results for span in bucket_spans.tolist()
        ]
    actual = [
        merge_spans(tuple(span[2:]) for span in spans if span[0] == i)
        for i in range(len(texts))
    ]
    assert actual == list(map(runs, reference_removal_masks(texts, length)))


@pytest.mark.parametrize("period", [b"-", b"ab ", b"buy now! "])
def test_periodic_text_emits_about_one_record_per_window_length(period):
    text = b"<" + period * 100_000 + b">"
    layout = SuffixRecords(200)
    batches = layout.of_texts(
        *flatten_to_bytes(pa.array([text])), np.zeros((1, 2), np.int64)
    )
    records = np.concatenate(list(batches))
    assert len(records) < len(text) / 190
    assert layout.compare(records)[0].tolist() == [[0, 0, 1, len(text) - 1]]


def test_repeated_passages_matches_brute_force(spark, small_books):
    expected = expected_rows(read_supplied_documents(small_books), 200)
    assert any(row[2] for row in expected)
    expected_hashed = [
        (*row[:4], hashlib.sha256(row[4]).hexdigest()) for row in expected
    ]
    assert_same_rows(repeated_passages(spark, small_books), expected_hashed)


def test_handles_edge_cases_and_repeats_near_length_threshold(spark):
    passage = "".join(random.Random(1).choices("abcdefgh", k=400))
    rows = make_edge_case_documents() + [
        (20, f"1{passage[:199]}2"),
        (21, f"3{passage[:199]}4"),
        (22, f"5{passage[200:]}6{passage[200:]}"),
        (23, passage[:150]),
        (24, passage[150:300]),
    ]
    deduplicated_df = remove_repeats(
        with_conflicting_columns(
            make_documents_df(spark, rows), ["id", "digest", "key", "spans", "kept"]
        )
    )
    assert_same_rows(
        summary(deduplicated_df.filter("id = 'mine'")), expected_rows(rows, 200)
    )


def test_high_frequency_passage_is_distributed_across_buckets_and_waves(
    spark, monkeypatch
):
    rng = random.Random(2)
    passage = generate_text(1)[:170]
    affixes = ["".join(rng.choices("xy", k=40)) for _ in range(2400)]
    rows = [(i, affixes[2 * i] + passage + affixes[2 * i + 1]) for i in range(1200)]
    rows += [(2000 + i, generate_text(2)) for i in range(100)]
    waves = []
    original_sort_buckets = repeats._sort_buckets
    monkeypatch.setattr(
        repeats,
        "_sort_buckets",
        lambda *args: waves.append(args[4]) or original_sort_buckets(*args),
    )
    deduplicated_df = remove_repeats(
        make_documents_df(spark, rows), bucket_rows=250, wave_buckets=6
    )
    assert_same_rows(summary(deduplicated_df), expected_rows(rows, 200))
    assert len(waves) > 2 and max(map(len, waves)) == 5


def test_range_bounds_are_evenly_spaced_regardless_of_partitioning(spark):
    def read_records(batches, _):
        return (batch["id"].to_numpy().astype(">u8").view("V8") for batch in batches)

    with session_settings(spark, LARGE_SCALE_PLANS):
        bounds = list(
            repeats._sample_range_bounds(
                spark.range(1, 101), read_records, bucket_rows=32
            )
        )
    assert [int.from_bytes(bound, "big") for bound in bounds] == [32, 64, 96]
