"""Test incremental token counts against a full re-encoding of the edited text."""

from __future__ import annotations

from functools import cache

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.errors import PythonException
from pyspark.sql.functions import expr, lit
from tokenizers import Tokenizer

from lendlake.llm import token_counts
from lendlake.llm.corpus import tokenizer_file
from lendlake.llm.token_counts import (
    SumTree,
    apply_edits,
    count_tokens,
    load_byte_pair_encoding,
)
from lendlake.sources.scratch import materialize
from tests.llm.support import (
    make_documents_df,
    make_edge_case_documents,
    with_conflicting_columns,
)
from tests.support import assert_same_rows

# Fragments whose pre-tokenization depends on the surrounding text.
TEXTS = st.lists(
    st.sampled_from([*" \n\t'.,_1é。日\x1c\xa0²", "  ", "s", "ll", "the", "ing"]),
    max_size=40,
).map("".join)
EDITS = st.fixed_dictionaries(
    {"start": st.integers(-2, 60), "end": st.integers(-2, 60), "replacement": TEXTS}
)


@cache
def encoding():
    return load_byte_pair_encoding(tokenizer_file("byte_bpe_50k.tiktoken"))


def count(text):
    return len(encoding().encode_ordinary(text or ""))


def make_edits_column(*edit_exprs):
    return expr(f"array({', '.join(edit_exprs)})").cast(
        "array<struct<start: int, end: int, replacement: string>>"
    )


def test_sum_tree_maintains_sums_and_skips_empty_leaves():
    tree = SumTree.over([3, 0, 4, 2, 1])
    assert [tree.locate(position) for position in (0, 2, 3, 9)] == [
        (0, 0),
        (0, 0),
        (2, 3),
        (4, 9),
    ]
    tree.replace(2, 4, [1, 1])
    assert tree.nodes == SumTree.over([3, 0, 1, 1, 1]).nodes
    tree.replace(0, 1, [1] * 6)
    assert (tree.total, tree.locate(8)) == (9, (8, 8))


@settings(max_examples=600, deadline=None, database=None)
@given(text=TEXTS, changes=st.lists(EDITS, max_size=6), leaf_chars=st.integers(1, 6))
def test_incremental_count_matches_full_reencoding(text, changes, leaf_chars):
    state = token_counts._apply_row_edits(
        encoding(), leaf_chars, text, None, None, None
    )
    assert state[3] == count(text)
    for change in changes:
        start = max(change["start"], 0)
        text = text[:start] + change["replacement"] + text[max(change["end"], start) :]
        state = token_counts._apply_row_edits(
            encoding(), leaf_chars, *state[:3], [change]
        )
        assert (state[0], state[3]) == (text, count(text))


def test_whitespace_run_counts_match_reference_tokenizer():
    reference = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    lengths = (1, 2, 999, 1000, 1001, 1002, 1003, 2001, 2002)
    runs = [
        (whitespace * n)[:n] for whitespace in (" ", "\n", "\n\n \xa0") for n in lengths
    ]
    texts = [f"a{run}{suffix}" for run in runs for suffix in ("", "word", " word")]
    for text in [*texts, "a" + "\n" * 1_100_000 + " word"]:
        expected = len(reference.encode(text, add_special_tokens=False))
        assert token_counts._build_trees(text, encoding(), 256)[1].total == expected


def test_stored_trees_update_incrementally_across_two_revisions(spark):
    rows = [*make_edge_case_documents(), (30, "<|endoftext|>")]
    docs_df = with_conflicting_columns(
        make_documents_df(spark, rows), ["n_tokens", "tree_chars", "n_reencoded"]
    )
    counts_df = materialize(count_tokens(docs_df, encoding()))
    assert_same_rows(
        counts_df.select("doc_id", "n_tokens"),
        [(doc_id, count(text)) for doc_id, text in rows],
    )

    first_edits = make_edits_column("(2, 5, ' new ')", "NULL", "(NULL, 1, 'x')")
    revised_df = materialize(
        apply_edits(counts_df.withColumn("edits", first_edits), encoding())
    )
    revised_df = apply_edits(
        revised_df.withColumn("edits", make_edits_column("(9000, 9100, NULL)")),
        encoding(),
    )
    texts = [(text or "")[:2] + " new " + (text or "")[5:] for _, text in rows]
    texts = [text[:9000] + text[9100:] for text in texts]
    assert_same_rows(
        revised_df.select("text", "n_tokens"), [(text, count(text)) for text in texts]
    )
    assert revised_df.filter("doc_id = 7").first().n_reencoded < 600


def test_apply_edits_handles_empty_input_and_rejects_stale_tree(spark):
    counts_df = count_tokens(
        make_documents_df(spark, [(1, "some text")]), encoding()
    ).withColumn("edits", make_edits_column())
    assert apply_edits(counts_df.filter("doc_id = 2"), encoding()).collect() == []
    with pytest.raises(PythonException, match="changed since"):
        apply_edits(counts_df.withColumn("text", lit("other")), encoding()).collect()
