"""Finding and removing passages of benchmark items in training documents.

The items go into a suffix automaton, through which every document's words are streamed while the
length of the longest match is tracked. The corpus is not shuffled. A benchmark too large for one
automaton is cut into shards. One more pass then picks out the documents that may have a window of
any item, and only those meet the further automata.
"""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Sequence
from functools import partial
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    expr,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
)

from lendlake.llm.automaton import BenchmarkItem, SuffixAutomaton
from lendlake.llm.batches import (
    annotate,
    make_row_kernel,
    row_key,
    temp_column_name,
    sanitise_text,
)
from lendlake.llm.screen import WindowBloomFilter
from lendlake.llm.spans import SPANS_TYPE, Span, merge_spans, replace_spans
from lendlake.llm.words import word_alphabet
from lendlake.operators.joins import union_all
from lendlake.sources.scratch import materialize

# Words are runs of ASCII letters and digits and of anything beyond ASCII.
WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
ALPHABET = word_alphabet(rb"[0-9a-z\x80-\xFF]")

# An automaton takes about a hundred times the memory of its items' text.
SHARD_BYTES = 2 << 20
BINS_PER_SHARD = 64

_FINDINGS_SCHEMA = (
    f"n_words long, n_hit long, longest_match long, item_ids array<string>, word_spans {SPANS_TYPE}, "
    f"spans {SPANS_TYPE}, clean_text string"
)


def find_contamination(
    docs: DataFrame,
    items: DataFrame,
    window: int = 10,
    item_coverage: float = 1.0,
    shard_bytes: int = SHARD_BYTES,
    near_misses: bool = True,
) -> DataFrame:
    """Mark the words of each document that repeat a benchmark item (`item_id`, `text`).

    A match counts once it is `window` words long or covers the share `item_coverage` of an item, so
    by default a shorter item must occur whole. Case of A-Z and ASCII punctuation are ignored. Adds
    `n_words`, `n_hit` (words inside such matches), `longest_match` (in words, whether it counts or
    not), `item_ids` (sorted as strings), the maximal hit runs as `word_spans` and as `spans` of
    code points, and `clean_text`, from which they are cut. Matches are judged on the input.

    Without `near_misses`, a document that is not hit has a `longest_match` of 0. The corpus is then
    read at most twice, instead of once for each `shard_bytes` of items.

    A null or empty text has no words and stays as it is. An item without words matches nothing,
    items that share an id count as one, and a null id is reported as the empty string. Every row
    is scanned whole, repeated or not; a column named like a result is replaced.
    """
    if window < 1 or not 0 < item_coverage <= 1:
        raise ValueError(
            "The window must be positive and the coverage above 0 and at most 1."
        )

    def window_of(item_words: int) -> int:
        return min(window, math.ceil(item_coverage * item_words))

    def scan(rows: DataFrame, shard: DataFrame, *earlier: Column) -> DataFrame:
        inspect = partial(_scan_document, _build_automaton(shard, window_of))
        return annotate(
            rows,
            make_row_kernel(inspect),
            _FINDINGS_SCHEMA,
            sanitise_text().cast("binary"),
            *earlier,
        )

    *first_shards, last_shard = _shard_items(items, shard_bytes)
    if first_shards:
        key = temp_column_name()
        earlier = temp_column_name()
        keyed = docs.withColumn(key, row_key())
        suspects = keyed.select(key, "text")
        if not near_misses:
            suspects = materialize(
                WindowBloomFilter.fit(items, ALPHABET, window_of).suspects(suspects)
            )
        finding = struct("longest_match", "item_ids", "word_spans").alias(earlier)
        passes = [
            materialize(scan(suspects, shard).select(key, finding))
            for shard in first_shards
        ]
        gathered = (
            union_all(passes).groupBy(key).agg(collect_set(earlier).alias(earlier))
        )
        informed = keyed.join(materialize(gathered), key, "left")
        found = scan(informed, last_shard, col(earlier)).drop(key, earlier)
    else:
        found = scan(docs, last_shard)
    if not near_misses:
        found = found.withColumn(
            "longest_match", expr("if(n_hit > 0, longest_match, 0)")
        )
    return found.withColumn(
        "clean_text", coalesce("clean_text", col("text").cast("string"))
    )


def _shard_items(items: DataFrame, shard_bytes: int) -> list[DataFrame]:
    """Pack hash bins of items into shards whose measured size is at most `shard_bytes`.

    Only an item that is about that large by itself makes a shard larger.
    """
    items = (
        items.select(sanitise_text("item_id"), sanitise_text())
        .toDF("item_id", "text")
        .distinct()
    )
    size = F.sum(octet_length("item_id") + octet_length("text"))
    total = items.agg(size).first()[0] or 0
    if total <= shard_bytes:
        return [items]
    bins = BINS_PER_SHARD * math.ceil(total / shard_bytes)
    binned = materialize(
        items.withColumn("bin", pmod(xxhash64("item_id", "text"), lit(bins)))
    )
    firsts, filled = [0], 0
    for number, bin_bytes in sorted(binned.groupBy("bin").agg(size).collect()):
        if filled and filled + bin_bytes > shard_bytes:
            firsts.append(number)
            filled = 0
        filled += bin_bytes
    return [
        binned.filter(col("bin").between(first, following - 1)).drop("bin")
        for first, following in zip(firsts, [*firsts[1:], bins])
    ]


def _build_automaton(
    shard: DataFrame, window_of: Callable[[int], int]
) -> SuffixAutomaton:
    items = []
    for item_id, text in shard.collect():
        words = text.encode().translate(ALPHABET).split()
        items.append(BenchmarkItem(item_id, words, window_of(len(words))))
    return SuffixAutomaton(items)


def _scan_document(
    automaton: SuffixAutomaton, text: bytes, earlier: Sequence[dict] | None = ()
) -> tuple:
    """A document's findings, merged with those of earlier shards. A clean text is not sent back."""
    words = text.translate(ALPHABET).split()
    longest, hits, item_ids = automaton.scan(words)
    for finding in earlier or ():
        longest = max(longest, finding["longest_match"])
        hits += [(span["start"], span["end"]) for span in finding["word_spans"]]
        item_ids.update(finding["item_ids"])
    if not hits:
        return len(words), 0, longest, [], [], [], None
    runs, decoded = merge_spans(hits), text.decode()
    spans = _character_spans(decoded, runs)
    n_hit = sum(end - start for start, end in runs)
    clean_text = replace_spans(decoded, spans, "")
    return len(words), n_hit, longest, sorted(item_ids), runs, spans, clean_text


def _character_spans(text: str, runs: Sequence[Span]) -> list[Span]:
    """Where ordered runs of words lie in a text. Only the words at their edges are held."""
    edges = {number for start, end in runs for number in (start, end - 1)}
    words = enumerate(islice(WORD.finditer(text), runs[-1][1]))
    places = {number: word.span() for number, word in words if number in edges}
    return [(places[start][0], places[end - 1][1]) for start, end in runs]
