"""Secret detection and masking.

Three regexes match well-known credential formats. In addition, a long string in a sensitive
context, such as after "key" or "bearer", is reported if it has high novelty: it compresses poorly
with a zstandard dictionary built from frequent corpus identifiers and the surrounding text.
Identifiers and prose compress well; random keys do not.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import zstandard
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col

from lendlake.llm.batches import annotate, make_row_kernel, sanitise_text
from lendlake.llm.spans import merge_spans, replace_spans
from lendlake.llm.words import frequent_words, word_alphabet, word_counts
from lendlake.sources.scratch import materialize

MASK = "[SECRET]"

# Entries are (kind, regex, minimum secret length). The last capture group is the secret.
KNOWN_SECRET_PATTERNS = (
    (
        "assign",
        r"(?ai)(password|passwd|secret|token|api_?key)"
        r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        8,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 16),
    ("hex", r"([0-9a-f]{32,})", 32),
)
NOVEL = "novel"

MIN_CANDIDATE_CHARS = 16
CANDIDATE = re.compile(
    rf"(?<![\w+/-])[A-Za-z0-9+/_-]{{{MIN_CANDIDATE_CHARS},}}(?![\w+/-])=?=?"
)
SENSITIVE = re.compile(
    r"(?ai)passw|pwd|passphrase|secret|token|credential|bearer|signature|session|cookie"
    r"|keys?(?-i:(?![a-z]))|auth(?!ors?\b)"
)
# A string with a known issuer prefix is a candidate even without a sensitive keyword nearby.
ISSUER_PREFIX = re.compile(
    r"gh[opsur]_|github_pat_|glpat-|xox[abprs]-|[sr]k[_-]|AIza|npm_|hf_"
)
# The "://user:" before a URL password, and the separators in a signed token or multi-line key.
URL_USER_PREFIX = re.compile(r"://[^\s/:@]*:\Z")
CONTINUATION = re.compile(r"\.|\r?\n[ \t]*")
CUE_CHARS = 48
CONTEXT_CHARS = 1024

# Chunks this short are never entropy coded, so compressed size reflects only how much was matched.
PIECE_CHARS = 48

# Corpus-independent base vocabulary of words common in identifiers.
CODE_WORDS = """
    access account address admin application argument array attribute authentication authorization
    buffer builder cache callback certificate change class client column command component
    configuration connection content context controller create credentials current database default
    delete development directory document element enabled encryption endpoint environment error
    event example exception expiration factory field file filter format function generate handler
    header here identifier index initialize input insert instance interface internal invalid length
    local manager message method module name number object options output parameter password path
    placeholder private process production property provider public query reader refresh replace
    request required resource response result secret seconds server service session settings
    signature source state storage store string system table template timeout token update user
    validate value variable version writer your
""".split()

DICTIONARY_WORDS = 8192
IDENTIFIER_ALPHABET = word_alphabet(rb"[0-9a-z+/_\x80-\xFF-]")


@dataclass(frozen=True)
class SecretScanner:
    """Detects secrets using regexes and a compression-based novelty score.

    `identifiers` is a lower-case compression dictionary. Candidates without digits must meet the
    stricter `min_novelty_of_words` threshold.
    """

    identifiers: bytes = " ".join(CODE_WORDS).encode()
    min_novelty: float = 0.85
    min_novelty_of_words: float = 0.95

    def novelty(self, candidate: str, context: str) -> float:
        """Return the compressed bytes added per candidate character; 1 means incompressible.

        Occurrences of the candidate are removed from the context. Case is ignored because naming
        conventions vary.
        """
        dict_content = (
            self.identifiers + context.replace(candidate, " ").encode().lower()
        )
        dictionary = zstandard.ZstdCompressionDict(
            dict_content, zstandard.DICT_TYPE_RAWCONTENT
        )
        params = zstandard.ZstdCompressionParameters(
            strategy=zstandard.STRATEGY_LAZY2,
            min_match=4,
            hash_log=17,
            chain_log=17,
            search_log=5,
        )
        compressor = zstandard.ZstdCompressor(
            dict_data=dictionary, compression_params=params
        )
        # Pad both sides with dictionary text to absorb the fixed block overhead, and because
        # zstandard does not search for matches near the end of a block.
        padding = self.identifiers[:PIECE_CHARS]
        lowered = candidate.encode().lower()
        chunks = [
            lowered[i : i + PIECE_CHARS] for i in range(0, len(lowered), PIECE_CHARS)
        ]
        baseline = len(compressor.compress(padding + padding))
        added_bytes = sum(
            len(compressor.compress(padding + chunk + padding)) - baseline
            for chunk in chunks
        )
        return added_bytes / len(lowered)

    def scan(self, text: str) -> list[tuple[str, int, int, float | None]]:
        """Return (kind, start, end, novelty) per finding, sorted by start, then by rule order."""
        return [finding[:-1] for finding in self.matches(text)]

    def matches(self, text: str) -> list[tuple[str, int, int, float | None, int]]:
        """Like `scan`, but append the start of the full match, including an assignment's key."""
        findings = [
            (kind, *match.span(match.lastindex), None, match.start())
            for kind, pattern, min_length in KNOWN_SECRET_PATTERNS
            for match in re.finditer(pattern, text)
            if len(match[match.lastindex]) >= min_length
        ]
        matched_spans = {(start, end) for _, start, end, *_ in findings}
        for start, end in self._candidates(text):
            if (start, end) not in matched_spans:
                context = text[max(start - CONTEXT_CHARS, 0) : end + CONTEXT_CHARS]
                novelty = self.novelty(text[start:end], context)
                has_digits = any(map(str.isdigit, text[start:end]))
                if novelty >= (
                    self.min_novelty if has_digits else self.min_novelty_of_words
                ):
                    findings.append((NOVEL, start, end, novelty, start))
        return sorted(findings, key=lambda finding: finding[1])

    @staticmethod
    def _candidates(text: str) -> Iterator[tuple[int, int]]:
        """Yield the spans of long strings in a sensitive context, and of their continuations."""
        last_end = None
        for match in CANDIDATE.finditer(text):
            start, end = match.span()
            lookbehind_args = text, max(start - CUE_CHARS, 0), start
            if (
                SENSITIVE.search(*lookbehind_args)
                or ISSUER_PREFIX.match(text, start)
                or (
                    text.startswith("@", end)
                    and URL_USER_PREFIX.search(*lookbehind_args)
                )
                or (last_end and CONTINUATION.fullmatch(text, last_end, start))
            ):
                last_end = end
                yield start, end


def fit_secret_scanner(
    docs: DataFrame, dictionary_words: int = DICTIONARY_WORDS
) -> SecretScanner:
    """Build a scanner whose dictionary also includes the most frequent identifiers across `docs`.

    Only identifiers too short to be candidates are added, so a widely duplicated key still scores
    as novel.
    """
    is_short_identifier = col("word").rlike(f"^[a-z_]{{4,{MIN_CANDIDATE_CHARS - 1}}}$")
    counts_df = materialize(
        word_counts(docs, IDENTIFIER_ALPHABET).filter(is_short_identifier)
    )
    top_identifiers = frequent_words(counts_df, dictionary_words)["word"].to_pylist()
    return SecretScanner(" ".join([*CODE_WORDS, *reversed(top_identifiers)]).encode())


def scan_secrets(
    docs: DataFrame, scanner: SecretScanner, mask: str = MASK
) -> DataFrame:
    """Add `findings` (`kind`, `start`, `end`, `novelty`, `match_start`) and `masked_text`.

    Offsets are in code points. `start` and `end` delimit the secret itself, which is what gets
    masked; `match_start` also includes the key it is assigned to. Overlapping secrets of different
    kinds are replaced by a single mask. Null or empty text has no findings and is unchanged. Every
    row is scanned in full, and output columns overwrite existing ones of the same name.
    """

    def scan_and_mask(text: str) -> tuple:
        findings = scanner.matches(text)
        spans = merge_spans((start, end) for _, start, end, *_ in findings)
        return findings, replace_spans(text, spans, mask) if spans else None

    finding_type = (
        "struct<kind: string, start: int, end: int, novelty: double, match_start: int>"
    )
    schema = f"findings array<{finding_type}>, masked_text string"
    scanned_df = annotate(docs, make_row_kernel(scan_and_mask), schema, sanitise_text())
    return scanned_df.withColumn(
        "masked_text", coalesce("masked_text", col("text").cast("string"))
    )
