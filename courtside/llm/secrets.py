"""Secret scans: credentials by pattern, and random strings by sliding-window entropy."""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.llm.rows import map_rows

#: Kinds of finding, in the order in which findings with one start are listed.
KINDS = ("assign", "access", "hex", "entropy")

ASSIGN = re.compile(
    r"""(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    re.IGNORECASE | re.ASCII,
)
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")

#: Strings that the entropy test looks at: unbroken, 20 characters or more.
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")

#: Characters of an entropy window.
WINDOW = 20

#: Character classes, narrowest first, with the bits per character from which a window counts
#: as random.  Twenty random characters have about 3.3 (hex), 3.9 (alphanumeric) or 4.0 bits.
CLASSES = (
    (re.compile(r"[0-9]+"), math.inf),
    (re.compile(r"[0-9a-fA-F]+"), 3.0),
    (re.compile(r"[A-Za-z0-9]+"), 3.6),
    (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.7),
)

#: Known harmless strings: documentation keys, alphabets, digests of the empty string, UUIDs.
ALLOWED = re.compile(
    r"example|sample|dummy|placeholder|changeme|0123456789|abcdefghij|x{8}|"
    r"^d41d8cd98f00b204e9800998ecf8427e$|^da39a3ee5e6b4b0d3255bfef95601890afd80709$|"
    r"^e3b0c44298fc1c149afbf4c8996fb92427ae41e4649b934ca495991b7852b855$|"
    r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}$",
    re.IGNORECASE,
)

#: n log2 n for the counts of a window.
N_LOG_N = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]


def random_span(text: str, least_bits: float) -> tuple[int, int] | None:
    """From the first to the last window of ``text`` with at least so many bits a character.

    The entropy of a window is log2 W - sum(n log2 n) / W over its character counts n.  Moving
    the window by one changes two counts, so the sum is kept up to date in constant time.
    """
    most = (math.log2(WINDOW) - least_bits) * WINDOW + 1e-9
    counts: dict[str, int] = {}
    total, first, last = 0.0, None, 0
    for end, char in enumerate(text, 1):
        n = counts.get(char, 0)
        total += N_LOG_N[n + 1] - N_LOG_N[n]
        counts[char] = n + 1
        if end >= WINDOW:
            if total <= most:
                first = end - WINDOW if first is None else first
                last = end
            old = text[end - WINDOW]
            n = counts[old]
            total += N_LOG_N[n - 1] - N_LOG_N[n]
            counts[old] = n - 1
    return None if first is None else (first, last)


def entropy_spans(text: str) -> Iterator[tuple[int, int]]:
    """Random-looking stretches of the candidate strings: mixed letters and digits only."""
    for found in CANDIDATE.finditer(text):
        word = found[0]
        if word.isalpha() or not re.search(r"[0-9]", word) or ALLOWED.search(word):
            continue
        bits = next(bits for characters, bits in CLASSES if characters.fullmatch(word))
        if bits < math.inf and (span := random_span(word, bits)):
            yield found.start() + span[0], found.start() + span[1]


def find_secrets(text: str) -> list[tuple[int, int, int]]:
    """(start, end, kind number) of every secret in a text, in code points, sorted."""
    found = []
    if ":" in text or "=" in text:
        found += [(m.start(), m.end(), 0) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), m.end(), 1) for m in ACCESS.finditer(text)]
    found += [(m.start(), m.end(), 2) for m in HEX.finditer(text)]
    found += [(start, end, 3) for start, end in entropy_spans(text)]
    return sorted(found, key=lambda s: (s[0], s[2]))


def scan_secrets(documents: DataFrame) -> DataFrame:
    """Every secret of every text: ``doc_id`` and ``secrets``, spans with their kind.

    Kinds: ``assign`` (a named credential with its value), ``access`` (cloud access keys),
    ``hex`` (long hexadecimal runs) and ``entropy`` (random strings that no allowed pattern
    explains); spans of different kinds may overlap.  Each row of ``documents`` gives one row,
    repeated rows too; a null or empty text has an empty list.
    """

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for doc_id, text in given:
            spans = find_secrets(text or "")
            yield doc_id, [{"kind": KINDS[k], "start": a, "end": b} for a, b, k in spans]

    return map_rows(
        documents.select("doc_id", "text"),
        rows,
        "doc_id bigint, secrets array<struct<kind: string, start: int, end: int>>",
    )


def listed(spans: str) -> str:
    """SQL for an array of spans as ``kind:start:end``, comma-joined."""
    return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"


def secret_report(documents: DataFrame) -> DataFrame:
    """Counts of the pattern findings of each document, their hash, and all findings as text."""
    count = "cast(size(filter(secrets, s -> s.kind = '{}')) as bigint)"
    return scan_secrets(documents).select(
        "doc_id",
        *(F.expr(count.format(kind)).alias(f"n_{kind}") for kind in KINDS if kind != "entropy"),
        F.sha2(F.expr(listed("filter(secrets, s -> s.kind <> 'entropy')")), 256).alias("base_sha256"),
        F.expr(listed("secrets")).alias("spans"),
        F.expr(count.format("entropy")).alias("n_entropy"),
    )


def mask_secrets(documents: DataFrame, mark: str = "[secret]") -> DataFrame:
    """``documents`` with every secret of ``text`` replaced by ``mark``; other columns stay.

    Overlapping findings are replaced once.  A null text stays null.
    """
    names = documents.columns
    text_at = names.index("text")

    def rows(given: Iterator[tuple]) -> Iterator[tuple]:
        for row in given:
            text = row[text_at]
            spans = find_secrets(text) if text else []
            if spans:
                pieces, at = [], 0
                for start, end, _ in spans:
                    if start >= at:
                        pieces += (text[at:start], mark)
                    at = max(at, end)
                row = (*row[:text_at], "".join(pieces) + text[at:], *row[text_at + 1 :])
            yield row

    return map_rows(documents, rows, documents.schema.toDDL())
