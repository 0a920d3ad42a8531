"""Secret scan: credential patterns plus sliding-window entropy.

Two detectors report spans of a text. The patterns find assignments to
credential names, cloud access keys and long hexadecimal strings. The entropy
detector takes candidate strings (long runs of key characters), slides a window
over each and keeps the windows whose Shannon entropy exceeds the bound of the
string's character class; an allow list then suppresses identifiers that are
random but public. It only ever adds spans to those of the patterns.
"""

from __future__ import annotations

import hashlib
import math
import re
from collections.abc import Iterator

from pyspark.sql import DataFrame

from cartlens.llm.texts import map_texts

KINDS = ("assign", "access", "hex", "entropy")

_ASSIGN = re.compile(
    r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.ASCII
)
_ASSIGN_NAMES = ("passw", "secret", "token", "apikey", "api_key")
_ACCESS = re.compile(r"AKIA[A-Z0-9]+")
_HEX = re.compile(r"(?<![0-9a-f])[0-9a-f]{16,}")

WINDOW = 24
_CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{%d,}" % WINDOW)
# Character classes, narrowest first, with the least entropy in bits of a window of random characters.
CLASSES = (
    ("hexadecimal", re.compile(r"[0-9A-Fa-f-]+"), 3.0),
    ("alphanumeric", re.compile(r"[0-9A-Za-z]+"), 3.9),
    ("base64", re.compile(r"[0-9A-Za-z+/_=-]+"), 4.0),
)
# Random-looking strings that are not secrets: numbers, UUIDs, and words joined by separators, as in paths and slugs.
ALLOWED = (
    re.compile(r"[0-9-]+"),
    re.compile(r"[0-9A-Fa-f]{8}(-[0-9A-Fa-f]{4}){3}-[0-9A-Fa-f]{12}"),
    re.compile(r"(?:[A-Za-z]*[/+_=-])*[A-Za-z]*[0-9]{0,4}"),
)
# Parts of sample values in manuals.
SAMPLE_PARTS = re.compile(r"(?i:example|sample|dummy|placeholder|x{6})")

_XLOGX = [0.0] + [c * math.log2(c) for c in range(1, WINDOW + 1)]


def entropy_runs(text: str, least: float, width: int = WINDOW) -> Iterator[tuple[int, int]]:
    """Merged spans of the windows of ``width`` characters with at least ``least`` bits of entropy.

    The entropy of a window is log2(width) - sum(c * log2 c) / width over its
    character counts c. Moving the window by one character changes two counts,
    so the sum is updated, not computed anew.
    """
    counts: dict[str, int] = {}
    total, begin, end = 0.0, -1, -1
    bound = (math.log2(width) - least) * width + 1e-9
    for i, ch in enumerate(text):
        c = counts.get(ch, 0)
        counts[ch] = c + 1
        total += _XLOGX[c + 1] - _XLOGX[c]
        if i >= width:
            old = text[i - width]
            c = counts[old]
            counts[old] = c - 1
            total += _XLOGX[c - 1] - _XLOGX[c]
        if i >= width - 1 and total <= bound:
            start = i - width + 1
            if begin >= 0 and start > end:
                yield begin, end
                begin = start
            elif begin < 0:
                begin = start
            end = i + 1
    if begin >= 0:
        yield begin, end


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every pattern match, leftmost and without overlap per kind."""
    found = []
    low = text.lower()
    if any(name in low for name in _ASSIGN_NAMES):
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if len(m[1]) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text) if len(m[0]) >= 18]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return sorted(found)


def entropy_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind number, end) of every random-looking part of a candidate string that is not allowed."""
    found = []
    for m in _CANDIDATE.finditer(text):
        word = m[0]
        if any(a.fullmatch(word) for a in ALLOWED) or SAMPLE_PARTS.search(word):
            continue
        least = next(bits for _, chars, bits in CLASSES if chars.fullmatch(word))
        found += [(m.start() + a, 3, m.start() + b) for a, b in entropy_runs(word, least)]
    return found


def _joined(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[k]}:{a}:{b}" for a, k, b in spans)


def scan_text(raw: bytes) -> tuple[int, int, int, int, str, str]:
    text = raw.decode("utf-8", "replace")
    base = base_spans(text)
    more = entropy_spans(text)
    n = [sum(k == kind for _, k, _ in base) for kind in range(3)]
    digest = hashlib.sha256(_joined(base).encode()).hexdigest()
    return *n, len(more), digest, _joined(sorted(base + more))


def scan_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id, n_assign, n_access, n_hex, n_entropy, base_sha256, spans``: one row per row of ``docs``.

    ``spans`` lists every finding as ``kind:start:end`` in code points, end
    exclusive, by start and then kind. ``base_sha256`` is the SHA-256 of the same
    list of the pattern findings alone. A null or empty text has no findings and
    an empty list; repeated rows and null ids give their own rows. Texts of any
    length are scanned whole, each in time linear in its length.
    """
    fields = "n_assign BIGINT, n_access BIGINT, n_hex BIGINT, n_entropy BIGINT, base_sha256 STRING, spans STRING"
    return map_texts(docs, id_col, text_col, fields, lambda: scan_text)
