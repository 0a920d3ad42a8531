"""URL filter with pattern rules behind a token index.

A rule is a regular expression together with the literal tokens that every URL
it matches must hold. Each rule is filed under its rarest token, as counted over
the URLs themselves. A URL looks up its own tokens and runs only the rules filed
there, so the cost per URL hardly depends on the number of rules.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartlens.llm.texts import map_texts

_TOKEN = re.compile(rb"[a-z0-9]+")


class Rule(NamedTuple):
    """``pattern`` runs on host and path written together; ``site`` rules outrank the others, the longest first."""

    name: str
    verdict: str
    pattern: bytes
    tokens: tuple[bytes, ...]
    site: bool


def site_rule(name: str, verdict: str) -> Rule:
    """A rule for a host, its subdomains and all paths that begin as written, such as ``example.com/en/``."""
    text = name.encode()
    tokens = _TOKEN.findall(text)
    if tokens and text.endswith(tokens[-1]):  # the URL's path may go on within the last token
        tokens.pop()
    return Rule(name, verdict, rb"(?:[^/]*\.)?" + re.escape(text), tuple(tokens), True)


def host_word_rule(word: str, verdict: str = "block") -> Rule:
    """A rule for hosts that hold a word between dots, hyphens or their ends."""
    text = word.encode()
    pattern = rb"(?:[^/]*[.-])?" + re.escape(text) + rb"(?:[.:-]|/|$)"
    return Rule(word, verdict, pattern, tuple(_TOKEN.findall(text)), False)


# Words in host names of link farms and of adult, gambling and counterfeit drug sites.
BLOCKED_HOST_WORDS = (
    "spam", "pills", "viagra", "cialis", "casino", "poker", "betting", "porn", "xxx", "sex", "escort", "warez", "malware",
    "phishing",
)


def split_url(url: bytes) -> tuple[bytes, bytes]:
    """Host (A-Z lower-cased) and path of a URL; both empty without ``://``."""
    _, scheme, rest = url.partition(b"://")
    if not scheme:
        return b"", b""
    rest = re.split(rb"[?#]", rest, maxsplit=1)[0]
    host, slash, path = rest.partition(b"/")
    return host.lower(), slash + path


def _counter(wanted: frozenset[bytes]) -> Callable:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[bytes] = Counter()
        for batch in batches:
            for url in batch.column(0).to_pylist():
                seen.update(wanted.intersection(_TOKEN.findall(b"".join(split_url(url or b"")))))
        yield pa.RecordBatch.from_arrays(
            [pa.array([t.decode() for t in seen], pa.string()), pa.array(seen.values(), pa.int64())], ["token", "urls"]
        )

    return run


def token_counts(pages: DataFrame, url_col: str, rules: list[Rule]) -> dict[bytes, int]:
    """Number of URLs with each token of the rules; at most one entry per rule token reaches the driver."""
    wanted = frozenset(t for r in rules for t in r.tokens)
    counted = pages.select(F.col(url_col).cast("binary")).mapInArrow(_counter(wanted), "token STRING, urls BIGINT")
    return {r.token.encode(): r.n for r in counted.groupBy("token").agg(F.sum("urls").alias("n")).collect()}


class RuleIndex:
    """Rules by their rarest token; rules without a token are tried on every URL."""

    def __init__(self, rules: list[Rule], counts: dict[bytes, int]):
        self.by_token: dict[bytes, list[Rule]] = {}
        for rule in rules:
            rarest = min(rule.tokens, key=lambda t: (counts.get(t, 0), t), default=b"")
            self.by_token.setdefault(rarest, []).append(rule)

    def judge(self, url: bytes) -> tuple[str, str, str | None, str, str | None]:
        """Host, path, deciding site rule, verdict and deciding word of a URL."""
        host, path = split_url(url)
        whole = host + path
        fits = [
            rule
            for token in {b"", *_TOKEN.findall(whole)}
            for rule in self.by_token.get(token, ())
            if re.match(rule.pattern, whole)
        ]
        site = max((r for r in fits if r.site), key=lambda r: (len(r.name), r.name), default=None)
        word = min((r for r in fits if not r.site), key=lambda r: r.name, default=None)
        verdict = site.verdict if site else word.verdict if word else "allow"
        text = (host.decode("utf-8", "replace"), path.decode("utf-8", "replace"))
        return *text, site and site.name, verdict, word and word.name


def filter_urls(pages: DataFrame, rules: list[Rule], id_col: str = "page_id", url_col: str = "url") -> DataFrame:
    """``id, host, path, rule, verdict, word``: one row per row of ``pages``.

    The longest site rule that fits decides; ``rule`` is its text. Without one,
    ``rule`` is null and a host with a blocked word is blocked; anything else is
    allowed. A null URL or one without ``://`` has an empty host and path and is
    allowed. Repeated rows and null ids give their own rows. Every task gets the
    rules, which the caller holds in memory.
    """
    index = RuleIndex(rules, token_counts(pages, url_col, rules))
    fields = "host STRING, path STRING, rule STRING, verdict STRING, word STRING"
    return map_texts(pages, id_col, url_col, fields, lambda: index.judge)
