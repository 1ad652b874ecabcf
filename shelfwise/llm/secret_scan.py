"""Secrets in texts: passwords, access keys, tokens and private keys, with their places.

All rules are compiled into one automaton that reads every byte once and points to
the short stretches with a match; only there do the rules' own expressions run, to
find the exact spans.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfwise.llm.automaton import Automaton, compile_patterns
from shelfwise.llm.texts import slices


@dataclass(frozen=True)
class Rule:
    """``sign`` is what the automaton looks for: it occurs in every span, and only ``TAIL`` characters follow it there.  ``span`` finds the leftmost spans that do not
    overlap; those whose ``group`` is shorter than ``least`` characters are dropped."""

    kind: str
    sign: bytes
    span: bytes
    group: int = 0
    least: int = 1


_ASSIGNMENT = rb"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
RULES = (
    Rule("assign", _ASSIGNMENT + rb"[A-Za-z0-9+/_.=-]{8}", _ASSIGNMENT + rb"([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", rb"AKIA[A-Z0-9]{12}", rb"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", rb"[0-9a-f]{32}", rb"[0-9a-f]+", 0, 32),
    Rule("private_key", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----", rb"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", rb"gh[opsur]_", rb"gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("chat", rb"xox[abprs]-", rb"xox[abprs]-[A-Za-z0-9-]+", 0, 15),
    Rule("maps", rb"AIza", rb"AIza[A-Za-z0-9_-]+", 0, 39),
    Rule("payment", rb"[rs]k_live_", rb"[rs]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("web_token", rb"eyJ[A-Za-z0-9_-]", rb"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+(?:\.[A-Za-z0-9_-]+)?", 0, 24),
)
BASE_KINDS = ("assign", "access", "hex")
# Text scanned side by side in one go.
SCAN_BYTES = 2 << 20
SPANS = "array<struct<kind:string,start:long,end:long>>"


# Characters with which a span can go on after its sign.
TAIL = b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_.=-"


@cache
def _automaton() -> Automaton:
    return compile_patterns([rule.sign for rule in RULES], TAIL)


_spans_of = [re.compile(rule.span) for rule in RULES]


def _characters(data: np.ndarray) -> int:
    return int(np.count_nonzero((data & 0xC0) != 0x80))


def find_spans(automaton: Automaton, texts: pa.Array) -> dict[int, list[tuple[int, int, int]]]:
    """Per row with secrets, sorted (start, rule number, end) in code points."""
    found: dict[int, list[tuple[int, int, int]]] = {}
    for part in slices(texts, SCAN_BYTES):
        for start, end, bits in zip(*automaton.scan(part.data, part.offsets), strict=True):
            row = int(np.searchsorted(part.offsets, start, "right")) - 1
            stretch = part.data[start:end].tobytes()
            before = None
            for number, rule in enumerate(RULES):
                if not int(bits) >> number & 1:
                    continue
                for match in _spans_of[number].finditer(stretch):
                    if len(match[rule.group]) < rule.least:
                        continue
                    if before is None:
                        before = _characters(part.data[part.offsets[row] : start])
                    first = before + len(stretch[: match.start()].decode())
                    found.setdefault(part.first + row, []).append((first, number, first + len(match[0].decode())))
    for spans in found.values():
        spans.sort()
    return found


def secrets(text: str | Column) -> Column:
    """All secret spans of a text, by start and then in rule order; empty for a null text."""
    automaton = _automaton()

    def spans(texts: pa.Array) -> pa.Array:
        found = find_spans(automaton, texts)
        return pa.array(
            [[{"kind": RULES[n].kind, "start": a, "end": b} for a, n, b in found.get(row, ())] for row in range(len(texts))],
            pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())])),
        )

    return F.arrow_udf(spans, SPANS)(text)


def without_secrets(text: str | Column, mark: str = "[secret]") -> Column:
    """The text with every secret replaced by ``mark``; overlapping spans become one mark, and a null text stays null."""
    automaton = _automaton()

    def cleaned(texts: pa.Array) -> pa.Array:
        found = find_spans(automaton, texts)
        if not found:
            return texts
        result = texts.to_pylist()
        for row, spans in found.items():
            kept, at = [], 0
            for start, _, end in spans:
                if start >= at:
                    kept += [result[row][at:start], mark]
                at = max(at, end)
            result[row] = "".join([*kept, result[row][at:]])
        return pa.array(result, pa.string())

    return F.arrow_udf(cleaned, "string")(text)


def _listed(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secrets_of_documents(documents: DataFrame) -> DataFrame:
    """Every document with the number of spans of the three base kinds, a digest of these, and all spans as text.

    A null or empty text has none.  Offsets count code points; ends are exclusive.
    """
    spans = F.col("found")
    of_kinds = lambda *kinds: F.filter(spans, lambda s: s["kind"].isin(*kinds))
    count = {kind: F.size(of_kinds(kind)).cast("long") for kind in BASE_KINDS}
    return documents.select("doc_id", secrets("text").alias("found")).select(
        "doc_id", *[c.alias(f"n_{kind}") for kind, c in count.items()], F.sha2(_listed(of_kinds(*BASE_KINDS)), 256).alias("base_sha256"), _listed(spans).alias("spans")
    )
