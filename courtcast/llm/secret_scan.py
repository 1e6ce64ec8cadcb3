"""Scan for credentials with a trigram index in front of the patterns.

Each rule states a pattern. From its parsed form the scanner derives which trigrams any
match must contain, as a Boolean query (an AND of ORs). A batch of texts is indexed by
those trigrams; only texts that satisfy a rule's query are searched with its pattern. A
rule without mandatory trigrams is searched in every text.

Spans are code-point offsets of whole matches, leftmost and non-overlapping per kind. A
null or empty text has none.
"""

from __future__ import annotations

import re
import re._constants as parsed
import re._parser as parser
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MOST_ALTERNATIVES = 64
BLOCK_BYTES = 1 << 20  # the trigram codes of a block take many times its size


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` count when ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


# A private key in PEM form: all up to its END line, in whatever way its lines are broken or
# quoted, unless three plain words in a row show that prose lies between. Otherwise, header fields, long base64 lines and a last shorter one.
_GAP = r"""(?:[\s"',;>#*|]|\\+[nrt])"""
_PROSE = r"(?<![A-Za-z0-9+/])(?:[a-z]{1,15}[\s,.;:]+){3}"
PRIVATE_KEY = (
    r"-----BEGIN [A-Z ]*PRIVATE KEY-----"
    rf"(?:(?:(?!{_PROSE})[^-]|-(?!----))*-----END [A-Z ]*PRIVATE KEY-----"
    rf"|(?:{_GAP}+(?:Proc-Type|DEK-Info):\x20*[A-Za-z0-9,-]+)*(?:{_GAP}+[A-Za-z0-9+/=]{{24,}})+"
    rf"(?:{_GAP}+[A-Za-z0-9+/]{{1,23}}(?:=+|(?=[\s\\\"']*(?:[\n\\\"']|\Z))))?)?")

RULES = (
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]+", 0, 32),
    Rule("private_key", PRIVATE_KEY),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{10,}\.eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]+"),
    Rule("url_login", r"[a-z][a-z0-9+.-]{0,30}://[^\s/:@]+:[^\s/:@]+@[^\s/]+"),
)


def required_trigrams(pattern: str) -> list[set[bytes]] | None:
    """Sets of lower-case trigrams; every match holds one trigram of each set. None: no such set.

    Runs of fixed characters and small classes or alternations are expanded to the strings
    they allow. The trigrams of a run's longest expansion form the query.
    """
    query: list[set[bytes]] = []
    flush = lambda runs: query.extend(_trigram_sets(runs))

    def strings(items) -> set[str] | None:
        """All strings that ``items`` can match, or None if there are too many."""
        found = {""}
        for op, value in items:
            if op is parsed.LITERAL:
                more = {_lower(chr(value))}
            elif op is parsed.IN and all(o is parsed.LITERAL for o, _ in value):
                more = {_lower(chr(v)) for _, v in value}
            elif op is parsed.SUBPATTERN:
                more = strings(value[3])
            elif op is parsed.BRANCH:
                branches = [strings(b) for b in value[1]]
                more = None if None in branches else set().union(*branches)
            elif op is parsed.MAX_REPEAT and value[1] <= 2:
                times = [strings(list(value[2]) * n) for n in range(value[0], value[1] + 1)]
                more = None if None in times else set().union(*times)
            else:
                more = None
            if more is None or len(found) * len(more) > MOST_ALTERNATIVES:
                return None
            found = {a + b for a in found for b in more}
        return found

    def walk(items) -> None:
        run = {""}
        for item in items:
            more = strings([item])
            if more is not None and len(run) * len(more) <= MOST_ALTERNATIVES:
                run = {a + b for a in run for b in more}
                continue
            flush(run)
            run = more or {""}
            op, value = item
            if more is None and op is parsed.SUBPATTERN:
                walk(value[3])
            elif more is None and op is parsed.MAX_REPEAT and value[0] > 0:
                walk(value[2])
        flush(run)

    walk(parser.parse(pattern))
    return query or None


def _lower(char: str) -> str:
    return char.lower() if char.isascii() else char


def _trigram_sets(run: set[str]) -> list[set[bytes]]:
    """An AND of ORs that holds for any text with one of the strings: one trigram of each, by place."""
    coded = [s.encode("utf-8") for s in run]
    places = min(map(len, coded)) - 2
    return [{s[i:i + 3] for s in coded} for i in range(max(places, 0))]


class Scanner:
    """Compiled rules with their trigram queries."""

    def __init__(self, rules: tuple[Rule, ...] = RULES):
        self.rules = [(r, re.compile(r.pattern, re.ASCII), required_trigrams(r.pattern)) for r in rules]
        wanted = sorted({t for _, _, query in self.rules for group in query or () for t in group})
        self.column = {t: i for i, t in enumerate(wanted)}
        self.codes = np.array([int.from_bytes(t, "big") for t in wanted], np.uint32)
        self.listed = np.zeros(1 << 16, bool)  # by a hash of the trigram, to pass over most places quickly
        self.listed[self._slot(self.codes)] = True

    @staticmethod
    def _slot(codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint32(0x9E3779B1)) >> np.uint32(16)

    def index(self, texts: list[bytes]) -> np.ndarray:
        """Postings of a block: ``[i, t]`` is true where text i holds the t-th wanted trigram."""
        postings = np.zeros((len(texts), len(self.codes)), bool)
        data = np.frombuffer(b"\n\n".join(texts).lower() + b"\n\n", np.uint8).astype(np.uint32)
        codes = data[:-2] << np.uint32(16) | data[1:-1] << np.uint32(8) | data[2:]
        at = np.flatnonzero(self.listed[self._slot(codes)])
        column = np.searchsorted(self.codes, codes[at]).clip(max=len(self.codes) - 1)
        exact = self.codes[column] == codes[at]
        starts = np.cumsum([0] + [len(t) + 2 for t in texts[:-1]])
        postings[np.searchsorted(starts, at[exact], "right") - 1, column[exact]] = True
        return postings

    def scan(self, texts: list[str]) -> Iterator[tuple[int, str, int, int]]:
        """(text number, kind, start, end) of every secret, rule by rule."""
        postings = self.index([t.encode("utf-8") for t in texts])
        for rule, pattern, query in self.rules:
            fits = np.ones(len(texts), bool)
            for group in query or ():
                fits &= postings[:, [self.column[t] for t in group]].any(1)
            for i in np.flatnonzero(fits):
                for match in pattern.finditer(texts[i]):
                    start, end = match.span(rule.group)
                    if end - start >= rule.least:
                        yield int(i), rule.kind, *match.span()


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Id and ``secrets`` of every row: array of (kind, start, end) by start, then rule order."""
    order = {rule.kind: i for i, rule in enumerate(rules)}
    kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            found: list[list[tuple]] = [[] for _ in range(batch.num_rows)]
            for first, texts in _blocks(batch.column(1)):
                for i, *span in scanner.scan(texts):
                    found[first + i].append(tuple(span))
            for spans in found:
                spans.sort(key=lambda s: (s[1], order[s[0]], s[2]))
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in own] for own in found]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(spans, kind)], [id_col, "secrets"])

    id_type = docs.schema[id_col].dataType.simpleString()
    return docs.select(id_col, text_col).mapInArrow(
        scan, f"`{id_col}` {id_type}, secrets array<struct<kind: string, start: long, end: long>>")


def _blocks(texts: pa.Array) -> Iterator[tuple[int, list[str]]]:
    first, size, block = 0, 0, []
    for i, text in enumerate(texts):
        block.append(text.as_py() or "")
        size += len(block[-1])
        if size >= BLOCK_BYTES or i == len(texts) - 1:
            yield first, block
            first, size, block = i + 1, 0, []


def mask_secrets(docs: DataFrame, text_col: str = "text", mask: str = "<secret>",
                 rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with every secret in ``text_col`` replaced; other columns and texts are unchanged."""
    names = docs.columns
    place = names.index(text_col)

    def clean(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(rules)
        for batch in batches:
            texts = batch.column(place).to_pylist()
            for first, block in _blocks(batch.column(place)):
                spans: dict[int, list[tuple[int, int]]] = {}
                for i, _, start, end in scanner.scan(block):
                    spans.setdefault(i, []).append((start, end))
                for i, own in spans.items():
                    texts[first + i] = _masked(block[i], sorted(own), mask)
            columns = list(batch.columns)
            columns[place] = pa.array(texts, columns[place].type)
            yield pa.RecordBatch.from_arrays(columns, batch.schema.names)

    return docs.mapInArrow(clean, docs.schema)


def _masked(text: str, spans: list[tuple[int, int]], mask: str) -> str:
    """``text`` with each run of overlapping spans replaced by one mask."""
    out, done = [], 0
    for start, end in spans:
        if start >= done:
            out += [text[done:start], mask]
        done = max(done, end)
    return "".join(out) + text[done:]
