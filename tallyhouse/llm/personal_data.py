"""Personal data in texts: patterns, and a conditional random field over word shapes.

The patterns find well-formed addresses and numbers.  A linear-chain CRF, fitted
on a small labelled table (``labelled_lines``), tags the words of every line and
adds data that is written in other ways.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.executors import ship_by_value
from tallyhouse.llm import crf
from tallyhouse.llm.labelled_lines import labelled_lines
from tallyhouse.sources.tables import read_table

KINDS = ("email", "ip", "card", "phone")
ROUNDS = 40
ship_by_value(__name__)
ship_by_value(crf.__name__)

_HOST = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_LINE = re.compile(r"[^\n]+")


def _passes_luhn(digits: str) -> bool:
    doubled = (int(digit) * 2 for digit in digits[-2::-2])
    return (sum(map(int, digits[-1::-2])) + sum(value - 9 * (value > 9) for value in doubled)) % 10 == 0


def pattern_spans(text: str) -> Iterator[tuple[str, int, int]]:
    """(kind, start, end) of well-formed data, leftmost and without overlaps per kind, by kind and start."""
    end = 0
    for host in _HOST.finditer(text):
        start = host.start()
        while start > end and text[start - 1] in _LOCAL:
            start -= 1
        if start < host.start():
            end = host.end()
            yield "email", start, end
    for match in _IP.finditer(text):
        if all(len(part) <= 3 and int(part or 0) <= 255 for part in (piece.lstrip("0") for piece in match[0].split("."))):
            yield "ip", *match.span()
    for match in _CARD.finditer(text):
        digits = match[0].replace(" ", "").replace("-", "")
        if 13 <= len(digits) <= 19 and _passes_luhn(digits):
            yield "card", *match.span()
    for match in _PHONE.finditer(text):
        if 9 <= sum(map(str.isdigit, match[0])) <= 15:
            yield "phone", *match.span()


def _is_plausible(kind: str, value: str) -> bool:
    """Whether added data can be what it was tagged as: card numbers must have the right length and check digit."""
    digits = re.sub("[^0-9]", "", value)
    return kind != "card" or (13 <= len(digits) <= 19 and _passes_luhn(digits))


def fit_tagger() -> crf.Weights:
    """The CRF fitted on the labelled table; takes a few seconds, always with the same result."""
    lines, labels = [], []
    for line, kind, start, end in labelled_lines():
        value = 0 if kind is None else 1 + KINDS.index(kind)
        lines.append(line)
        labels.append([value if word.start() < end and start < word.end() else 0 for word in crf.WORD.finditer(line)])
    return crf.fit(lines, labels, 1 + len(KINDS), rounds=ROUNDS)


def _tagger(weights: crf.Weights):
    """The UDF that lists a text's data."""

    @F.pandas_udf("n_email bigint, n_ip bigint, n_card bigint, n_phone bigint, base_sha256 string, spans string")
    def tag(texts: pd.Series) -> pd.DataFrame:
        texts = [text or "" for text in texts]
        places = [(at, line.start(), line[0]) for at, text in enumerate(texts) for line in _LINE.finditer(text)]
        added: dict[int, list[tuple[str, int, int]]] = {}
        for (at, offset, _), found in zip(places, crf.tag([line for _, _, line in places], weights)):
            if found:
                added.setdefault(at, []).extend((KINDS[label - 1], offset + start, offset + end) for label, start, end in found)
        rows = []
        for at, text in enumerate(texts):
            base = list(pattern_spans(text))
            new = [
                (kind, start, end)
                for kind, start, end in added.get(at, ())
                if _is_plausible(kind, text[start:end]) and not any(a < end and start < b for _, a, b in base)
            ]
            listed = [",".join(f"{kind}:{start}:{end}" for kind, start, end in spans) for spans in (base, sorted(base + new, key=lambda span: (KINDS.index(span[0]), span[1])))]
            kinds = [kind for kind, _, _ in base]
            rows.append((*map(kinds.count, KINDS), hashlib.sha256(listed[0].encode()).hexdigest(), listed[1]))
        return pd.DataFrame(rows, columns=[*(f"n_{kind}" for kind in KINDS), "base_sha256", "spans"])

    return tag


def find_personal_data(docs: DataFrame, weights: crf.Weights) -> DataFrame:
    """Personal data per row of (doc_id, text): counts of well-formed data, their digest, and all spans.

    Spans read kind:start:end in code points.  NULL and empty texts hold none.
    """
    return docs.select("doc_id", _tagger(weights)("text").alias("found")).select("doc_id", "found.*")


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """The personal data of every document."""
    return find_personal_data(read_table(spark, data_dir, "documents"), fit_tagger())
