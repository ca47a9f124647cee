"""Secrets in text: known shapes, and random strings that a tokenizer can't shorten."""

from __future__ import annotations

import base64
import re
from functools import cached_property

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .words import text_blocks

ASSIGN = re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A)
# A run of these characters is taken whole, so a least length selects the same spans as a later test.
ACCESS = re.compile(r"AKIA[A-Z0-9]{16,}")
HEX = re.compile(r"[0-9a-f]{24,}")
KINDS = ("assign", "access", "hex", "random")

CANDIDATE = re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}")
# A path or key name before a secret looks like part of it, so parts are tested as well, longer ones first.
PARTS = [re.compile(p) for p in (".+", "[^/=]{20,}", "[^/=_-]{20,}")]
# Lengths in hex digits of MD5, SHA-1, SHA-224, SHA-256, SHA-384 and SHA-512, and the form of a UUID.
DIGEST = re.compile(r"(?i)([0-9a-f]{32}|[0-9a-f]{40}|[0-9a-f]{56}|[0-9a-f]{64}|[0-9a-f]{96}|[0-9a-f]{128}"
                    r"|[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12})")
# A part of a name, path or date: a word, a number, a word with a number behind it, or words in camel case.
# From 20 characters on, only the vocabulary tells names from random letters.
NAME_PART = re.compile(r"(?!.{20})(?:[A-Z]?[a-z]*[0-9]{0,4}|[A-Z]+[0-9]{0,4}|[0-9]+|[A-Z]?[a-z]{2,}([A-Z][a-z]{2,})+)")
# How the vocabulary's text was split before its tokens were merged.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


class TokenEfficiency:
    """Characters per token under a vocabulary file of ranks; ordinary words reach four and more."""

    def __init__(self, ranks_file: str):
        self.ranks_file = ranks_file

    def __getstate__(self):
        return {"ranks_file": self.ranks_file}

    @cached_property
    def encoding(self):
        import tiktoken
        with open(self.ranks_file, "rb") as f:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
        return tiktoken.Encoding("ranks", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __call__(self, text: str) -> float:
        return len(text) / len(self.encoding.encode_ordinary(text))


def find(text: str, efficiency: TokenEfficiency, least: float) -> list[tuple[str, int, int]]:
    """(kind, start, end) of each secret by start, then kind; positions are code points."""
    spans = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 6]
    spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    known = list(spans)
    for m in CANDIDATE.finditer(text):
        found = []
        for part in (p for pattern in PARTS for p in pattern.finditer(text, *m.span())):
            if (_random(part[0], efficiency, least)
                    and not any(a < part.end() and part.start() < b for _, a, b in found + known)):
                found.append(("random", *part.span()))
        spans += found
    return sorted(spans, key=lambda s: (s[1], KINDS.index(s[0])))


def _random(word: str, efficiency: TokenEfficiency, least: float) -> bool:
    return not DIGEST.fullmatch(word) and not _identifier(word) and efficiency(word) < least


def _identifier(word: str) -> bool:
    return all(map(NAME_PART.fullmatch, re.split("[-_/+=]+", word)))


def scan(docs: DataFrame, ranks_file: str, least_efficiency: float = 2.2) -> DataFrame:
    """All columns of ``docs`` and ``secrets``, an array of (kind, start, end) of every whole text.

    A null or empty text has none.  Random strings are runs of 20 and more characters,
    or parts of that length between ``/``, ``=``, ``_`` and ``-``, of under ``least_efficiency`` characters
    a token; digests, UUIDs and names are left out.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenEfficiency(ranks_file))

    @F.pandas_udf("array<struct<kind: string, start: long, end: long>>")
    def secrets(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in find(t, shared.value, least_efficiency)]
                          for part in text_blocks([pd.DataFrame({"text": texts})]) for t in part["text"]], dtype=object)

    return docs.withColumn("secrets", secrets("text"))


def redact(docs: DataFrame, ranks_file: str, mark: str = "[SECRET]", least_efficiency: float = 2.2) -> DataFrame:
    """``docs`` with each secret in ``text`` replaced by ``mark``; overlapping ones by a single mark.

    Checksums standing alone, which are no secrets, stay.  A null text stays null.
    """
    shared = docs.sparkSession.sparkContext.broadcast(TokenEfficiency(ranks_file))

    @F.pandas_udf("string")
    def clean(texts: pd.Series) -> pd.Series:
        return pd.Series([None if t is None else without(t, [
            s for s in find(t, shared.value, least_efficiency) if s[0] != "hex" or not DIGEST.fullmatch(t, *s[1:])], mark)
            for t in texts], dtype=object)

    return docs.withColumn("text", clean("text"))


def without(text: str, spans: list[tuple[str, int, int]], mark: str) -> str:
    out, done = [], 0
    for _, start, end in spans:
        if start >= done:
            out += [text[done:start], mark]
        done = max(done, end)
    return "".join(out) + text[done:]
