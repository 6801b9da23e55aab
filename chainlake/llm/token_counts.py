"""Attribute the tokens of whole documents to their sections."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark.sql import DataFrame, SparkSession

from chainlake.llm.encoding import tokenizer_file
from chainlake.llm.tables import read
from chainlake.llm.words import slices

BYTE_VOCABULARY = "byte_bpe_50k.tiktoken"
#: How the byte-level vocabulary splits a text before merging.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

#: Runs of blanks that are set apart before the pattern splits the rest.
BLANK = r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
LONG_BLANKS = re.compile(BLANK + "{10000,}")

RULES = ("start", "end", "most")


def attribute(token_ends: np.ndarray, section_ends: np.ndarray, rule: str) -> np.ndarray:
    """The section of each token; both inputs are rising end positions in bytes.

    A token that crosses boundaries goes to the section of its first byte
    (``start``), of its last byte (``end``) or to the one that holds most of
    it, the earliest of equals (``most``).
    """
    starts = np.concatenate(([0], token_ends[:-1]))
    first = np.searchsorted(section_ends, starts, "right")
    last = np.searchsorted(section_ends, token_ends, "left")
    if rule == "start":
        return first
    if rule == "end":
        return last
    chosen = first.copy()
    section_starts = np.concatenate(([0], section_ends[:-1]))
    for i in np.flatnonzero(first != last):
        inside = np.arange(first[i], last[i] + 1)
        held = np.minimum(section_ends[inside], token_ends[i]) - np.maximum(section_starts[inside], starts[i])
        chosen[i] = inside[held.argmax()]
    return chosen


def encoded(encoding: tiktoken.Encoding, text: str) -> np.ndarray:
    """Token ids of a whole text.

    The split pattern can't match very long runs of blanks.  It takes a run
    without the last blank before a word as one piece, so such runs are
    encoded as that piece by themselves and the tokens stay the same.
    """
    parts, start = [], 0
    for run in LONG_BLANKS.finditer(text):
        end = run.end() - (run.end() < len(text))
        parts += [encoding.encode_to_numpy(text[start:run.start()], disallowed_special=()),
                  np.array(encoding._encode_single_piece(text[run.start():end]), np.uint32)]
        start = end
    return np.concatenate([*parts, encoding.encode_to_numpy(text[start:], disallowed_special=())])


def _count(file: bytes, rule: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file.splitlines())}
        encoding = tiktoken.Encoding("bytes", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        length = np.zeros(max(ranks.values()) + 1, np.int64)
        for token, rank in ranks.items():
            length[rank] = len(token)
        for batch, texts in slices(batches):
            owner, columns = [], ([], [], [], [], [])
            for i, text in enumerate(texts):
                if not text:
                    continue
                token_ends = np.cumsum(length[encoded(encoding, text.decode())])
                breaks = np.flatnonzero(np.frombuffer(text, np.uint8) == 10) + 1
                section_ends = breaks if len(breaks) and breaks[-1] == len(text) else np.append(breaks, len(text))
                section = attribute(token_ends, section_ends, rule)
                crossing = np.searchsorted(section_ends, token_ends, "left") != np.searchsorted(
                    section_ends, np.concatenate(([0], token_ends[:-1])), "right")
                n = len(section_ends)
                owner.append(np.full(n, i))
                for column, values in zip(columns, (
                        np.arange(n), np.concatenate(([0], section_ends[:-1])), section_ends,
                        np.bincount(section, minlength=n), np.bincount(section[crossing], minlength=n))):
                    column.append(values)
            flat = [np.concatenate([np.zeros(0, np.int64), *c]) for c in (owner, *columns)]
            names = ("section", "start", "end", "tokens", "crossing")
            yield pa.record_batch({"doc_id": batch.column("doc_id").take(pa.array(flat[0], pa.int64())),
                                   **{name: pa.array(values, pa.int64()) for name, values in zip(names, flat[1:])}})

    return run


def section_tokens(docs: DataFrame, rule: str = "most", file: bytes | None = None) -> DataFrame:
    """``doc_id, section, start, end, tokens, crossing`` for each line of each document.

    Every document is encoded once as a whole, so the sections' ``tokens`` add
    up to its length.  ``start`` and ``end`` are UTF-8 bytes, the line break
    included; ``crossing`` counts the tokens that reach into another section
    and fell to this one by ``rule``.  A null or empty text has no sections;
    repeated rows are counted each.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {', '.join(RULES)}")
    source = docs.select("doc_id", "text")
    kind = source.schema["doc_id"].dataType.simpleString()
    return source.mapInArrow(_count(file or tokenizer_file(name=BYTE_VOCABULARY), rule),
                             f"doc_id {kind}, section long, start long, end long, tokens long, crossing long")


def document_section_tokens(spark: SparkSession, root: str) -> DataFrame:
    """Tokens of every line of every document."""
    return section_tokens(read(spark, root, "documents"))
