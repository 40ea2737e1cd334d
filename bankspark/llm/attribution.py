"""How many tokens each section of a document takes up.

A document is encoded once, as a whole, since tokens depend on what surrounds
them. The bytes that each token stands for are then matched with the bytes of
the sections. A token that crosses a boundary goes to the section that holds
most of it, or to the one it starts in.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.llm.tokens import BytePairTokenizer, worker_tokenizer

RULES = ("most", "start")


def section_tokens(tokenizer: BytePairTokenizer, sections: list[str], separator: str, rule: str) -> np.ndarray:
    """Tokens of each section of the joined text. A separator belongs to the section before it."""
    ids = tokenizer.encode(separator.join(sections))
    sizes = np.array([len(s.encode()) for s in sections], np.int64)
    sizes[:-1] += len(separator.encode())
    ends = np.cumsum(sizes)
    token_ends = np.cumsum(tokenizer.token_bytes[ids])
    token_starts = token_ends - tokenizer.token_bytes[ids]
    first, last = np.searchsorted(ends, token_starts, "right"), np.searchsorted(ends, token_ends - 1, "right")
    if rule == "most":
        for t in np.flatnonzero(first != last):
            inside = np.arange(first[t], last[t] + 1)
            held = np.minimum(ends[inside], token_ends[t]) - np.maximum(ends[inside] - sizes[inside], token_starts[t])
            first[t] = inside[np.argmax(held)]
    return np.bincount(first, minlength=len(sections))


def attribute_tokens(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", sections_col: str = "sections",
                     separator: str = "\n", rule: str = "most") -> DataFrame:
    """(doc_id, section, tokens) of every section, numbered from 0.

    ``sections_col`` is an array of texts: the fields or sections of a document,
    which is their text joined by ``separator``. ``rule`` says where a token goes
    that crosses a boundary: ``most``, the section with most of its bytes (the
    first of equals), or ``start``. The counts of a document add up to its
    tokens. Null sections are empty; a null or empty array gives no row.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_file)
        for batch in batches:
            counts = [section_tokens(tokenizer, [s or "" for s in x.as_py()], separator, rule) for x in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.list_(pa.int64()))],
                                             ["doc_id", "tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col), F.col(sections_col).cast("array<string>")).where(F.size(sections_col) > 0)
            .mapInArrow(count, f"doc_id {kind}, tokens array<bigint>")
            .select("doc_id", F.posexplode("tokens").alias("section", "tokens")))
