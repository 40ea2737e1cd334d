"""Byte-pair encoding of texts of any length, and decoding.

A long text is cut in halves, and these again, until each part is short. Parts
are encoded by different tasks. Where two encoded neighbours meet, a growing
window around the join is encoded anew until it agrees with both sides:

- A window side that reaches a place where the vocabulary always splits texts,
  such as the end of a word, agrees from that place on.
- Within an unsplit run, such as a long word or a text without spaces, a side
  agrees when the window's outermost token is the one that stands there already.
  Byte-pair tokens are right as a whole exactly if each pair of neighbours is
  right on its own, so agreeing on one token joins both sequences.

The joined ids equal those of the whole text encoded at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.llm.tokens import worker_tokenizer

L, N, S = r"\p{L}", r"\p{N}", r"\p{White_Space}"
O = rf"[^{S}{L}{N}]"
#: Places where texts are split whatever stands further away.
SPLIT = regex.compile(rf"(?<={L})(?=\P{{L}})|(?<={N})(?=\P{{N}})|(?<={O})(?=[{S}{N}])|(?<={O}{O})(?={L})|(?<={S})(?={S}\P{{White_Space}})")
#: The characters next to a split that decide on it.
REACH = 2
#: Runs that are never split.
RUN = regex.compile(rf"{L}{{2,}}|{N}{{2,}}|{O}{{2,}}|{S}{{2,}}")


class TreeEncoder:
    """Encodes parts of a text and joins their ids."""

    def __init__(self, vocabulary_file: str):
        self.tokenizer = worker_tokenizer(vocabulary_file)
        added = {i: token.encode() for token, i in self.tokenizer.added.items()}
        #: The bytes of each id.
        self.pieces = [added.get(i) or (self.tokenizer.bpe.decode_single_token_bytes(i) if size else b"")
                       for i, size in enumerate(self.tokenizer.token_bytes.tolist())]
        longest_first = sorted(self.tokenizer.added, key=len, reverse=True)
        self.added = regex.compile(f"({'|'.join(map(regex.escape, longest_first)) or '(?!)'})")

    def encode(self, text: str) -> np.ndarray:
        return self.tokenizer.encode(text)

    def bytes_of(self, ids: np.ndarray) -> bytes:
        return b"".join(map(self.pieces.__getitem__, ids.tolist()))

    def parts(self, text: str, part_chars: int) -> Iterator[tuple[int, str]]:
        """(section, part) of a text. Added tokens are sections of their own, which no join crosses."""
        for section, body in enumerate(self.added.split(text)):
            count, added = 1, section % 2
            while not added and len(body) > count * part_chars:
                count *= 2
            for i in range(count):
                part = body[len(body) * i // count:len(body) * (i + 1) // count]
                if part:
                    yield section, part

    def _starts_inside_character(self, token: int) -> bool:
        return self.pieces[token][0] & 0xC0 == 0x80

    def join(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ids of two neighbouring parts as one text."""
        width = 8
        while True:
            a, b = max(0, len(left) - width), min(len(right), width)
            while a and self._starts_inside_character(left[a]):
                a -= 1
            while b < len(right) and self._starts_inside_character(right[b]):
                b += 1
            before, after = self.bytes_of(left[a:]).decode(), self.bytes_of(right[:b]).decode()
            text, edge = before + after, len(before)
            start, end = 0, len(text)
            for split in SPLIT.finditer(text):
                if split.start() <= edge - REACH:
                    start = split.start()
                elif split.start() >= edge + REACH:
                    end = split.start()
                    break
            new = self.encode(text[start:end])
            left_agrees = start or not a or new[0] == left[a] and RUN.fullmatch(before)
            right_agrees = end < len(text) or b == len(right) or new[-1] == right[b - 1] and RUN.fullmatch(after)
            if left_agrees and right_agrees:
                return np.concatenate((left[:a + self._tokens(left[a:], before[:start])], new,
                                       right[b - self._tokens(right[:b][::-1], text[end:]):]))
            width *= 2

    def _tokens(self, ids: np.ndarray, text: str) -> int:
        """How many of the ids, from the first on, make up the bytes of ``text``."""
        if not text:
            return 0
        sizes = np.cumsum(self.tokenizer.token_bytes[ids])
        return int(np.searchsorted(sizes, len(text.encode()))) + 1

    def join_all(self, parts: list[np.ndarray]) -> np.ndarray:
        """Join neighbours, then neighbours of the results, up to the whole text."""
        while len(parts) > 1:
            parts = [self.join(*parts[i:i + 2]) if i + 1 < len(parts) else parts[i] for i in range(0, len(parts), 2)]
        return parts[0]


@lru_cache(maxsize=2)
def worker_encoder(vocabulary_file: str) -> TreeEncoder:
    """The encoder of this worker process."""
    return TreeEncoder(vocabulary_file)


def encode_texts(docs: DataFrame, vocabulary_file: str, id_col: str = "doc_id", text_col: str = "text",
                 part_chars: int = 32_768) -> DataFrame:
    """(doc_id, ids) of every row; ids are little-endian unsigned 32-bit integers.

    Texts of more than ``part_chars`` characters are encoded in parts, which are
    spread over all tasks. Null and empty texts have no ids. Added tokens of the
    vocabulary, such as an end mark, count where a text holds them. Repeated rows
    are encoded as often as they occur. Other columns of ``docs`` are not read.
    """
    rows = docs.select(F.col(id_col).alias("doc_id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    kind = rows.schema["doc_id"].dataType.simpleString()
    is_long = F.length("text") > part_chars

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary_file)
        for batch in batches:
            ids = pa.array((encoder.encode(t.as_py()).tobytes() for t in batch["text"]), pa.binary())
            place = batch.schema.get_field_index("text")
            yield batch.set_column(place, "ids", ids) if batch.num_rows else batch.slice(0, 0).set_column(place, "ids", ids)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary_file)
        for batch in batches:
            for row, text in enumerate(batch["text"]):
                sections, parts = zip(*encoder.parts(text.as_py(), part_chars))
                same = pa.array([row] * len(parts))
                yield pa.RecordBatch.from_arrays(
                    [batch["row"].take(same), batch["doc_id"].take(same), pa.array(range(len(parts)), pa.int32()),
                     pa.array(sections, pa.int32()), pa.array(parts, pa.string())],
                    ["row", "doc_id", "place", "section", "text"])

    def join(parts: pa.Table) -> pa.Table:
        encoder = worker_encoder(vocabulary_file)
        sections: dict[int, list[np.ndarray]] = {}
        for part in parts.sort_by("place").select(["section", "ids"]).to_pylist():
            sections.setdefault(part["section"], []).append(np.frombuffer(part["ids"], "<u4"))
        ids = b"".join(encoder.join_all(section).tobytes() for section in sections.values())
        return pa.table([parts["doc_id"][:1].combine_chunks(), pa.array([ids], pa.binary())], ["doc_id", "ids"])

    short = rows.where(~is_long).mapInArrow(encode, f"doc_id {kind}, ids binary")
    parts = (rows.where(is_long).withColumn("row", F.monotonically_increasing_id())
             .mapInArrow(cut, f"row long, doc_id {kind}, place int, section int, text string")
             .repartition("row", "place")
             .mapInArrow(encode, f"row long, doc_id {kind}, place int, section int, ids binary"))
    return short.unionByName(parts.groupBy("row").applyInArrow(join, f"doc_id {kind}, ids binary"))


def decode_ids(encoded: DataFrame, vocabulary_file: str, ids_col: str = "ids", text_col: str = "text") -> DataFrame:
    """``encoded`` with the text of its ids, added tokens included.

    Bytes that are no UTF-8, as in a sequence cut within a character, become
    replacement characters. Null ids give a null text.
    """
    kept = [c for c in encoded.columns if c != text_col]
    schema = encoded.select(*kept, F.lit(None).cast("string").alias(text_col)).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = worker_encoder(vocabulary_file)
        for batch in batches:
            texts = [None if ids is None else encoder.bytes_of(np.frombuffer(ids, "<u4")).decode("utf-8", "replace")
                     for ids in (x.as_py() for x in batch[ids_col])]
            batch = batch.drop_columns([text_col]) if text_col in batch.schema.names else batch
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], [*batch.schema.names, text_col])

    return encoded.mapInArrow(decode, schema)
