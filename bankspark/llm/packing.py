"""Packing documents into training sequences of several context sizes.

Every document becomes its token ids and an end id. Whole windows of the
largest context are cut off long documents; what is left, and every shorter
document, goes to the tier of the smallest context that holds it. Tiers are
packed from the longest down: a window starts with the longest piece of its
tier, and shorter tiers fill its gap, with whole pieces as long as one fits
and then with a cut. Every window comes out full, so nothing is padded.

Each task packs its own documents and holds one block of pieces at a time, so
memory does not grow with the table, and a repeated task gives the same rows.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterator

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.llm.tokens import worker_tokenizer

SCHEMA = ("doc_id long, start long, length long, ids binary, doc_tokens long, sequence_id long, "
          "offset long, sequence_tokens long, step_id long")


class TierPacker:
    """Packs pieces (length, order, doc_id, start, ids, doc_tokens) into full windows.

    ``contexts``: window lengths in tokens, powers of two. ``first_id``: the
    smallest sequence and step id of this packer. ``step_tokens``: tokens of one
    step, which holds windows of one length only, so that all steps weigh alike.
    """

    def __init__(self, contexts: tuple[int, ...], first_id: int, step_tokens: int):
        self.contexts = sorted(contexts, reverse=True)
        self.tiers: dict[int, list[tuple]] = {c: [] for c in self.contexts}
        self.windows = dict.fromkeys(self.contexts, 0)
        self.step_tokens = step_tokens
        self.first_id, self.sequences, self.order, self.held = first_id, 0, 0, 0
        self.rows: list[tuple] = []

    def add(self, doc_id, ids: bytes) -> None:
        total, top = len(ids) // 4, self.contexts[0]
        whole = total - total % top
        for start in range(0, whole, top):
            self._emit([(top, 0, doc_id, start, ids[4 * start:4 * (start + top)], total)], top)
        if whole < total:
            self._keep(doc_id, whole, ids[4 * whole:], total)

    def _keep(self, doc_id, start: int, ids: bytes, total: int) -> None:
        length = len(ids) // 4
        tier = min(c for c in self.contexts if c >= length)
        self.order += 1
        insort(self.tiers[tier], (length, self.order, doc_id, start, ids, total))
        self.held += length

    def _fill(self, context: int) -> list[tuple]:
        """Take pieces for one window; they fall short of it only when no shorter piece is left."""
        piece = self.tiers[context].pop()
        window, gap = [piece], context - piece[0]
        below = [self.tiers[c] for c in self.contexts if c <= context]
        while gap:
            fits = next((t for t in below if t and t[0][0] <= gap), None)
            if fits is not None:
                piece = fits.pop(bisect_right(fits, gap, key=lambda p: p[0]) - 1)
            elif source := next((t for t in reversed(below) if t), None):
                _, order, doc_id, start, ids, total = source.pop(0)
                self.held -= len(ids) // 4
                self._keep(doc_id, start + gap, ids[4 * gap:], total)
                self.held += gap
                piece = (gap, order, doc_id, start, ids[:4 * gap], total)
            else:
                break
            window.append(piece)
            gap -= piece[0]
        self.held -= context - gap
        return window

    def pack(self, last: bool = False) -> None:
        """Pack all held pieces. What fills no window waits for more, or is cut at powers of two if ``last``."""
        rest = []
        for context in self.contexts:
            while self.tiers[context]:
                window = self._fill(context)
                if sum(p[0] for p in window) == context:
                    self._emit(window, context)
                else:
                    rest += window
        if not last:
            for _, _, doc_id, start, ids, total in rest:
                self._keep(doc_id, start, ids, total)
            return
        left = sum(p[0] for p in rest)
        while left:
            size, window = min(1 << left.bit_length() - 1, self.contexts[0]), []
            left -= size
            need = size
            while need:
                length, order, doc_id, start, ids, total = rest.pop(0)
                if length > need:
                    rest.insert(0, (length - need, order, doc_id, start + need, ids[4 * need:], total))
                    length, ids = need, ids[:4 * need]
                window.append((length, order, doc_id, start, ids, total))
                need -= length
            self._emit(window, size)

    def _emit(self, window: list[tuple], size: int) -> None:
        done = self.windows[size] = self.windows.get(size, 0) + 1
        step = self.first_id + (size.bit_length() << 32) + (done - 1) * size // self.step_tokens
        offset = 0
        for length, _, doc_id, start, ids, total in window:
            self.rows.append((doc_id, start, length, ids, total, self.first_id + self.sequences, offset, size, step))
            offset += length
        self.sequences += 1


def pack_documents(docs: DataFrame, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text",
                   contexts: tuple[int, ...] = (2048, 1024, 512, 256), end_id: int = 1,
                   step_tokens: int = 65_536, block_tokens: int = 1 << 18) -> DataFrame:
    """Pack all documents into full sequences of the given context sizes.

    Returns one row per piece of a document: where it starts in its document,
    its length and ids (little-endian unsigned 32-bit), the document's tokens
    with the end id, its sequence and offset there, the sequence's length, and
    the step the sequence belongs to. All steps but the last of each length have
    ``step_tokens`` tokens. The last few pieces of a task form sequences of
    smaller powers of two.

    A null or empty text is a document of the end id alone. Repeated rows are
    packed as often as they occur. An empty table gives no rows. Other columns
    of ``docs`` are not read.
    """
    end = int(end_id).to_bytes(4, "little")

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = worker_tokenizer(tokenizer_file)
        packer = TierPacker(contexts, TaskContext.get().partitionId() << 40, step_tokens)

        def ready() -> Iterator[pa.RecordBatch]:
            rows, packer.rows = packer.rows, []
            if rows:
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, pa.binary() if i == 3 else pa.int64()) for i, c in enumerate(zip(*rows))],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset",
                     "sequence_tokens", "step_id"])

        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                packer.add(doc_id, tokenizer.encode(text.as_py() or "").tobytes() + end)
                if packer.held >= block_tokens:
                    packer.pack()
                if len(packer.rows) >= 2_000:
                    yield from ready()
        packer.pack(last=True)
        yield from ready()

    return docs.select(F.col(id_col).cast("long"), F.col(text_col).cast("string")).mapInArrow(pack, SCHEMA)
