"""Main text of web pages, by wrappers inferred for each host.

A wrapper is a union-free regular expression over the tags and texts that the
pages of a host share. It starts as the first page and is aligned with one page
after another: what only one side has becomes optional, what one side repeats
becomes a repeated group, and texts become slots. Each page is then matched with
the wrapper of its host, so that every text has a slot, and its main text is
picked slot by slot: the slots in its article or, where a page marks none, those
that are not mostly links on this page, without the texts that stay the same in a
slot from page to page.

Every task aligns its own pages, so that a host with many pages is shared out;
the partial wrappers of a host are then aligned in two more rounds.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterator
from difflib import SequenceMatcher
from functools import lru_cache
from hashlib import blake2b
from html import unescape

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from bankspark.llm.frames import materialise

_ATTRIBUTES = r"""(?:"[^"]*"|'[^']*'|[^'">])*+"""
_MARKUP = re.compile(
    rf"""<!--.*?(?:-->|\Z)
    |<(?P<raw>script|style|noscript|template|textarea|select|svg|iframe|object|title|button)\b{_ATTRIBUTES}>.*?(?:</(?P=raw)\s*>|\Z)
    |<(?P<end>/?)(?P<name>[a-z][\w:-]*)(?P<rest>{_ATTRIBUTES})>
    |<[!?/a-z][^>]*>""", re.S | re.I | re.X)
_HINTS = re.compile(r"""(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
#: Elements that hold other blocks, and those that hold text.
CONTAINERS = frozenset("html head body main article section div nav header footer aside form ul ol dl table thead tbody "
                       "tfoot tr figure fieldset details dialog menu blockquote".split())
TEXTS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd td th pre figcaption caption summary address legend hr".split())
#: Elements, and words in class, id or role, that mark what surrounds an article.
AROUND = frozenset("head nav footer aside form menu dialog".split())
AROUND_WORDS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments complementary consent "
    "contentinfo cookie cookies dialog disqus footer menu modal nav navbar navigation newsletter notice popup promo "
    "related reply replies search share sharing sidebar social sponsor sponsored subscribe toolbar".split())
#: Words of sections that readers write; they never hold the article, however long they are.
READERS_WORDS = frozenset("comment comments disqus reply replies".split())
#: Words that name the parts of a layout. Within an article, a name marks surroundings only if it says nothing else:
#: "related-posts" does, but "related-work" may be a chapter.
LAYOUT_WORDS = frozenset("area bar block box button buttons container content form footer header icons inline inner item "
                         "items links list module outer panel posts root section signup slot thread unit widget widgets "
                         "wrap wrapper".split())
ARTICLE = frozenset(("article", "main"))


@lru_cache(maxsize=20_000)
def _names_surroundings(element: str, attributes: str) -> bool:
    """Whether a class, id or role within an article is that of surroundings.

    Headings and sections have ids made from their titles, so these do not count.
    """
    for hint in _HINTS.finditer(attributes):
        if hint[0][:2].lower() == "id" and element in ("section", "h1", "h2", "h3", "h4", "h5", "h6"):
            continue
        for one in "".join(x or "" for x in hint.groups()).lower().split():
            words = set(re.findall("[a-z]+", one))
            if words & AROUND_WORDS and words <= AROUND_WORDS | LAYOUT_WORDS:
                return True
    return False


def read_blocks(html: str) -> tuple[tuple[str, ...], list[tuple[str, str, int]]]:
    """The page's tags with ``#`` for texts, and its text blocks (path, text, characters in links).

    A path names the open elements with their classes, and has ``!`` before those
    that surround an article. An element that looks like these but holds the
    article, such as a form around the whole page, has no such mark.
    """
    holders: set[int] = set()
    while True:
        tokens, blocks, holder = _read_blocks(html, holders)
        if holder is None:
            return tokens, blocks
        holders.add(holder)


def _read_blocks(html: str, holders: set[int]) -> tuple[tuple[str, ...], list[tuple[str, str, int]], int | None]:
    """Tags and text blocks, and the marked element that holds the article, if one does.

    Elements go by where their tags start; those in ``holders`` get no mark.
    """
    names: list[str] = []
    stack: list[str] = []
    tokens: list[str] = []
    blocks: list[tuple[str, str, int]] = []
    parts: list[str] = []
    linked, link_chars, at = 0, 0, 0
    #: Marked elements that are open: (depth, start, whether it may be the whole page's), and the unlinked text of
    #: each that was open, in all and in an article that it holds.
    marked: list[tuple[int, int, bool]] = []
    held: dict[tuple[int, int, bool], list[int]] = {}
    free, free_article, total = 0, False, 0

    def close_block() -> None:
        nonlocal link_chars, free, free_article, total
        text = " ".join(unescape("".join(parts)).split())
        if text:
            tokens.append("#")
            blocks.append(("/".join(stack), text, link_chars))
            size = max(0, len(text) - link_chars)
            total += size
            while marked and marked[-1][0] >= len(names):
                marked.pop()
            if marked:
                article = next((i for i, e in enumerate(names) if e in ARTICLE), -1)
                for element in marked:
                    sizes = held.setdefault(element, [0, 0])
                    sizes[0] += size
                    sizes[1] += size * (article > element[0])
            else:
                free += size
                free_article = free_article or not ARTICLE.isdisjoint(names)
        parts.clear()
        link_chars = 0

    for m in _MARKUP.finditer(html):
        if m.start() > at:
            parts.append(html[at:m.start()])
            link_chars += linked and m.start() - at
        at = m.end()
        name = (m["name"] or "").lower()
        if name == "a":
            linked = 0 if m["end"] else 1
        elif name == "br":
            parts.append(" ")
        elif name in CONTAINERS or name in TEXTS:
            close_block()
            if m["end"]:
                depth = next((i for i in range(len(names) - 1, -1, -1) if names[i] == name), None)
                if depth is not None:
                    tokens += [f"</{e}>" for e in reversed(stack[depth:])]
                    del names[depth:], stack[depth:]
                continue
            # A new block ends an open text element, and whatever is visible ends the head.
            while names and (names[-1] == "head" or names[-1] in TEXTS and not (
                    name in CONTAINERS and names[-1] in ("li", "dd", "td", "th"))):
                names.pop()
                tokens.append(f"</{stack.pop()}>")
            hints = re.findall("[a-z]+", " ".join("".join(h) for h in _HINTS.findall(m["rest"])).lower()) if m["rest"] else []
            if ARTICLE.isdisjoint(names):
                named = name not in ("html", "body", *ARTICLE) and not AROUND_WORDS.isdisjoint(hints)
            else:
                named = bool(hints) and name not in ARTICLE and _names_surroundings(name, m["rest"])
            around = name in AROUND or name == "header" and ARTICLE.isdisjoint(names) or named
            around = around and m.start() not in holders
            if name != "hr":
                while marked and marked[-1][0] >= len(names):
                    marked.pop()
                if around:
                    marked.append((len(names), m.start(), name == "form" or (
                        name not in AROUND and name != "header" and READERS_WORDS.isdisjoint(hints))))
                names.append(name)
                stack.append("!" * around + ".".join((name, *hints)))
                tokens.append(f"<{stack[-1]}>")
    parts.append(html[at:])
    close_block()
    found = [] if free_article else [
        (article > free, size, -start) for (_, start, whole), (size, article) in held.items()
        if article > free or whole and 2 * size > total]
    return tuple(tokens), blocks, -max(found)[2] if found else None


@lru_cache(maxsize=20_000)
def fold_repeats(tokens: tuple) -> tuple:
    """Turn runs of equal neighbouring groups into one repeated group ("+", group)."""
    items, width = list(tokens), 1
    while width <= min(16, len(items) // 2):
        i, folded = 0, False
        while i + 2 * width <= len(items):
            group = items[i:i + width]
            end = i + width
            while items[end:end + width] == group:
                end += width
            if end > i + width:
                one = group[0] if width == 1 and isinstance(group[0], tuple) and group[0][0] == "+" else ("+", tuple(group))
                items[i:end], folded = [one], True
            i += 1
        width = 1 if folded else width + 1
    return tuple(items)


def _bare(item) -> tuple:
    """An item without its marks, as a sequence."""
    while isinstance(item, tuple):
        if len(item[1]) != 1 or isinstance(item[1][0], str):
            return item[1]
        item = item[1][0]
    return (item,)


def align(a: tuple, b: tuple) -> tuple:
    """The wrapper that covers both ``a`` and ``b``."""
    if a == b:
        return a
    left, right = [_bare(x) for x in a], [_bare(x) for x in b]
    out: list = []
    for kind, i, j, k, l in SequenceMatcher(None, left, right, autojunk=False).get_opcodes():
        if kind == "equal":
            for x, y in zip(a[i:j], b[k:l]):
                marks = {m for z in (x, y) for m in _marks(z)}
                for mark in sorted(marks):
                    x = x if mark in _marks(x) else (mark, _bare(x) if not isinstance(x, tuple) else (x,))
                out.append(x)
            continue
        one, other = a[i:j], b[k:l]
        for group, plain in ((one, other), (other, one)):
            # A repeated group on one side may occur just once, unfolded, on the other.
            if len(group) == 1 and "+" in _marks(group[0]) and _bare(group[0]) == plain:
                out.append(group[0])
                break
        else:
            out += [x if "?" in _marks(x) else ("?", (x,)) for x in (*one, *other)]
    return tuple(out)


def _marks(item) -> set[str]:
    marks = set()
    while isinstance(item, tuple):
        marks.add(item[0])
        item = item[1][0] if len(item[1]) == 1 else None
    return marks


def pattern(wrapper: tuple) -> str:
    """The wrapper as text: ``#`` is a slot, ``(...)?`` optional and ``(...)+`` repeated."""
    return "".join(x if isinstance(x, str) else f"({pattern(x[1])}){x[0]}" for x in wrapper)


class Wrapper:
    """The aligned structure of a host's pages, their number, and whether any of them marks no article."""

    def __init__(self, structure=None, pages: int = 0, plain: bool = False):
        self.structure, self.pages, self.plain, self.seen = structure, pages, plain, set()

    def add(self, structure: tuple, pages: int, plain: bool) -> None:
        if structure not in self.seen:
            self.structure = structure if self.structure is None else align(self.structure, structure)
            if len(self.seen) < 10_000:
                self.seen.add(structure)
        self.pages += pages
        self.plain = self.plain or plain


def _leaves(items) -> list[str]:
    return [leaf for x in items for leaf in (_leaves(x[1]) if isinstance(x, tuple) else (x,))]


@lru_cache(maxsize=256)
def _wrapper_tokens(structure: str) -> tuple[str, ...]:
    return tuple(_leaves(_tuples(json.loads(structure))))


@lru_cache(maxsize=5_000)
def match_slots(structure: str, tokens: tuple[str, ...]) -> tuple[int, ...]:
    """The slot of the wrapper that each text of a page fills.

    Repeated groups of the page are laid over each other first, so that all their
    texts share a slot. A text that the wrapper has no place for gets a slot of
    its own, below zero.
    """
    names, texts, count = [], [], 0
    for token in tokens:
        names.append(token)
        texts.append([count] if token == "#" else [])
        count += token == "#"
    width = 1
    while width <= min(16, len(names) // 2):
        i = 0
        while i + 2 * width <= len(names):
            if names[i:i + width] == names[i + width:i + 2 * width]:
                for k in range(width):
                    texts[i + k] += texts[i + width + k]
                del names[i + width:i + 2 * width], texts[i + width:i + 2 * width]
            else:
                i += 1
        width += 1
    slots = [-1 - i for i in range(count)]
    for at, place, size in SequenceMatcher(None, _wrapper_tokens(structure), names, autojunk=False).get_matching_blocks():
        for k in range(size):
            for text in texts[place + k]:
                slots[text] = at + k
    return tuple(slots)


@lru_cache(maxsize=20_000)
def in_article(path: str) -> bool:
    return not ARTICLE.isdisjoint(e.partition(".")[0] for e in path.split("/"))


def _code(*texts: str) -> int:
    return int.from_bytes(blake2b("\n".join(texts).encode("utf-8", "replace"), digest_size=8).digest(), signed=True)


def page_texts(html: str, structure: str) -> tuple[bool, list[tuple[int, str]]]:
    """Whether a page marks its article, and the (slot, text) pairs that can be its main text."""
    tokens, blocks = read_blocks(html)
    open_blocks = [(slot, *block) for slot, block in zip(match_slots(structure, tokens), blocks) if "!" not in block[0]]
    article = [(slot, text) for slot, path, text, _ in open_blocks if in_article(path)]
    if article:
        return True, article
    sizes: dict[int, list[int]] = {}
    for slot, _, text, links in open_blocks:
        size = sizes.setdefault(slot, [0, 0])
        size[0] += len(text)
        size[1] += links
    return False, [(slot, text) for slot, _, text, _ in open_blocks if 2 * sizes[slot][1] <= sizes[slot][0]]


def fixed_texts(pages: DataFrame, least_pages: int = 3) -> DataFrame:
    """(host, page, fixed): codes of the texts of each page that its host's other pages repeat.

    ``pages`` has host, page, html and structure. Only pages that mark no article
    are compared. A text is fixed if it fills the same slot on ``least_pages`` or
    more pages and on half of those that fill the slot. Pages with the same text
    count as one, so copies of a page do not make its text a fixed one.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows: list[tuple] = []
            for host, page, html, structure in zip(*(c.to_pylist() for c in batch.columns)):
                marked, texts = page_texts(html or "", structure)
                if not marked:
                    words = _code(*(text for _, text in texts))
                    rows += [(host, page, words, slot, code) for slot, text in set(texts) if slot >= 0
                             for code in (None, _code(str(slot), text))]
            if rows:
                kinds = (pa.string(), pa.string(), pa.int64(), pa.int64(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                                                 ["host", "page", "words", "slot", "code"])

    texts = materialise(pages.select("host", "page", "html", "structure").mapInArrow(
        scan, "host string, page string, words long, slot long, code long").distinct(), "page-slots")
    counts = (texts.select("host", "words", "slot", "code").distinct().groupBy("host", "slot", "code")
              .agg(F.count("*").alias("n")).where(F.col("n") >= least_pages))
    having = counts.where("code is null").select("host", "slot", F.col("n").alias("having"))
    fixed = counts.where("code is not null").join(having, ["host", "slot"]).where("2 * n >= having")
    return (texts.join(fixed.select("host", "code"), ["host", "code"]).groupBy("host", "page")
            .agg(F.collect_set("code").alias("fixed")))


def _host(url: str | None) -> str:
    return re.split(r"[/?#]", (url or "").partition("://")[2], maxsplit=1)[0].lower()


def _tuples(x):
    return tuple(map(_tuples, x)) if isinstance(x, list) else x


def infer_wrappers(pages: DataFrame, url_col: str = "url", html_col: str = "html") -> DataFrame:
    """(host, pages, plain, structure, wrapper) of every host, learned from all its pages.

    ``wrapper`` is the expression as text, ``structure`` the same for matching;
    ``plain`` tells whether some page marks no article. Pages without a host share
    the host "". Null pages count as empty ones.
    """
    names = ["host", "part", "pages", "plain", "structure"]
    schema = "host string, part int, pages long, plain boolean, structure string"
    kinds = (pa.string(), pa.int32(), pa.int64(), pa.bool_(), pa.string())

    def out(found: dict[str, Wrapper], part: int) -> Iterator[pa.RecordBatch]:
        if found:
            rows = [(h, part, w.pages, w.plain, json.dumps(w.structure)) for h, w in found.items()]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), kinds)], names)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, Wrapper] = {}
        part = TaskContext.get().partitionId() % 32
        for batch in batches:
            for url, html in zip(batch.column(0), batch.column(1)):
                tokens, blocks = read_blocks(html.as_py() or "")
                plain = not any(in_article(path) for path, _, _ in blocks if "!" not in path)
                found.setdefault(_host(url.as_py()), Wrapper()).add(fold_repeats(tokens), 1, plain)
            if len(found) > 5_000:
                yield from out(found, part)
                found = {}
        yield from out(found, part)

    def merge(keys: tuple, parts: pa.Table) -> pa.Table:
        whole = Wrapper()
        for row in parts.to_pylist():
            whole.add(_tuples(json.loads(row["structure"])), row["pages"], row["plain"])
        return pa.Table.from_batches(out({keys[0].as_py(): whole}, 0))

    def show(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            wrapper = [pattern(_tuples(json.loads(x.as_py()))) for x in batch["structure"]]
            yield batch.append_column("wrapper", pa.array(wrapper, pa.string()))

    parts = pages.select(F.col(url_col).cast("string"), F.col(html_col).cast("string")).mapInArrow(scan, schema)
    return (parts.groupBy("host", "part").applyInArrow(merge, schema).groupBy("host").applyInArrow(merge, schema)
            .mapInArrow(show, schema + ", wrapper string").drop("part"))


def extract_text(pages: DataFrame, wrappers: DataFrame, id_col: str = "page_id", url_col: str = "url",
                 html_col: str = "html", broadcast_bytes: int = 32 << 20) -> DataFrame:
    """(page_id, url, text) of every page: the blocks of its main text, joined by blank lines.

    White space within a block is one space. A null or empty page, or one without
    main text, has the empty text. ``wrappers`` comes from ``infer_wrappers`` over
    pages that include these; up to ``broadcast_bytes`` of them travel to each task.
    """
    size, plain = wrappers.agg(F.sum(F.length("structure")), F.max("plain")).first()
    known = wrappers.select("host", "structure", "plain")
    known = F.broadcast(known) if (size or 0) <= broadcast_bytes else known
    host = F.lower(F.regexp_extract(F.coalesce(F.col(url_col), F.lit("")), r"^.*?://([^/?#]*)", 1))
    html = F.col(html_col).cast("string")
    rows = pages.select(F.col(id_col).alias("page_id"), F.col(url_col).alias("url"), html.alias("html"),
                        host.alias("host")).join(known, "host", "left")
    if plain:
        rows = rows.withColumn("page", F.md5("html"))
        fixed = materialise(fixed_texts(rows.where("plain")), "fixed-texts")
        rows = rows.join(fixed, ["host", "page"], "left")
    else:
        rows = rows.withColumn("fixed", F.array().cast("array<long>"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = []
            for html, structure, fixed in zip(batch.column(2), batch.column(3), batch.column(4)):
                known_texts = set(fixed.as_py() or ())
                texts.append("\n\n".join(
                    text for slot, text in page_texts(html.as_py() or "", structure.as_py())[1]
                    if not known_texts or _code(str(slot), text) not in known_texts))
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(texts, pa.string())],
                                             ["page_id", "url", "text"])

    kind = pages.schema[id_col].dataType.simpleString()
    return rows.select("page_id", "url", "html", "structure", "fixed").mapInArrow(
        extract, f"page_id {kind}, url string, text string")


def main_text(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", html_col: str = "html") -> DataFrame:
    """The main text of every page, with wrappers inferred from all of them."""
    wrappers = materialise(infer_wrappers(pages, url_col, html_col), "wrappers")
    return extract_text(pages, wrappers, id_col, url_col, html_col)
