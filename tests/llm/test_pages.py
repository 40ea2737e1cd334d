"""Archives, addresses and main texts of web pages, nearest vectors and preference pairs.

All pages, addresses and conversations here are made up for the tests.
"""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from bankspark.llm import queries
from bankspark.llm.preferences import format_preferences
from bankspark.llm.topk import top_k
from bankspark.llm.url_filter import best_split, judge_urls
from bankspark.llm.warc import _record, pack_archive, parse_record, payload_digest, read_archives, unpack_archive, write_archives
from bankspark.llm.wrappers import align, fold_repeats, infer_wrappers, main_text, pattern, read_blocks

PAGES = "page_id long, url string, html string"


def test_archives_round_trip(spark, tmp_path):
    rows = [(i, f"http://a.example/{i}", f"<p>page {i}</p>" * 50) for i in range(60)]
    rows += [(60, None, None), (61, "http://a b\r\n", ""), (62, "x", rows[3][2]), (63, "y", rows[3][2]), (64, "z", "é" * 300_000)]
    write_archives(spark.createDataFrame(rows, PAGES), f"{tmp_path}/all", archive_bytes=50_000)
    found = {r.record_id: r for r in read_archives(spark, f"{tmp_path}/all").collect()}
    assert len(found) == len(rows) and not any(r.error for r in found.values())
    revisits = {3: 63, 60: 61, 62: 63}
    for i, url, html in rows:
        r, body = found[f"urn:page:{i}"], (html or "").encode()
        assert (r.payload_bytes, r.payload_digest) == (len(body), payload_digest(body))
        assert r.refers_to == (f"urn:page:{revisits[i]}" if i in revisits else None)
        assert r.record_type == ("revisit" if i in revisits else "response")
        assert r.payload == (None if i in revisits else body)
    write_archives(spark.createDataFrame([], PAGES), f"{tmp_path}/none")
    assert read_archives(spark, f"{tmp_path}/none").count() == 0


def test_small_payloads_are_never_revisits(spark, tmp_path):
    write_archives(spark.createDataFrame([(1, "a", "same"), (2, "b", "same")], PAGES), f"{tmp_path}/a", revisit_from_bytes=5)
    assert {r.record_type for r in read_archives(spark, f"{tmp_path}/a").collect()} == {"response"}


def test_archives_carry_their_dictionary_and_damage_is_reported():
    records = [_record(f"urn:page:{i}", "u", (f"<p>{i} common words of a page</p>" * 40).encode(), None, "d") for i in range(300)]
    data = pack_archive(records)
    assert data[:4] == b"\x5d\x2a\x4d\x18"
    assert list(unpack_archive(data)) == records
    with pytest.raises(ValueError):
        list(unpack_archive(data[:-9]))
    # Deliberately corrupted records.
    assert "length" in parse_record(records[0][:-5] + b"\r\n\r\n")["error"]
    assert "digest" in parse_record(records[0].replace(b"common", b"c0mmon"))["error"]
    assert "missing" in parse_record(records[0].replace(b"WARC-Date", b"Date"))["error"]
    assert parse_record(b"junk")["error"]


def test_longest_rule_decides(spark):
    urls = ["https://A.Example.COM/en/1?q", "http://www.example.com/en/", "http://x.www.example.com/en/2", "http://other.com/",
            "http://notexample.com/en/", "http://a.net/es/1", "http://a.net/de/", "no address", None, "http://free-casino.org/x"]
    table = spark.createDataFrame([(i, u, "free casino play") for i, u in enumerate(urls)], PAGES)
    found = {r.page_id: r for r in judge_urls(table, table, queries.URL_RULES, text_col="html").collect()}
    assert [found[i].rule for i in range(10)] == ["example.com/en/", "www.example.com/en/", "www.example.com/en/", "com/", "com/",
                                                  "net/es/", None, None, None, None]
    assert [found[i].verdict for i in range(6)] == ["block", "allow", "allow", "allow", "allow", "block"]
    assert (found[0].host, found[0].path) == ("a.example.com", "/en/1")
    assert (found[7].host, found[7].path) == (found[8].host, found[8].path) == ("", "")
    assert found[9].verdict == "block" and found[6].verdict == "allow"


def test_names_are_split_at_their_likeliest_words():
    counts = {"free": 50, "bets": 20, "be": 900, "ts": 1, "now": 80, "no": 300}
    name = "freebets-now.zq"
    known = {(i, len(w)): n for w, n in counts.items() for i in range(len(name)) if name.startswith(w, i)}
    assert best_split(name, known, 10_000) == ["free", "bets", "now", "zq"]
    assert best_split("", {}, 1) == []


def test_wrappers_gain_optional_and_repeated_groups():
    one = fold_repeats(("<ul>", "<li>", "#", "</li>", "<li>", "#", "</li>", "</ul>"))
    assert pattern(one) == "<ul>(<li>#</li>)+</ul>"
    assert pattern(align(one, ("<ul>", "<li>", "#", "</li>", "</ul>"))) == "<ul>(<li>#</li>)+</ul>"
    assert pattern(align(one, (*one, "<p>"))) == "<ul>(<li>#</li>)+</ul>(<p>)?"


ARTICLE = """<!doctype html><head><title>T</title><script>if (a < b) "</p>"</script></head><body><header>Site</header>
<nav><a href='/'>Home</a></nav><article><h1>Head &amp; line</h1><p>First  <b>bold</b>
text.<p>Second &eacute;<br>line<div class="comments"><p>Nice!</p></div><form>Search</form></article><footer>(c)</footer>"""


def test_main_text(spark):
    plain = "<body><div class=top><a href=x>Start {0}</a></div><div class=col-{0}><p>Body text {0} of page</p></div><div id=end>Always the same</div></body>"
    rows = [(1, "http://a.example/1", ARTICLE), (2, "http://a.example/2", None), (3, None, ""), (4, None, "bare text"),
            *((10 + i, "http://b.example/", plain.format(i)) for i in range(4)), (1, "http://a.example/1", ARTICLE)]
    table = spark.createDataFrame(rows, PAGES).withColumn("content_paths", F.lit(1))
    found = {r.page_id: r.text for r in main_text(table).collect()}
    assert found[1] == "Head & line\n\nFirst bold text.\n\nSecond é line"
    assert (found[2], found[3], found[4]) == ("", "", "bare text")
    assert found[12] == "Body text 2 of page"
    assert main_text(table).count() == len(rows)
    assert main_text(table.where("page_id < 0")).count() == 0
    assert infer_wrappers(table).where("host = 'b.example'").first().pages == 4


def test_each_page_is_judged_by_its_own_template(spark):
    pages = [f"<div><p>Text {i}</p><p>Order our letter</p><p>End {i}</p></div>" for i in range(4)]
    pages += ["<article><p>Marked</p></article>", "<div><h3>Only here</h3><p>Text</p></div>"]
    rows = [(i, "http://a.example/", page) for i, page in enumerate(pages)]
    rows += [(10 + i, "http://copies.example/", "<h1>Headline</h1><p>Copied</p>") for i in range(4)]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert [found[i] for i in range(6)] == [*(f"Text {i}\n\nEnd {i}" for i in range(4)), "Marked", "Only here\n\nText"]
    assert {found[i] for i in range(10, 14)} == {"Headline\n\nCopied"}


@pytest.mark.parametrize("page", [
    "<form><nav>Home</nav><article><p>{}</p><div class=comments><article>Nice! {}</article></div></article></form>",
    "<div class='content with-sidebar'><article><p>{}</p></article><div class=sidebar>More</div></div><footer>{}{}</footer>",
    "<form><div class='page has-sidebar'><p>{}</p><div class=share>Share</div></div></form>",
    "<aside><article>Other</article></aside><form><main><p>{}</p></main></form>",
    "<div><p>{}</p></div><div class=comments><p>Nice! {}{}</p></div>"])
def test_what_holds_the_article_does_not_hide_it(page):
    body = "The text of the article, longer than what surrounds it."
    assert [text for path, text, _ in read_blocks(page.replace("{}", body))[1] if "!" not in path] == [body]


def test_titles_within_an_article_hide_nothing():
    page = """<article><h1>Head</h1><h2 id="related-work">Related</h2><p>One</p><section id="search-methods"><p>Two</p></section>
<div class="related-work"><p>Three</p></div><section id="comments"><h2 id="share">Share</h2></section>
<div class="related-posts"><p>More</p></div><div id="comments"><p>Nice!</p></div><ul class="share buttons"><li>Share</li></ul></article>"""
    assert [text for path, text, _ in read_blocks(page)[1] if "!" not in path] == ["Head", "Related", "One", "Two", "Three", "Share"]


def test_links_of_other_pages_do_not_matter(spark):
    linked = "<div><p><a href=x>Linked words number {0}</a></p></div>"
    rows = [(i, "http://a.example/", linked.format(i)) for i in range(3)] + [(9, "http://a.example/", "<div><p>Plain text</p></div>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(rows, PAGES)).collect()}
    assert found == {0: "", 1: "", 2: "", 9: "Plain text"}


def test_a_very_long_page(spark):
    texts = [f"Paragraph {i}" for i in range(20_000)]
    page = "<article>" + "".join(f"<p>{t}</p>" for t in texts) + "</article>"
    assert main_text(spark.createDataFrame([(1, "http://a.example/", page)], PAGES)).first().text == "\n\n".join(texts)


def test_markup_that_never_closes():
    assert read_blocks("<p>a<p class=\"x>b</p><article><li>c")[1]
    assert read_blocks("<" * 2000 + "a") and read_blocks("<script>x")[1] == []


def test_top_k_equals_brute_force(spark):
    rng = np.random.default_rng(1)
    x = rng.integers(-9, 9, (300, 20)).astype(float)
    x[50:90] = x[50]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(900, None), (901, []), (902, [1.0, None] * 10), (903, [float("nan")] * 20), (None, [1.0] * 20), (950, [1.0, 2.0])]
    table = spark.createDataFrame([*rows, rows[7], *odd], "vec_id long, embedding array<double>")
    for block in (40, 10_000):
        found = top_k(table, F.col("vec_id") % 50 == 0, block_rows=block).orderBy("query_id", "rank").collect()
        want = []
        for q in range(0, 300, 50):
            scores = x @ x[q]
            order = [i for i in np.lexsort((np.arange(300), -scores)) if i != q][:5]
            want += [(q, r, i, scores[i]) for r, i in enumerate(order, 1)]
        assert [tuple(r) for r in found] == want
    few = top_k(table.where("vec_id < 3"), F.col("vec_id") == 0)
    assert sorted(r.vec_id for r in few.collect()) == [1, 2]
    assert top_k(table.where("vec_id < 0"), F.lit(True)).count() == 0


def test_preferences_share_one_prompt(spark):
    schema = "conv_id long, turn long, role string, text string, part string"
    start = [(1, 0, "user", "Hi", "x"), (1, 0, "user", "Hi", "x"), (1, 1, "assistant", "Hello", "x"), (1, 2, "user", None, "x")]
    chosen = spark.createDataFrame([*start, (1, 3, "assistant", "Good", "x"), (2, 0, "user", "Same", "x"), (3, 0, None, "Only", "x"),
                                    (None, 0, "user", "lost", "x")], schema)
    rejected = spark.createDataFrame([*start, (1, 3, "assistant", "Bad", "x"), (1, 4, "user", "Why?", "x"), (2, 0, "user", "Same", "x")],
                                     schema)
    found = format_preferences(chosen, rejected).orderBy("pair_id", "part", "turn").collect()
    assert [(r.pair_id, r.part, r.turn) for r in found] == [
        (1, "chosen", 3), (1, "prompt", 0), (1, "prompt", 1), (1, "prompt", 2), (1, "rejected", 3), (1, "rejected", 4),
        (2, "prompt", 0), (3, "chosen", 0)]
    assert [r.rendered[r.loss_start:r.loss_end] for r in found] == ["Good<|end|>", "", "", "", "Bad<|end|>", "", "", ""]
    assert found[1].rendered == "<|user|>\nHi<|end|>\n" and found[3].rendered == "<|user|>\n<|end|>\n"


@pytest.mark.parametrize("query", [queries.archived_pages, queries.judged_urls, queries.page_main_text, queries.nearest_vectors,
                                   queries.line_tokens, queries.document_quality, queries.document_near_duplicates,
                                   queries.benchmark_leaks, queries.packed_documents, queries.encoded_documents,
                                   queries.document_manifest, queries.whitened_vectors])
def test_queries_take_odd_tables(spark, data_root, query):
    assert query(spark, os.path.join(data_root, "odd")).count() > 0
