"""Near duplicates, benchmark leaks, quality scores, packing and token counts of documents.

All texts here are made up for the tests.
"""

import os
import random
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

import corpus_pipeline
from bankspark.llm.attribution import attribute_tokens
from bankspark.llm import components, simhash
from bankspark.llm.components import connected_components
from bankspark.llm.decontamination import find_leaks
from bankspark.llm.packing import pack_documents
from bankspark.llm.quality import fit_quality
from bankspark.llm.simhash import fingerprint_links, near_duplicates
from bankspark.llm.tokens import default_tokenizer, worker_tokenizer

DOCS = "doc_id long, text string, lang string, source string, n_chars long"
WORDS = [a + b for a in ("ka", "lo", "mi", "nu", "ra", "so", "te", "vu") for b in ("bel", "dan", "fir", "gos", "hul", "jim")]


def sentence(rng, n):
    return " ".join(rng.choice(WORDS) for _ in range(n))


def docs(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", None) for i, t in enumerate(texts)], DOCS)


@pytest.fixture(scope="module")
def reference_tokenizer():
    return Tokenizer.from_file(default_tokenizer())


@settings(max_examples=200, deadline=None)
@given(st.text())
def test_ids_equal_those_of_the_files_own_library(reference_tokenizer, text):
    ids = worker_tokenizer(default_tokenizer()).encode(text)
    assert ids.tolist() == reference_tokenizer.encode(text, add_special_tokens=False).ids


@pytest.mark.parametrize("text", ["one <|endoftext|> two<|endoftext|>", "a" + " " * 1_100_000 + "b", "a" + "\n" * 1_100_000])
def test_added_tokens_and_long_white_space_get_the_same_ids(reference_tokenizer, text):
    tokenizer = worker_tokenizer(default_tokenizer())
    ids = tokenizer.encode(text)
    assert ids.tolist() == reference_tokenizer.encode(text, add_special_tokens=False).ids
    assert tokenizer.token_bytes[ids].sum() == len(text)


def test_near_duplicates_equal_brute_force(spark):
    rng = random.Random(1)
    texts = [None, "", "  \n", "one", "ONE", "two words"]
    for _ in range(12):
        words = sentence(rng, 300).split()
        texts.append(" ".join(words))
        for _ in range(rng.randrange(4)):
            words[rng.randrange(300)] = "changed"
            texts.append(" ".join(words))
    found = near_duplicates(docs(spark, texts)).toPandas().sort_values("doc_id")
    prints = found.fingerprint.to_numpy().view(np.uint64)
    near = np.bitwise_count(prints[:, None] ^ prints[None, :]) <= 4
    group = found.doc_id.to_numpy()
    for _ in range(len(group)):
        group = np.where(near, group[None, :], 10**9).min(axis=1)
    assert found.component_id.tolist() == group.tolist()
    assert found.component_id.tolist()[:5] == [0, 0, 0, 3, 3]
    assert len(set(group)) < len(texts) - 3


def test_long_lists_split_no_group(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(63) for _ in range(6)]
    values = {c ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) ^ (1 << rng.randrange(63)) for c in centres for _ in range(25)}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    short, long = (dict(map(tuple, connected_components(fingerprint_links(prints, 4, n)).collect())) for n in (10**6, 2))
    assert short == long and len(set(short.values())) <= 12


def broadcasts_in(monkeypatch, module):
    """Records for each table that ``module`` stores whether its plan broadcasts one side of a join."""
    found, store = {}, module.materialise

    def recording(df, label):
        found[label] = found.get(label, False) or "BroadcastExchange" in df._jdf.queryExecution().executedPlan().toString()
        return store(df, label)

    monkeypatch.setattr(module, "materialise", recording)
    return found


def test_no_fingerprint_list_passes_through_the_driver(spark, tmp_path, monkeypatch):
    spark.range(1000).select(F.xxhash64("id").alias("fingerprint")).write.parquet(f"{tmp_path}/prints")
    found = broadcasts_in(monkeypatch, simhash)
    links = fingerprint_links(spark.read.parquet(f"{tmp_path}/prints"))
    assert found == {"simhash-lists": False}
    assert "BroadcastExchange" not in links._jdf.queryExecution().executedPlan().toString()


def test_no_round_of_links_passes_through_the_driver(spark, monkeypatch):
    found = broadcasts_in(monkeypatch, components)
    connected_components(spark.range(100).selectExpr("id AS a", "id + 1 AS b")).collect()
    assert found == {"components": False}


def test_components(spark):
    chain = [(i, i + 1) for i in range(40)]
    links = spark.createDataFrame([*chain, *chain[:3], (100, 90), (95, 100), (7, 7)], "a long, b long")
    found = dict(map(tuple, connected_components(links).collect()))
    assert found == {i: 0 for i in range(41)} | {90: 90, 95: 90, 100: 90}
    assert connected_components(links.where("a < 0")).count() == 0


def leaks_by_trying_all_windows(texts, items):
    def shingles(text):
        words = (text or "").lower().replace(",", "").replace(".", "").split()
        return [tuple(words[i:i + 5]) for i in range(len(words) - 4)]

    found = set()
    for d, text in enumerate(texts):
        s = shingles(text)
        for i, item in enumerate(items):
            own = Counter(shingles(item))
            for at in range(max(1, len(s) - sum(own.values()) + 1)) if own else ():
                window = Counter(s[at:at + sum(own.values())])
                if sum((own & window).values()) >= 0.8 * sum((own | window).values()):
                    found.add((d, i))
                    break
    return found


def test_leaks_with_random_edits_equal_brute_force(spark):
    rng = random.Random(8)
    items = [sentence(rng, rng.choice([12, 30, 100, 101])) for _ in range(30)]
    texts = []
    for k in range(300):
        words = items[k % 30].split()
        for _ in range(rng.randrange(4)):
            at, width = rng.randrange(len(words)), rng.randrange(1, 7)
            words[at:at + rng.choice([0, width])] = sentence(rng, rng.choice([0, width])).split()
        texts.append(" ".join([*sentence(rng, rng.choice([0, 1, 20])).split(), *words, *sentence(rng, rng.choice([0, 2, 30])).split()]))
    words = items[next(i for i, x in enumerate(items) if len(x.split()) == 100)].split()
    texts.append(" ".join([*words[:2], *sentence(rng, 5).split(), *words[2:-3], *sentence(rng, 4).split(), *words[-3:]]))
    want = leaks_by_trying_all_windows(texts, items)
    found = find_leaks(docs(spark, texts), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert 100 < len(want) < 280 and any(d == 300 for d, _ in want)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want


def test_very_long_items_are_found(spark):
    item = sentence(random.Random(9), 70_000)
    found = find_leaks(docs(spark, ["Title " + item + " end"]), spark.createDataFrame([(1, item)], "item_id long, text string"))
    assert [tuple(r)[:4] for r in found.collect()] == [(0, 1, 1.0, 1)]


def test_leaks_equal_brute_force(spark):
    rng = random.Random(3)
    items = [sentence(rng, n) for n in (15, 20, 20, 40, 4)]
    edited = items[3].split()
    edited[-1] = "other"
    texts = [sentence(rng, 60), sentence(rng, 30) + " " + items[0].upper().replace(" ", ", ") + ". " + sentence(rng, 9),
             items[1], " ".join(edited), items[2][:len(items[2]) // 2], items[4], None, "", sentence(rng, 3) + " " + items[0]]
    table = spark.createDataFrame(list(enumerate(items)) + [(9, None), (0, items[0])], "item_id long, text string")

    want = leaks_by_trying_all_windows(texts, items)
    found = find_leaks(docs(spark, texts).union(docs(spark, texts)), table)
    assert {(r.doc_id, r.item_id) for r in found.collect()} == want == {(1, 0), (2, 1), (3, 3), (8, 0)}
    assert found.count() == 4
    assert find_leaks(docs(spark, texts), table.where("item_id = 4")).count() == 0
    assert find_leaks(docs(spark, texts).where("doc_id < 0"), table).count() == 0


def test_quality_separates_texts_it_has_not_seen(spark):
    rng = random.Random(4)
    texts = [sentence(rng, 40) if i % 3 else " ".join(w + "***" for w in sentence(rng, 40).split()) for i in range(400)]
    table = docs(spark, [*texts, None, ""])
    labels = spark.createDataFrame([(i, int(i % 3 > 0)) for i in range(300)] + [(None, 1), (5, None)], "doc_id long, quality int")
    scores = [r[0] for r in table.orderBy("doc_id").select(fit_quality(table, labels).score(F.col("text"))).collect()]
    assert all(0 <= s <= 1 for s in scores)
    assert np.mean([(s > 0.5) == (i % 3 > 0) for i, s in enumerate(scores[300:400], 300)]) > 0.95
    untaught = fit_quality(table, labels.where("doc_id < 0")).score(F.col("text"))
    assert {r[0] for r in table.select(untaught).collect()} == {0.5}


def test_packing_is_an_exact_round_trip(spark, reference_tokenizer):
    rng = random.Random(5)
    texts = [None, "", *(sentence(rng, int(rng.paretovariate(0.8) * 20) % 3000) for _ in range(150)), sentence(rng, 4000)]
    rows = pack_documents(docs(spark, texts), default_tokenizer(), step_tokens=4096, block_tokens=20_000).toPandas()
    for doc_id, text in enumerate(texts):
        pieces = rows[rows.doc_id == doc_id].sort_values("start")
        ids = reference_tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert np.frombuffer(b"".join(pieces.ids), "<u4").tolist() == ids
        assert pieces.start.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
        assert set(pieces.doc_tokens) == {len(ids)}
    for _, pieces in rows.sort_values("offset").groupby("sequence_id"):
        size = pieces.length.sum()
        assert pieces.offset.tolist() == [0, *pieces.length.cumsum().tolist()[:-1]]
        assert set(pieces.sequence_tokens) == {size} and size <= 2048 and size & (size - 1) == 0
    assert rows.groupby("step_id").length.sum().max() <= 4096
    assert pack_documents(docs(spark, texts).where("doc_id < 0"), default_tokenizer()).count() == 0


def test_section_tokens_add_up(spark, reference_tokenizer):
    rows = [(1, ["one two", "", "three 寿司", None, "x"]), (2, []), (3, None), (4, ["a\n\n", "\n\n\n", "b"]), (4, ["again"]),
            (5, ["<|endoftext|>", "end"])]
    table = spark.createDataFrame(rows, "doc_id long, sections array<string>")
    for rule in ("most", "start"):
        found = attribute_tokens(table, default_tokenizer(), rule=rule).toPandas()
        for doc_id in (1, 4, 5):
            total = sum(len(reference_tokenizer.encode("\n".join(s or "" for s in x), add_special_tokens=False).ids)
                        for i, x in rows if i == doc_id)
            assert found[found.doc_id == doc_id].tokens.sum() == total
        assert set(found.doc_id) == {1, 4, 5} and len(found) == 11
    with pytest.raises(ValueError):
        attribute_tokens(table, default_tokenizer(), rule="half")


def test_a_crossing_token_goes_where_the_rule_says():
    from bankspark.llm.attribution import section_tokens

    tokenizer = worker_tokenizer(default_tokenizer())
    assert len(tokenizer.encode("the")) == 1
    assert section_tokens(tokenizer, ["t", "he"], "", "most").tolist() == [0, 1]
    assert section_tokens(tokenizer, ["t", "he"], "", "start").tolist() == [1, 0]


def test_pipeline_stages_take_odd_rows(spark, tmp_path):
    rng = random.Random(6)
    item = sentence(rng, 20)
    good = [sentence(rng, 50) for _ in range(40)]
    rows = [(i, t, "en", "s", 1) for i, t in enumerate(good)]
    rows += [(50, good[0], None, None, None), (51, f"{sentence(rng, 30)} {item}", None, "s", 3), (1, good[1], "en", "s", 1),
             (None, None, None, None, None), (None, sentence(rng, 40), None, None, None)]
    table = spark.createDataFrame(rows, DOCS).withColumn("component_id", F.lit("kept"))
    spark.createDataFrame([(i, 1) for i in range(40)], "doc_id long, quality int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([(0, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stages = dict(corpus_pipeline.STAGES)
    assert stages["quality"](spark, table, str(tmp_path)).count() == len(rows)
    unique = stages["near duplicates"](spark, table, str(tmp_path))
    assert sorted(r.doc_id for r in unique.where("doc_id is not null").collect()) == [*range(40), 51]
    assert unique.where("doc_id is null").count() == 2
    clean = stages["benchmark leaks"](spark, unique, str(tmp_path))
    assert clean.columns == table.columns and clean.where("doc_id = 51").count() == 0 and clean.count() == 42
    for stage in stages.values():
        assert stage(spark, table.where("n_chars < 0"), str(tmp_path)).count() == 0


def test_pipeline_runs_over_the_sample_tables(spark, data_root):
    packed = corpus_pipeline.run(spark, os.path.join(data_root, "sf0.001"))
    assert 0 < packed.select("doc_id").distinct().count() < 200
