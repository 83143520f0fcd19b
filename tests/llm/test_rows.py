"""URL, archive, shard and vector operators, and odd tables for all of them."""

import base64
import hashlib
import math
from collections import Counter

import numpy as np
import pytest

import corpus_pipeline
from cadenza.llm import bpe, decontamination, embeddings, html_text, personal_data, quality, sharding, simhash, url_filter, warc


def test_longest_rule_wins_and_the_model_judges_the_rest(spark):
    good = [f"https://blog.river{i}.com/notes/{i}" for i in range(120)]
    bad = [f"http://win-cash{i}.net/es/bonus/{i}" for i in range(120)]
    asked = {"http://a.river7.org/notes/3": (None, "allow"), "http://win-cash7.org/bonus/1": (None, "block"),
             "HTTP://X.Example.COM/en/1?x#y": ("example.com/en/", "block"), "http://www.example.com/en/": ("www.example.com/en/", "allow"),
             "http://notexample.com/en/": ("com/", "allow")}
    urls = [*good, *bad, *asked, None, "no-scheme.com/x"]
    rows = url_filter.judge(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()
    got = {urls[r.page_id]: r for r in rows}
    assert len(rows) == len(urls)
    assert {u: (got[u].rule, got[u].verdict) for u in asked} == asked
    assert (got["HTTP://X.Example.COM/en/1?x#y"].host, got["HTTP://X.Example.COM/en/1?x#y"].path) == ("x.example.com", "/en/1")
    assert [(got[u].host, got[u].path, got[u].rule) for u in (None, "no-scheme.com/x")] == [("", "", None)] * 2


def test_evidence_equals_a_model_counted_by_hand(spark):
    texts = [("a.com/ab", 3, 0), ("a.com/é", 1, 0), ("b.net/ba", 0, 2), ("c.org/ab", 0, 0)]
    counts = [Counter(), Counter()]
    for text, *known in texts:
        raw = bytes(4) + text.encode()
        for at in range(4, len(raw)):
            for size in range(5):
                for count, n in zip(counts, known):
                    count[raw[at - size:at + 1]] += n
                    count[raw[at - size:at], "next"] += n

    def chance(count, run):
        return (count[run] + 2 * (chance(count, run[1:]) if len(run) > 1 else 1 / 256)) / (count[run[:-1], "next"] + 2)

    rows = spark.createDataFrame([(i, *t) for i, t in enumerate(texts)], "id bigint, text string, allowed bigint, blocked bigint")
    got = {int(r.run).to_bytes(5): r.weight / url_filter.UNIT for r in url_filter.evidence(url_filter.runs(rows)).collect()}
    want = {run: math.log(chance(counts[0], run) / chance(counts[1], run)) for run in {(bytes(4) + t.encode())[i:i + 5] for t, *_ in texts for i in range(len(t.encode()))}}
    assert got == pytest.approx(want, abs=1e-8)


def test_archives_read_back(spark, tmp_path):
    texts = ["<p>é</p>", None, "", "<p>é</p>", "WARC/1.1\r\n\r\nWARC-Type: x\r\n", "<p>é</p>"]
    pages = spark.createDataFrame([(i, f"http://h/{i} x", t) for i, t in enumerate(texts)], "page_id bigint, url string, html string")
    path = f"file://{tmp_path}/archive"
    warc.write_archives(pages.repartition(2), path)
    rows = {int(r.record_id[10:-1]): r for r in warc.read_archives(spark, path).collect()}
    assert len(rows) == len(texts)
    for i, text in enumerate(texts):
        raw = (text or "").encode()
        first = next(j for j, t in enumerate(texts) if (t or "") == (text or ""))
        assert rows[i].payload_digest == "sha1:" + base64.b32encode(hashlib.sha1(raw).digest()).decode()
        assert rows[i].http_length == len(raw) and rows[i].target_uri == f"http://h/{i}%20x"
        assert rows[i].record_type == ("response" if i == first else "revisit")
        assert bytes(rows[i].payload) == (raw if i == first else b"")
        assert rows[i].refers_to == (None if i == first else f"<urn:page:{first}>")
    some = warc.read_archives(spark, path, "record_type string, refers_to string").where("record_type = 'revisit'")
    assert sorted(r.refers_to for r in some.collect()) == ["<urn:page:0>", "<urn:page:0>", "<urn:page:1>"]


def test_the_curve_visits_neighbouring_cells():
    order = sharding.hilbert_order()
    cells = sorted(range(len(order)), key=order.__getitem__)
    places = np.array([[c >> 8, c >> 4 & 15, c & 15] for c in cells])
    assert sorted(order) == list(range(4096)) and (np.abs(np.diff(places, axis=0)).sum(axis=1) == 1).all()


def test_shards_are_even_and_alike_inside(spark, tmp_path):
    rows = [(i, "x" * (i * 7 % 90), "en" if i % 3 else "de", f"s{i % 5}", i * 7 % 90) for i in range(1003)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int")
    placed = sharding.place(docs, 8)
    got = placed.collect()
    slots = {s: sorted(r.slot for r in got if r.shard == s) for s in range(8)}
    assert all(v == list(range(len(v))) and len(v) in (125, 126) for v in slots.values()) and len(got) == 1003
    sharding.write_shards(docs, placed, str(tmp_path / "shards"), 16)
    back = spark.read.parquet(str(tmp_path / "shards"))
    alike = back.selectExpr("lang", "source", "n_chars DIV 15 AS length")  # any split at random puts such rows in 7 of 8 shards
    touched = back.selectExpr("lang", "source", "n_chars DIV 15 AS length", "shard").distinct().count()
    assert back.count() == 1003 and touched < 3 * alike.distinct().count()


def test_vector_families_equal_brute_force(spark, monkeypatch):
    monkeypatch.setattr(embeddings, "LEAF", 16)
    monkeypatch.setattr(embeddings, "TILE", 8)
    draw = np.random.default_rng(1)
    centres = draw.normal(size=(60, 16))
    vectors = np.concatenate([centres, centres[:30] + draw.normal(size=(30, 16)) * 0.05, centres[:1] + draw.normal(size=(40, 16)) * 0.12])
    vectors = np.concatenate([vectors, np.repeat(vectors[[2, 50, 100]], [60, 4, 6], axis=0)]).astype(np.float32)
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(vectors)]
    rows += [(1000, None, 0), (1001, [0.0] * 16, 0), (1002, [float("nan")] * 16, 0), (1003, [], 1), (1004, rows[0][1], None), (1005, [1.0, None], 1)]
    got = {r.vec_id: r for r in embeddings.near_duplicates(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    near = (unit @ unit.T >= 0.98) & (np.arange(200)[:, None] % 2 == np.arange(200) % 2) & ~np.eye(200, dtype=bool)
    assert [got[i].n_links for i in range(200)] == near.sum(axis=1).tolist()
    from tests.llm.test_texts import families

    assert {i: got[i].component_id for i in range(200)} == families({i: np.flatnonzero(near[i]).tolist() for i in range(200)})
    assert all(got[i].n_links == 0 and got[i].component_id == i and got[i].kept for i in range(1000, 1006))


def test_tight_groups_with_links_between_them_are_one_family(spark):
    draw = np.random.default_rng(3)
    centres = np.zeros((2, 32))
    centres[0, 0], centres[1, :2] = 1, (0.988, math.sqrt(1 - 0.988**2))
    groups = np.repeat(centres, 15, axis=0) + draw.normal(size=(30, 32)) * 0.002
    vectors = np.concatenate([groups, draw.normal(size=(300, 32))])
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = unit[:30] @ unit[:30].T
    assert near.min() > 0.981 and near[:15, :15].min() > near[:15, 15:].max()
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    got = {r.vec_id: (r.component_id, r.n_links) for r in embeddings.near_duplicates(rows).collect()}
    assert [got[i] for i in range(30)] == [(0, 29)] * 30 and got[40] == (40, 0)


def test_rare_links_are_found_or_their_loss_is_an_error(spark, monkeypatch):
    for name, value in {"LEAF": 2, "PLANES": 1, "AUDITED": 4, "ROUNDS": 1}.items():
        monkeypatch.setattr(embeddings, name, value)
    draw = np.random.default_rng(4)
    vectors = draw.normal(size=(600, 16))
    vectors[300:330] = vectors[:30] + draw.normal(size=(30, 16)) * 0.1
    rows = spark.createDataFrame([(i, v.tolist(), 1) for i, v in enumerate(vectors)], "vec_id bigint, embedding array<float>, label int")
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    want = {i: int(n) - 1 for i, n in enumerate((unit @ unit.T >= 0.98).sum(axis=1))}
    assert {r.vec_id: r.n_links for r in embeddings.near_duplicates(rows).collect()} == want and sum(want.values()) > 20
    monkeypatch.setattr(embeddings, "MOST_AUDITED", 400, raising=False)
    with pytest.raises(RuntimeError, match="links"):
        embeddings.near_duplicates(rows)


def test_sources_with_a_common_beginning_lie_apart(spark, tmp_path):
    rows = [(i, "x" * (i % 9), None, f"common_crawl_202{3 + i % 2}", 5, 1, 2) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars int, shard int, slot int")
    placed = sharding.place(docs, 2)
    found = {(r.shard, r.source) for r in placed.join(docs.select("doc_id", "source"), "doc_id").collect()}
    assert len(found) == 2 and len({source for _, source in found}) == 2
    sharding.write_shards(docs, placed, str(tmp_path / "shards"), 2)
    back = spark.read.parquet(str(tmp_path / "shards"))
    assert back.count() == 400 and back.where("source = 'common_crawl_2023'").select("shard_").distinct().count() == 1


DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, key string, id int, score int, content string, label int"


def odd_documents(spark, rows: int):
    texts = [None, "", "same text here", "same text here", "  ", "long " * 30000]
    made = [(None if i == 5 else i, texts[i % 6], None, None, None, "k", 1, 2, "c", None) for i in range(rows)]
    return spark.createDataFrame(made + made[:1] * (rows > 0), DOCS)


@pytest.mark.parametrize("rows", [0, 12])
def test_odd_documents_keep_their_rows(spark, tmp_path, rows):
    docs = odd_documents(spark, rows)
    docs.write.parquet(str(tmp_path / "docs"))
    docs, n = spark.read.parquet(str(tmp_path / "docs")), rows + (rows > 0)
    labels = docs.selectExpr("doc_id", "CAST(doc_id % 2 AS INT) AS quality", "text")
    assert simhash.near_duplicates(docs).count() == n
    assert quality.score(docs, quality.fit(docs, labels)).count() == n
    assert personal_data.find(docs).count() == personal_data.redact(docs).count() == n
    assert bpe.token_digests(docs).count() == n
    assert sharding.place(docs, 40).count() == n
    items = docs.selectExpr("doc_id AS item_id", "CAST(NULL AS STRING) AS text", "key")
    assert decontamination.leaks(docs, items).count() == 0 and decontamination.without_leaks(docs, items).count() == n
    assert simhash.one_of_each(docs).count() == (3 if rows else 0)


@pytest.mark.parametrize("rows", [0, 3])
def test_odd_pages_keep_their_rows(spark, tmp_path, rows):
    made = [(None, None, None, 1), (2, "http://a.com/", "<p>x", 1), (2, "http://a.com/", "<p>x", 1)][:rows]
    pages = spark.createDataFrame(made, "page_id bigint, url string, html string, text int")
    assert html_text.extract(pages).count() == url_filter.judge(pages).count() == rows
    warc.write_archives(pages, str(tmp_path / "a"))
    assert warc.read_archives(spark, str(tmp_path / "a")).where("record_type = 'response'").count() == rows
    vectors = spark.createDataFrame([(1, [1.0, 2.0], 1, 5), (1, [1.0, 2.0], 1, 5), (None, None, None, 5)][:rows], "vec_id bigint, embedding array<float>, label int, id int")
    assert [r.n_links for r in embeddings.near_duplicates(vectors).orderBy("n_links").collect()] == [0, 1, 1][:rows]


def test_the_pipeline_ends_in_tokens_of_clean_distinct_documents(spark, tmp_path):
    from tests.conftest import data_dir

    folder = data_dir("sf0.001")
    out = corpus_pipeline.run(spark, folder)
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    assert 0 < out.count() < docs.count() and out.columns == ["doc_id", "n_tokens", "ids", "decoded"]
    leaked = decontamination.leaks(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))
    assert out.join(leaked, "doc_id").isEmpty()
