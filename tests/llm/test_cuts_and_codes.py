"""Fill-in-the-middle examples, vector codes and repeated passages against brute-force versions."""

import hashlib
import random

import numpy as np
import pytest

from cadenza.llm import fill_middle, hot_keys, suffixes, vector_codes

#: Made-up texts: one to four bytes a character, marks inside, empty and missing.
TEXTS = ["plain words only", "zwölf Bären — 早上好 🎻🎻 ok", "", None, "a <S> inside", "é", "🎻", "x" * 70_000 + "ü" * 3000 + "y", "plain words only"]


def test_examples_equal_cuts_over_characters(spark):
    docs = spark.createDataFrame([(i, TEXTS[i % len(TEXTS)], 1) for i in range(300)], "doc_id bigint, text string, output int")
    rows = fill_middle.examples(docs, restored=True).collect()
    assert len(rows) == 300 and {r.form for r in rows} == {"plain", "psm", "spm"}
    for row in rows:
        text = TEXTS[row.doc_id % len(TEXTS)] or ""
        draw = hashlib.sha256(f"1:{row.doc_id}".encode()).hexdigest()
        h = [int(draw[i:i + 8], 16) for i in range(0, 32, 8)]
        a, b = sorted((h[0] % (len(text) + 1), h[1] % (len(text) + 1)))
        form = "plain" if not text or "<S>" in text or h[2] % 100 >= 90 else "spm" if h[3] % 100 < 20 else "psm"
        output = {"plain": text, "psm": f"<P>{text[:a]}<S>{text[b:]}<M>{text[a:b]}", "spm": f"<S>{text[b:]}<P>{text[:a]}<M>{text[a:b]}"}[form]
        lengths = (None, None) if form == "plain" else (a, b - a)
        assert (row.n, row.form, row.prefix_chars, row.middle_chars, row.output, row.restored) == (len(text), form, *lengths, output, text)


def test_exceptions_turn_characters_into_bytes_and_back():
    for text in filter(None, TEXTS):
        index = fill_middle.Exceptions(text.encode())
        for at in {0, 1, len(text) // 2, len(text) - 1, len(text)}:
            assert index.to_byte(at) == len(text[:at].encode()) and index.to_character(index.to_byte(at)) == at


def _plain_codes(vectors, parts, entries, rounds):
    """Codebooks and codes by comparing every part with every entry."""
    points = np.floor(np.array(vectors, np.float32).astype(float) * 256).astype(int).reshape(len(vectors), parts, -1)
    books = points[:entries].transpose(1, 0, 2).copy()
    for turn in range(rounds + 1):
        apart = ((points[:, :, None] - books[None]) ** 2).sum(axis=3)
        code = apart.argmin(axis=2)
        for p in range(parts if turn < rounds else 0):
            for e in set(code[:, p].tolist()):
                mine = points[code[:, p] == e, p]
                books[p, e] = [sum(c) // len(mine) for c in mine.T.tolist()]
    return books, code, apart.min(axis=2).sum(axis=1)


@pytest.mark.parametrize("spread", [1.0, 0.01])  # the smaller one makes many ties and equal entries
def test_codes_equal_a_full_comparison(spark, spread):
    rng = np.random.default_rng(5)
    vectors = (rng.normal(size=(700, 12)) * spread).astype(np.float32).tolist()
    odd = [(1000, None, 1), (1001, [float("nan")] * 12, 1), (1002, [None] + [0.5] * 11, None), (1003, [float("inf")] * 12, 2), (1004, [], 2)]
    rows = [(i, v, None if i % 7 == 0 else i % 3) for i, v in enumerate(vectors)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<float>, label int").repartition(3)
    coded, books = vector_codes.encode(table, parts=4, entries=32)
    want, codes, errors = _plain_codes(vectors, 4, 32, 2)
    assert (books.entries == want).all()
    assert {r.vec_id: (r.code, r.error) for r in coded.collect()} == {i: ("".join(f"{c:02x}" for c in codes[i]), errors[i]) for i in range(700)}


def test_codes_of_few_and_of_no_vectors(spark):
    few = spark.createDataFrame([(1, [0.5] * 16, None), (1, [0.5] * 16, None)], "vec_id bigint, embedding array<double>, label string")
    assert [(r.code, r.error) for r in vector_codes.encode(few)[0].collect()] == [("00" * 16, 0)] * 2
    assert vector_codes.encode(few.limit(0))[0].collect() == []


def _plain_spans(texts, least):
    """The bytes of each text that are in a string of ``least`` bytes found at two places or more."""
    seen = {}
    for raw in texts:
        for i in range(len(raw) - least + 1):
            seen[raw[i:i + least]] = seen.get(raw[i:i + least], 0) + 1
    found = []
    for raw in texts:
        gone = bytearray(len(raw))
        for i in range(len(raw) - least + 1):
            if seen[raw[i:i + least]] > 1:
                gone[i:i + least] = b"\1" * least
        edges = [i for i in range(len(raw) + 1) if (gone[i - 1] if i else 0) != (gone[i] if i < len(raw) else 0)]
        found.append(list(zip(edges[::2], edges[1::2])))
    return found


@pytest.mark.parametrize("least, alphabet", [(40, "abcdefgh"), (9, "ab"), (64, "aé🎻")])
def test_repeated_spans_equal_brute_force(spark, monkeypatch, least, alphabet):
    rng = random.Random(least)
    monkeypatch.setattr(hot_keys, "SHARE", 20)  # so that some keys are hot
    word = lambda n: "".join(rng.choices(alphabet, k=n))
    shared = [word(least * n // 4) for n in (3, 4, 5, 9, 30)]
    texts = ["".join(rng.choice([word(rng.randrange(least * 2)), rng.choice(shared)]) for _ in range(rng.randrange(6))) for _ in range(120)]
    texts += [texts[5]] * 9 + [shared[4][:-1] + "!"] * 3 + ["a" * least * 3, (word(3) * least)[:least * 3]]
    docs = spark.createDataFrame([(i, t) for i, t in enumerate([*texts, None, ""])], "doc_id bigint, text string").repartition(5)
    raws = [t.encode() for t in texts]
    found = {}
    named = suffixes._texts(docs.withColumn("raw", docs.text), "text").distinct()
    for row in suffixes.repeated_spans(docs, least=least).join(named, ["h1", "h2"]).collect():
        assert bytes(row.raw) not in found
        found[bytes(row.raw)] = [tuple(s) for s in row.spans]
    want = _plain_spans(raws, least)
    assert {raw: spans for raw, spans in zip(raws, want) if spans} == found
    cleaned = {r.doc_id: r.text for r in suffixes.without_repeats(docs, least=least).collect()}
    assert len(cleaned) == len(texts) + 2 and cleaned[len(texts)] is None
    for i, (raw, spans) in enumerate(zip(raws, want)):
        edges = [0, *(x for s in spans for x in s), len(raw)]
        kept = b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2]))
        assert cleaned[i] == kept.decode("utf-8", "replace")


def test_hot_and_missing_keys_find_their_match(spark):
    rows = spark.createDataFrame([(None if i % 3 else i % 50, i) for i in range(3000)], "k int, v int")
    found = spark.createDataFrame([(None, "none"), (3, "three"), (0, "zero")], "k int, name string")
    got = hot_keys.join_unique(rows, found, ["k"], "left").collect()
    assert len(got) == 3000 and all(r.name == {None: "none", 3: "three", 0: "zero"}.get(r.k) for r in got)
    assert hot_keys.join_unique(rows, found, ["k"]).count() == sum(r.k in (None, 0, 3) for r in got)
