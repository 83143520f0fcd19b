"""Text operators against brute-force versions, exact round trips and held-out labels."""

import hashlib
import os
import random
import re
import time

import pytest
import tiktoken
import xxhash
from pyspark.sql import functions as F

from cadenza.llm import bpe, components, decontamination, html_text, personal_data, quality, simhash
from tests.conftest import data_dir

WORDS = "the of and to in that is was for on with as by at from river stone light bread paper".split()


def prose(seed: int, words: int = 60) -> str:
    draw = random.Random(seed)
    return " ".join(draw.choice(WORDS) + str(draw.randrange(40)) for _ in range(words))


def slow_fingerprint(text: str) -> int:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def families(links: dict) -> dict:
    """Smallest key reachable from each key, by walking all links."""
    found = {}
    for start in sorted(links):
        walk = [start]
        while walk:
            at = walk.pop()
            if at not in found:
                found[at] = start
                walk += links[at]
    return found


@pytest.mark.parametrize("text", ["", " \t\n", "One", "one TWO", "É A b\x0bc d", prose(1), prose(2, 900) + " end " * 700])
def test_fingerprint_equals_its_definition(text):
    assert simhash.fingerprint(text) == slow_fingerprint(text)


def test_a_long_text_has_the_same_fingerprint_in_pieces(monkeypatch):
    whole = simhash.fingerprint(prose(3, 500))
    monkeypatch.setattr(simhash, "PIECE", 50)
    assert simhash.fingerprint(prose(3, 500)) == whole


@pytest.mark.parametrize("crowded", [1000, 1])
def test_close_fingerprints_form_families(spark, monkeypatch, crowded):
    monkeypatch.setattr(simhash, "CROWDED", crowded)
    draw = random.Random(5)
    prints = set()
    for _ in range(12):
        at = draw.getrandbits(63)
        for _ in range(12):
            prints.add(at)
            for bit in draw.sample(range(63), draw.randint(1, 3)):
                at ^= 1 << bit
    links = {a: [b for b in prints if (a ^ b).bit_count() <= 2] for a in prints}
    pairs = simhash.close_pairs(spark.createDataFrame([(p,) for p in prints], "bits bigint"))
    found = {r.node: r.root for r in components.components(pairs, "a", "b").collect()}
    assert {p: found.get(p, p) for p in prints} == families(links)


def test_components_of_a_long_path_and_a_star(spark):
    links = [(i, i + 1) for i in range(60)] + [(500, i) for i in range(100, 140)] + [(7, 7), (None, 3)]
    got = {r.node: r.root for r in components.components(spark.createDataFrame(links, "a bigint, b bigint"), "a", "b").collect()}
    assert got == {**{i: 0 for i in range(61)}, **{i: 100 for i in [*range(100, 140), 500]}}


def test_main_text_keeps_the_article_only():
    page = """<html><head><title>T</title><script>var a = "<p>no</p>";</script></head><body>
    <header><h1>Site</h1></header><nav><ul><li>Home<li>News</ul></nav><div class="cookie-notice">We use cookies</div>
    <div id="sidebar"><p>Read more of our many other interesting stories today</p></div>
    <article><header><h1>A  headline</h1></header><p>First &amp; foremost,<br>this is <b>bold</b> text that goes on for a while.
    <p>Yes.</p><form><p>Subscribe now</p></form><ul><li>One point<li>Another</ul>
    <section class="comments"><p>A reader says that this is all wrong and goes on at length about it.</p></section></article>
    <footer>&copy; nobody</footer>"""
    assert html_text.main_text(page) == (
        "A headline\nFirst & foremost, this is bold text that goes on for a while.\nYes.\nOne point\nAnother")


@pytest.mark.parametrize("page", [None, "", "<p>", "<nav>Menu</nav>", "<script>x"])
def test_pages_without_text_are_empty(page):
    assert html_text.main_text(page) == ""


def test_plain_and_broken_pages():
    assert html_text.main_text("just text") == "just text"
    assert html_text.main_text("<div><p>cut off in the mid") == "cut off in the mid"
    assert len(html_text.main_text("<div>" * 3000 + "deep")) == 4


@pytest.mark.parametrize("sizes", [(700, 500, 300, 400, 800, 900, 300, 250, 600), (400,) * 10])
def test_paragraphs_in_blocks_of_their_own_are_one_text(sizes):
    texts = [prose(i, n)[:n].strip() for i, n in enumerate(sizes)]
    body = "".join(f"<div><p>{t}</p></div>" for t in texts)
    assert html_text.main_text(f"<html><body>{body}</body></html>") == "\n".join(texts)
    links = "<div><ul>" + "<li><a href='/'><b>Go</b></a></li>" * 12 + "</ul></div>"
    assert html_text.main_text(f"<html><body>{links}<div>{body}</div>{links}</body></html>") == "\n".join(texts)


@pytest.mark.parametrize("wrapper", ['div class="has-sidebar"', 'div id="page" class="no-comments"', 'div class="sidebar"', "form"])
def test_an_article_counts_inside_any_wrapper(wrapper):
    end = wrapper.split()[0]
    page = f"<body><{wrapper}><nav>Menu</nav><article><p>{prose(1)}</p><form>Your name</form></article></{end}><footer>nobody</footer>"
    assert html_text.main_text(page) == prose(1)


def test_forms_and_comments_around_articles():
    assert html_text.main_text(f"<body><form><nav>Menu</nav><div><p>{prose(1)}</p></div></form>") == prose(1)
    comment = f"<div class='comment-list'><article><p>{prose(2)}</p></article></div>"
    assert html_text.main_text(f"<body><article><p>{prose(1)}</p></article>{comment}") == prose(1)


def test_edit_distance_equals_the_full_table():
    def slow(item, text):
        row = [0] * (len(text) + 1)
        for i, a in enumerate(item, 1):
            new = [i]
            for j, b in enumerate(text, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (a != b)))
            row = new
        return min(row)

    draw = random.Random(1)
    for _ in range(500):
        item = "".join(draw.choice("abc") for _ in range(draw.randint(1, 9)))
        text = "".join(draw.choice("abc") for _ in range(draw.randint(0, 15)))
        assert decontamination.least_distance(decontamination.letter_masks(item), len(item), text) == slow(item, text)


def test_edited_passages_are_found_and_others_are_not(spark):
    item = prose(10, 30)
    edited = item.replace("the", "teh", 1).replace("stone", "stones", 1).upper()
    docs = [(1, prose(11) + "  " + item + "\n" + prose(12)), (2, prose(13) + " " + edited), (3, prose(14)), (4, None), (5, item[: len(item) // 2])]
    docs = spark.createDataFrame(docs, "doc_id bigint, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "yes")], "item_id bigint, text string")
    got = {(r.doc_id, r.item_id): r.edits for r in decontamination.leaks(docs, items).collect()}
    assert set(got) == {(1, 7), (2, 7)} and got[1, 7] == 0 and got[2, 7] > 0
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {3, 4, 5}


def test_short_items_are_found_as_whole_words(spark):
    texts = ["So 7 + 5 = 12, they say.", "7 + 5 = 120 and 27 + 5 = 12", "YES", "yesterday", "7 + 5 =  12", None]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "7 + 5 = 12"), (2, "yes"), (3, "")], "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.edits) for r in decontamination.leaks(docs, items).collect()} == {(0, 1, 0), (4, 1, 0), (2, 2, 0)}
    assert {r.doc_id for r in decontamination.without_leaks(docs, items).collect()} == {1, 2, 3, 5}


def test_one_of_each_family_stays_when_files_are_cut_anew(spark, tmp_path):
    docs = [(i, prose(i % 40, 30), "x") for i in range(400)]
    spark.createDataFrame(docs, "doc_id bigint, text string, row string").repartition(40).write.parquet(str(tmp_path / "docs"))
    cuts = {"spark.sql.files.openCostInBytes": "1", "spark.sql.leafNodeDefaultParallelism": "2"}
    try:
        for name, value in cuts.items():
            spark.conf.set(name, value)
        kept = simhash.one_of_each(spark.read.parquet(str(tmp_path / "docs")))
        spark.conf.set("spark.sql.leafNodeDefaultParallelism", "40")  # as if executors had come
        again = kept.select("*").collect()
    finally:
        for name in cuts:
            spark.conf.unset(name)
    assert sorted(r.doc_id % 40 for r in again) == list(range(40)) and again[0].row == "x"


FORMS = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def test_fixed_forms_equal_their_patterns():
    draw = random.Random(2)
    for _ in range(3000):
        text = "".join(draw.choice("a12@@.-% +(4)") for _ in range(draw.randint(0, 40)))
        want = []
        for place, (kind, form) in enumerate(FORMS.items()):
            for m in re.finditer(form, text):
                digits = re.sub("[^0-9]", "", m[0])
                good = {
                    "email": True, "ip": all(int(p) <= 255 for p in m[0].split(".")) if kind == "ip" else True,
                    "card": 12 <= len(digits) <= 19 and personal_data.luhn(digits), "phone": 9 <= len(digits) <= 15,
                }[kind]
                if good:
                    want.append((m.start(), place, kind, m.end()))
        assert personal_data.fixed_forms(text) == [(k, s, e) for s, _, k, e in sorted(want)]


def test_an_address_may_have_any_number_of_leading_zeros():
    zeros = "0" * 5000
    assert personal_data.fixed_forms(f"x 1.2.3.{zeros}7") == [("ip", 2, 5009)]
    assert personal_data.fixed_forms(f"x 1.2.3.{zeros} 1.2.3.{zeros}256") == [("ip", 2, 5008)]
    assert personal_data.fixed_forms("x 1.2.3." + "9" * 5000) == []


def test_identifiers_are_learned_from_their_context(spark):
    # Made-up contacts: the member numbers have no fixed form, but stand where addresses do.
    texts = [f"{prose(i, 5)} reach me under m{i}@mail.example for more" for i in range(8)]
    texts += ["You reach me under KX-4471-90 for more", "the build 2024-10-17-b is out", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    spans = {r.doc_id: [(s.kind, texts[r.doc_id][s.start:s.end]) for s in r.spans] for r in personal_data.find(docs).collect()}
    assert spans[0] == [("email", "m0@mail.example")]
    assert spans[8] == [("identifier", "KX-4471-90")]
    assert spans[9] == spans[10] == spans[11] == []
    clean = {r.doc_id: r.text for r in personal_data.redact(docs).collect()}
    assert clean[8] == "You reach me under [IDENTIFIER] for more" and clean[10] is None and "[EMAIL]" in clean[3]


def test_identifiers_are_learned_from_one_word_and_from_each_other(spark):
    # Made-up numbers: "tel" is the only constant word, and five member numbers also stand after "badge".
    words = [prose(i, 2) for i in range(80)]
    texts = [f"{words[i]} tel +49 30 {100000 + i} {words[i + 1]}" for i in range(60)]
    texts += [f"{words[i]} tel KX-4471-{i} {words[i + 5]}" for i in range(60, 65)]
    texts += [f"{words[i]} badge KX-4471-{i} {words[i + 7]}" for i in range(60, 65)]
    texts += [f"{words[70]} badge QZ-9035-77 {words[71]}", f"QZ-9035-77 {words[72]}", f"the build 2024-10-17-b {words[73]}"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")
    got = {r.doc_id: [texts[r.doc_id][s.start:s.end] for s in r.spans if s.kind == "identifier"] for r in personal_data.find(docs).collect()}
    assert [got[i] for i in range(60, 70)] == [[f"KX-4471-{i}"] for i in range(60, 65)] * 2
    assert got[70] == got[71] == ["QZ-9035-77"] and got[72] == got[0] == []


def test_tokens_equal_the_library_and_decode_to_the_text(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    ranks = bpe.read_ranks(path)
    model = tiktoken.Encoding("t", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    odd = ["", None, " ", "\n\n  x", "it's  we'll 'tis", "ÉTÉ ½ ٣ 漢字かな", "\U0001f600 𝒳y 𝟙", "a\x1c\x85 b​", "<|endoftext|>", "x" * 3000, prose(1, 3000)]
    draw = random.Random(3)
    odd += ["".join(draw.choice(" \t\n'stla éß1²!?\x1d-") for _ in range(60)) for _ in range(200)]
    docs = spark.createDataFrame([(i % 150, t) for i, t in enumerate(odd)], "doc_id int, text string").repartition(3).persist()
    got = bpe.decode(bpe.encode(docs, ranks).withColumn("kept", F.col("ids")), ranks).collect()
    want = sorted((i % 150, model.encode_ordinary(t or ""), (t or "").encode()) for i, t in enumerate(odd))
    assert sorted((r.doc_id, r.kept, bytes(r.decoded)) for r in got) == want
    assert sorted((r.doc_id, r.ids, bytes(r.decoded)) for r in bpe.encode(docs, ranks, decoded=True).collect()) == want


def test_long_texts_are_split_between_tokens(monkeypatch):
    text = prose(4, 400) + "   \n " + prose(5, 50)
    whole = [w for part in bpe.pre_tokens(text) for w in part]
    monkeypatch.setattr(bpe, "PIECE", 37)
    assert [w for part in bpe.pre_tokens(text) for w in part] == whole == bpe.regex.findall(bpe.PATTERN, text)


def test_token_digests(spark):
    docs = spark.createDataFrame([(1, "hello world"), (2, None)], "doc_id bigint, text string")
    rows = {r.doc_id: r for r in bpe.token_digests(docs).collect()}
    assert rows[1].decoded_sha256 == hashlib.sha256(b"hello world").hexdigest()
    assert (rows[2].n_tokens, rows[2].ids_sha256) == (0, hashlib.sha256(b"").hexdigest())


def test_quality_of_held_out_documents(spark):
    folder = data_dir("sf0.1")
    scored = quality.document_quality(spark, folder).where("held_out").join(spark.read.parquet(f"{folder}/labels.parquet"), "doc_id")
    right = scored.groupBy("quality").agg(F.avg((F.col("quality") == F.col("predicted")).cast("int")).alias("share")).collect()
    assert len(right) == 2 and min(r.share for r in right) > 0.95


def test_quality_without_two_kinds_of_labels(spark):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(1, 1), (2, None), (None, 0)], "doc_id bigint, quality int")
    scores = [r.score for r in quality.score(docs, quality.fit(docs, labels)).collect()]
    assert scores == pytest.approx([2 / 3, 2 / 3])


STORY = "<p>" + "This sentence of the story goes on for a while and says something. " * 4 + "</p>"


@pytest.mark.parametrize("page, first, lines", [
    ("<body><div><a href=1>Home</a> <a href=2>News</a> <a href=3>Sport</a></div><h1>Title</h1>" + STORY * 3 + "<p>© 2024 Example</p></body>", "Title", 4),
    ("<body><div class='werbung'>" + STORY * 2 + "</div><article><h1>T</h1>" + STORY * 3 + "</article></body>", "T", 4),
    ("<article><h1>T</h1>" + STORY + "<ul class='related-stories'><li><a>Another story</a></li><li><a>One more story</a></li></ul></article>", "T", 2),
    ("<article><h1>T</h1>" + STORY + "<div class='outbrain'><a>x one</a><a>y two</a><a>z three</a></div></article>", "T", 2),
])
def test_link_lists_adverts_and_rights_are_no_text(page, first, lines):
    found = html_text.main_text(page).split("\n")
    assert found[0] == first and len(found) == lines


@pytest.mark.parametrize("unclosed", ["<b><li>", "<li><b>x", "<!--", "<div><p><a>"])
def test_pages_of_unclosed_tags_take_time_in_proportion(unclosed):
    def seconds(repeats):
        start = time.process_time()
        html_text.main_text(unclosed * repeats)
        return time.process_time() - start

    assert seconds(80_000) < 16 * max(seconds(10_000), 0.02)
