"""Personal data in texts: fixed forms, and identifiers learned from the words around known ones.

E-mail addresses, IP addresses, card and phone numbers are found by their form. They seed a
bootstrap: the words beside them are patterns, and other identifier-like tokens are instances.
Spark scores patterns by their instances and instances by their patterns, in turns. Patterns that
end with high confidence show which unknown identifiers are personal, and these are marked wherever
they occur.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cadenza.llm.hot_keys import join_unique
from cadenza.llm.storage import free_name, stored, table

#: Kinds with a fixed form, in the order in which spans that begin together are listed.
KINDS = ("email", "ip", "card", "phone")
#: Turns of scoring, the confidence a pattern needs, and how many different seeds it must have met.
TURNS, CONFIDENT, SEEDS = 3, 0.8, 5
#: The share of a single word's occurrences that must stand before identifiers for it to be a pattern.
CUE = 0.5
#: Different words that a task counts before it hands them over.
WORDS = 1 << 19

_DOMAIN = re.compile(r"[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+")
_LOCAL = re.compile(r"[A-Za-z0-9._%+-]+\Z")
_IP = re.compile(r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)")
_CARD = re.compile(r"[0-9]([\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TOKEN = re.compile(r"[\w+@%=/:.-]*")
_BESIDE = re.compile(r"[^\W\d_]+")


def luhn(digits: str) -> bool:
    """Whether a number's last digit is its Luhn check digit."""
    total = 0
    for i, c in enumerate(reversed(digits)):
        d = int(c) * (1 + i % 2)
        total += d - 9 * (d > 9)
    return total % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    last = 0
    while (at := text.find("@", last)) >= 0:
        start = at
        while start > last and (part := _LOCAL.search(text, max(last, start - 64), start)):
            start = part.start()
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            yield start, domain.end()
        last = domain.end() if domain else at + 1


def fixed_forms(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) of every e-mail and IP address, card and phone number, in order."""
    found = [("email", *span) for span in _emails(text)]
    if _DIGIT.search(text):
        found += [("ip", *m.span()) for m in _IP.finditer(text) if all(int(p.lstrip("0")[:4] or 0) < 256 for p in m[0].split("."))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and luhn(digits):
                found.append(("card", *m.span()))
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c.isdigit() for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0])))


def _identifiers(text: str, known: list[tuple[str, int, int]]) -> Iterator[tuple[int, int]]:
    """Tokens of at least 8 characters, 4 of them digits, that no known span touches."""
    done, passed = 0, 0
    while digit := _DIGIT.search(text, done):
        start = digit.start()
        while start > done and _TOKEN.fullmatch(text[start - 1]):
            start -= 1
        end = _TOKEN.match(text, digit.start()).end()
        while end > start and text[end - 1] in ".:-=/":
            end -= 1
        done = max(end, digit.end())
        while passed < len(known) and known[passed][2] <= start:
            passed += 1
        free = passed == len(known) or known[passed][1] >= end
        if free and end - start >= 8 and sum(c in "0123456789" for c in text[start:end]) >= 4:
            yield start, end


def patterns_beside(text: str, start: int, end: int) -> list[str]:
    """The lexical patterns of a span: one and two words before it, and the words on either side."""
    before = _BESIDE.findall(text[max(0, start - 80):start].lower())[-2:]
    after = _BESIDE.findall(text[end:end + 40].lower())[:1]
    return [" ".join(before[i:]) + " _" for i in range(len(before))] + ([f"{before[-1]} _ {after[0]}"] if before and after else [])


_SPANS = "array<struct<kind:string,start:int,end:int>>"
_SEEN = "array<struct<start:int,end:int,known:boolean,value:string,patterns:array<string>>>"


def _read(docs: DataFrame, key: str, text: str) -> DataFrame:
    """(key, content, base, seen): spans of fixed form, and all identifiers with their patterns."""

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        base_type = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        seen_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32()), ("known", pa.bool_()), ("value", pa.string()), ("patterns", pa.list_(pa.string()))]))
        for part in parts:
            bases, seens = [], []
            for value in part.column(2):
                body = value.as_py() or ""
                base = fixed_forms(body)
                spans = [(a, b, True) for _, a, b in base] + [(a, b, False) for a, b in _identifiers(body, base)]
                bases.append([dict(zip(("kind", "start", "end"), s)) for s in base])
                seens.append([{"start": a, "end": b, "known": k, "value": body[a:b], "patterns": patterns_beside(body, a, b)} for a, b, k in spans])
            yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(bases, base_type), pa.array(seens, seen_type)], names=["key", "content", "base", "seen"])

    rows = docs.select(docs[key].alias("key"), F.xxhash64(docs[text]).alias("content"), docs[text])
    return rows.mapInArrow(batches, f"key {docs.schema[key].dataType.simpleString()}, content bigint, base {_SPANS}, seen {_SEEN}")


def _word_counts(docs: DataFrame, text: str) -> DataFrame:
    """(word, n): how often each word stands in the texts, in small letters."""

    def rows(total: Counter) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(total), pa.string()), pa.array(list(total.values()), pa.int64())], names=["word", "n"])

    def count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = Counter()
        for part in parts:
            for value in part.column(0):
                total.update(_BESIDE.findall((value.as_py() or "").lower()))
            if len(total) >= WORDS:
                yield rows(total)
                total = Counter()
        yield rows(total)

    return docs.select(docs[text]).mapInArrow(count, "word string, n bigint").groupBy("word").agg(F.sum("n").alias("n"))


def _without_common_words(met: DataFrame, docs: DataFrame, text: str) -> DataFrame:
    """(pattern, instance, known) without the one-word patterns whose word mostly stands elsewhere, like "the".

    Each pair of a pattern and an instance is one row, with how often they ``met``.
    """
    pairs = stored(met.groupBy("pattern", "instance").agg(F.max("known").alias("known"), F.count("*").alias("met")))
    single = F.col("pattern").rlike(r"^\S+ _$")
    beside = pairs.where(single).groupBy("pattern").agg(F.sum("met").alias("beside"), F.count("*").alias("instances")).where(F.col("instances") >= SEEDS)
    cues = beside.withColumn("word", F.substring_index("pattern", " ", 1)).join(_word_counts(docs, text), "word").where(F.col("beside") >= CUE * F.col("n")).select("pattern")
    kept = join_unique(stored(pairs.where(single)), cues, ["pattern"])
    return stored(pairs.where(~single).unionByName(kept).drop("met"))


def confident_patterns(met: DataFrame) -> DataFrame:
    """(pattern) from (pattern, instance, known): those that stand beside personal data.

    A known instance scores 1, and an unknown one counts as a seed once its score is high. A pattern
    scores the mean of its instances, an unknown instance the best of its patterns, damped each turn. Only distinct pairs count, so that many copies of
    a text weigh no more than one.
    """
    pairs = met.groupBy("pattern", "instance").agg(F.max("known").alias("known")).withColumn("score", F.col("known").cast("double"))
    for turn in range(TURNS):
        scored = pairs.groupBy("pattern").agg(F.avg("score").alias("confidence"), F.count_if(F.col("score") >= CONFIDENT).alias("seeds"))
        if turn < TURNS - 1:
            best = pairs.join(scored.where(F.col("seeds") >= SEEDS), "pattern").groupBy("instance").agg((F.max("confidence") * 0.9).alias("best"))
            pairs = stored(pairs.join(best, "instance", "left").select("pattern", "instance", "known", F.when(F.col("known"), 1.0).otherwise(F.coalesce("best", F.lit(0.0))).alias("score")))
    return scored.where((F.col("confidence") >= CONFIDENT) & (F.col("seeds") >= SEEDS)).select("pattern")


def find(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(key, content, base, spans) per row; both are lists of (kind, start, end) in code points.

    ``base`` holds the spans of fixed form, ``spans`` these and the learned ones, of kind
    ``identifier``. ``content`` is the text's hash. Null and empty texts have no spans. Repeated
    rows get equal spans.
    """
    read = stored(_read(docs, key, text))
    seen = read.where("size(seen) > 0").select("key", "content", F.explode("seen").alias("s")).select("key", "content", "s.*").withColumn("instance", F.xxhash64("value"))
    met = _without_common_words(seen.select(F.explode("patterns").alias("pattern"), "instance", "known"), docs, text)
    personal = met.join(confident_patterns(met), "pattern").select("instance").distinct()
    learned = (
        seen.where("NOT known").join(personal, "instance", "left_semi").groupBy("key", "content")
        .agg(F.collect_set(F.struct(F.lit("identifier").alias("kind"), "start", "end")).alias("learned"))
    )
    # Null keys are matched too; most documents have no learned span, so this side stays small.
    same = (F.col("r.key").eqNullSafe(F.col("l.key"))) & (F.col("r.content") == F.col("l.content"))
    whole = F.expr("array_sort(CASE WHEN learned IS NULL THEN base ELSE concat(base, learned) END, (a, b) -> CASE WHEN a.start <> b.start "
                   f"THEN a.start - b.start ELSE {_place('a')} - {_place('b')} END)").alias("spans")
    return read.alias("r").join(learned.alias("l"), same, "left").select(F.col("r.key").alias(key), F.col("r.content").alias("content"), "base", whole)


def _place(span: str) -> str:
    return f"CAST(array_position(array({', '.join(repr(k) for k in (*KINDS, 'identifier'))}), {span}.kind) AS INT)"


def redact(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``docs`` with every span of personal data replaced by its kind in brackets.

    Overlapping spans are replaced as one, by the kind that begins first. Other columns stay.
    """
    names = docs.columns
    own_key, own_content, own_spans = (free_name(c, names) for c in ("own_key", "own_content", "own_spans"))
    spans = find(docs, key, text).where("size(spans) > 0").select(F.col(key).alias(own_key), F.col("content").alias(own_content), F.col("spans").alias(own_spans)).dropDuplicates([own_key, own_content])

    def clean(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = []
            for body, marked in zip(part.column(text).to_pylist(), part.column(own_spans).to_pylist()):
                pieces, last = [], 0
                for span in marked or ():
                    if span["start"] >= last:
                        pieces += [body[last:span["start"]], f"[{span['kind'].upper()}]"]
                    last = max(last, span["end"])
                texts.append("".join([*pieces, body[last:]]) if marked else body)
            columns = [pa.array(texts, pa.string()) if c == text else part.column(c) for c in names]
            yield pa.RecordBatch.from_arrays(columns, names=names)

    same = F.col(key).eqNullSafe(F.col(own_key)) & (F.xxhash64(F.col(text)) == F.col(own_content))
    joined = docs.join(spans, same, "left").select(*names, own_spans)
    return joined.mapInArrow(clean, docs.schema)


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where do documents hold personal data? Counts by kind and the places of all spans."""
    joined = lambda spans: F.expr(f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')")
    counts = [F.expr(f"CAST(size(filter(base, s -> s.kind = '{k}')) AS BIGINT)").alias(f"n_{k}") for k in KINDS]
    return find(table(spark, folder, "documents")).select("doc_id", *counts, F.sha2(joined("base"), 256).alias("base_sha256"), joined("spans").alias("spans"))
