"""URL filter: explicit host and path rules, and a character model for the URLs they don't cover.

Two variable-order Markov models over characters are counted by Spark, one on URLs that the rules
allow and one on those they block. Both are one table, which grows with the URLs: each run of
characters with how much it speaks for an allowed URL. A URL without a rule is judged by the mean
of its runs, against a threshold calibrated on URLs the models haven't seen.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cadenza.llm.storage import stored, table

#: (verdict, host and path). A rule holds for its host and all subdomains, below its path.
RULES = (
    ("allow", "com/"), ("block", "example.com/en/"), ("allow", "www.example.com/en/"), ("block", "net/es/"), ("block", "net/fr/"),
)
#: Bytes in a run: each one is predicted from up to ORDER - 1 before it. A run fits a long up to 7.
ORDER = 5
#: Weight of the shorter context's prediction.
SMOOTHING = 2.0
#: Evidence is added up in whole billionths, so that the order of adding doesn't matter.
UNIT = 1e9
#: Calibration sees differences in steps of this size, and no further than 10 from zero.
STEP = 0.01
#: Runs that a task hands over at a time.
ROWS = 1 << 18


def parsed(urls: DataFrame, url: str = "url") -> DataFrame:
    """``urls`` with ``host`` and ``path``; both are empty for a null url and one without ``://``."""
    form = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    return urls.withColumns({
        "host": F.translate(F.coalesce(F.regexp_extract(url, form, 1), F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"),
        "path": F.coalesce(F.regexp_extract(url, form, 2), F.lit("")),
    })


def _first_rule(rules: tuple[tuple[str, str], ...], value: int) -> Column:
    """Of the longest rule that fits, its verdict (0) or its text (1)."""
    found = None
    for rule in sorted(rules, key=lambda r: -len(r[1])):
        host, slash, path = rule[1].partition("/")
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(slash + path)
        found = F.when(fits, rule[value]) if found is None else found.when(fits, rule[value])
    return F.lit(None).cast("string") if found is None else found


def _text() -> Column:
    return F.regexp_replace(F.concat("host", "path"), "[0-9]+", "0")


def runs(texts: DataFrame) -> DataFrame:
    """(id, run, n, allowed, blocked): how often each run of bytes ends in a text of (id, text, allowed, blocked).

    ``run`` holds the last ``ORDER`` bytes, the latest lowest, with zeros before the text's start.
    ``allowed`` and ``blocked`` are the text's own, times ``n``.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for part in parts:
            for i, text, *known in zip(*(c.to_pylist() for c in part.columns)):
                data = np.frombuffer(bytes(ORDER - 1) + text.encode("utf-8", "surrogatepass"), np.uint8).astype(np.int64)
                run, n = np.unique(sum(data[ORDER - 1 - k:len(data) - k] << 8 * k for k in range(ORDER)), return_counts=True)
                held.append(np.array([np.full(len(run), i), run, n, n * known[0], n * known[1]]))
                size += len(run)
                if size >= ROWS:
                    yield batch(held)
                    held, size = [], 0
        if held:
            yield batch(held)

    def batch(held: list[np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(c) for c in np.concatenate(held, axis=1)], names=["id", "run", "n", "allowed", "blocked"])

    return texts.select("id", "text", "allowed", "blocked").mapInArrow(batches, "id bigint, run bigint, n bigint, allowed bigint, blocked bigint")


def evidence(found: DataFrame) -> DataFrame:
    """(run, weight) for each run in ``found``: its log-likelihood as allowed less that as blocked.

    A byte's chance after a context is its share there, smoothed by its chance after the context
    that is one byte shorter. A context has at most 256 continuations, so no group is large.
    """
    counts = stored(found.groupBy("run").agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")))
    chances = None
    for size in range(1, ORDER + 1):
        level = counts.groupBy(F.col("run").bitwiseAND((1 << 8 * size) - 1).alias("run")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked"))
        if chances is None:
            level = level.withColumns({"p_allowed": F.lit(1 / 256), "p_blocked": F.lit(1 / 256)})
        else:
            level = level.withColumn("shorter", F.col("run").bitwiseAND((1 << 8 * (size - 1)) - 1)).join(chances, "shorter")
        context = Window.partitionBy(F.shiftright("run", 8))
        share = lambda kind: (F.col(kind) + SMOOTHING * F.col(f"p_{kind}")) / (F.sum(kind).over(context) + SMOOTHING)
        level = level.select("run", share("allowed").alias("p_allowed"), share("blocked").alias("p_blocked"))
        chances = level.withColumnRenamed("run", "shorter")
    return level.select("run", F.round((F.ln("p_allowed") - F.ln("p_blocked")) * UNIT).cast("bigint").alias("weight"))


def threshold(seen: DataFrame) -> float:
    """Where the shares of misjudged allowed and blocked URLs add up to least.

    ``seen`` holds (difference, allowed, blocked). With URLs of only one verdict, or none, it is 0.
    """
    step = F.greatest(F.lit(-1000), F.least(F.lit(1000), F.floor(F.col("difference") / STEP)))
    steps = seen.groupBy(step.cast("int").alias("step")).agg(F.sum("allowed").alias("allowed"), F.sum("blocked").alias("blocked")).toPandas()
    counts = np.zeros((2, 2002))
    counts[:, steps["step"].to_numpy(int) + 1000] = steps[["allowed", "blocked"]].to_numpy(float).T
    if not counts.sum(axis=1).all():
        return 0.0
    shares = np.c_[[0, 0], (counts / counts.sum(axis=1, keepdims=True)).cumsum(axis=1)]
    wrong = shares[0] + 1 - shares[1]  # allowed URLs below the cut, blocked ones at or above it
    best = np.flatnonzero(wrong <= wrong.min() + 1e-12)
    return float(best[len(best) // 2] - 1000) * STEP


def differences(texts: DataFrame) -> DataFrame:
    """(text, allowed, blocked, difference) for the texts that no rule decides and a tenth of the others.

    ``texts`` holds distinct texts with how many of their URLs are allowed, blocked and undecided.
    The tenth, drawn by hash, is kept from the models.
    """
    apart = F.expr("pmod(xxhash64(text), 10) = 0")
    named = stored(texts.withColumns({"id": F.monotonically_increasing_id(), "apart": apart}))
    learned = named.withColumns({c: F.when(F.col("apart"), 0).otherwise(F.col(c)) for c in ("allowed", "blocked")})
    asked = named.where("apart OR undecided > 0")
    sums = runs(asked).join(evidence(runs(learned)), "run").groupBy("id").agg((F.sum(F.col("n") * F.col("weight")) / F.sum("n") / UNIT).alias("difference"))
    return stored(asked.join(sums, "id", "left").select(
        "text", *(F.when(F.col("apart"), F.col(c)).otherwise(0).alias(c) for c in ("allowed", "blocked")), F.coalesce("difference", F.lit(0.0)).alias("difference")))


def judge(urls: DataFrame, key: str = "page_id", url: str = "url", rules: tuple[tuple[str, str], ...] = RULES) -> DataFrame:
    """(key, host, path, rule, verdict, difference) per row.

    The longest rule that fits gives the verdict, and ``difference`` is null. Without one, the
    character models decide: ``difference`` is how much more the URL is like an allowed one, per
    character. A null url, or one without ``://``, has an empty host and path and is judged as an
    empty text, whose difference is 0. Repeated rows are judged alike.
    """
    split = parsed(urls.select(urls[key].alias("key"), urls[url].alias("url")))
    ruled = stored(split.select("key", "host", "path", _first_rule(rules, 1).alias("rule"), _first_rule(rules, 0).alias("verdict"), _text().alias("text")))
    is_ = lambda verdict: F.count_if(F.col("verdict").eqNullSafe(F.lit(verdict)))
    judged = differences(ruled.groupBy("text").agg(is_("allow").alias("allowed"), is_("block").alias("blocked"), is_(None).alias("undecided")))
    verdict = F.when(F.col("difference") >= threshold(judged), "allow").otherwise("block")
    others = ruled.where("verdict IS NULL").join(judged.select("text", "difference"), "text").withColumn("verdict", verdict)
    decided = ruled.where("verdict IS NOT NULL").withColumn("difference", F.lit(None).cast("double"))
    return decided.unionByName(others).select(F.col("key").alias(key), "host", "path", "rule", "verdict", "difference")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Which crawled pages may be used, judged by their URLs alone?"""
    return judge(table(spark, folder, "pages"))
