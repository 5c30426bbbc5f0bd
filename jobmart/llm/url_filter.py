"""URL filter: rules for hosts and paths and, where none fits, a character language model.

URLs that the rules accept or reject train two Markov models of characters, smoothed
from one order to the next. A URL is accepted if its log-likelihood under the first,
less that under the second, per character, reaches a limit that is set on URLs held
out from training. Everything runs in built-in Spark functions.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from jobmart.sources.tables import read_table

#: (verdict, host, start of the path): a rule holds for the host and all below it; the longest that fits wins.
RULES = (("allow", "org", "/"), ("block", "example.org", "/es/"), ("block", "example.org", "/en/1"),
         ("allow", "com", "/fr/"), ("block", "com", "/de/"))

#: Characters that the models tell apart. All others are one more, and so is the start of a URL.
ALPHABET = "abcdefghijklmnopqrstuvwxyz0123456789/.-_%"
SYMBOLS = len(ALPHABET) + 2
START = SYMBOLS - 1
#: Weight of the shorter context in the estimate from a longer one, in characters.
PRIOR = 2.0
#: One labelled URL in this many is held out to set the limit.
HELD_OUT = 5


def parts(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    at = F.coalesce(F.instr(url, "://"), F.lit(0))
    rest = F.when(at > 0, F.substring(url, at + 3, F.length(url))).otherwise("")
    host = F.regexp_extract(rest, r"^([^/?#]*)", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, upper, upper.lower()), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def by_rules(rules: tuple = RULES) -> tuple[Column, Column]:
    """The longest rule that fits ``host`` and ``path``, and its verdict; null if none does."""
    rule = verdict = F.lit(None).cast("string")
    for says, host, path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((F.col("host") == host) | F.col("host").endswith("." + host)) & F.col("path").startswith(path)
        rule, verdict = F.when(fits, host + path).otherwise(rule), F.when(fits, says).otherwise(verdict)
    return rule, verdict


def trigrams() -> tuple[Column, Column]:
    """Codes of the characters of ``host`` and ``path``, after two that stand for the start; and, from the column
    ``codes``, each character with the two before it as one number below SYMBOLS ** 3."""
    characters = F.array_remove(F.split(F.lower(F.concat("host", "path")), ""), "")
    codes = F.concat(F.array(F.lit(START), F.lit(START)),
                     F.transform(characters, lambda c: F.instr(F.lit(ALPHABET), c)))
    place = F.sequence(F.lit(0), F.size("codes") - 3)
    return codes, F.when(F.size("codes") > 2, F.transform(
        place, lambda i: (F.get("codes", i) * SYMBOLS + F.get("codes", i + 1)) * SYMBOLS + F.get("codes", i + 2)))


def markov_model(grams: dict[int, int]) -> Callable[[int, int], float]:
    """Chance of a trigram's last character, given as many characters before it as ``order`` says (0 to 2).

    A context that never occurred leaves the estimate to the next shorter one.
    """
    tables, totals = ([defaultdict(int) for _ in range(3)] for _ in range(2))
    for gram, n in grams.items():
        for order in range(3):
            tables[order][gram % SYMBOLS ** (order + 1)] += n
            totals[order][gram % SYMBOLS ** (order + 1) // SYMBOLS] += n

    def chance(gram: int, order: int) -> float:
        if order < 0:
            return 1 / SYMBOLS
        gram %= SYMBOLS ** (order + 1)
        shorter = chance(gram, order - 1)
        total = totals[order].get(gram // SYMBOLS, 0)
        return (tables[order].get(gram, 0) + PRIOR * shorter) / (total + PRIOR)

    return chance


def log_ratios(counts: dict[str, dict[int, int]]) -> list[float]:
    """For every trigram, the log-probability of its last character among accepted URLs less that among rejected."""
    accepted, rejected = markov_model(counts["allow"]), markov_model(counts["block"])
    return [math.log(accepted(g, 2) / rejected(g, 2)) for g in range(SYMBOLS ** 3)]


def best_limit(bins: list[tuple[float, int, int]]) -> float:
    """The score from which on accepting errs least, as a share of each label; bins: (score, accepted, rejected).

    It lies halfway between the scores on both sides of it.
    """
    accepted, rejected = (max(1, sum(b[k] for b in bins)) for k in (1, 2))
    error, least, below, limit = 1.0, math.inf, -math.inf, -math.inf  # accepting all errs on all rejected
    for score, good, bad in sorted(bins):
        if error < least:
            least, limit = error, (below + score) / 2
        error, below = error + good / accepted - bad / rejected, score
    return limit


def filter_urls(urls: DataFrame, *, id_col: str = "page_id", url_col: str = "url", rules: tuple = RULES) -> DataFrame:
    """(id, host, path, rule, score, verdict) of every row.

    ``rule`` is null where the model decides. Null URLs, and those without ``://``, have an empty host
    and path and score 0. Without labelled URLs of both kinds all others are allowed.
    """
    host, path = parts(F.col(url_col))
    rule, label = by_rules(rules)
    codes, grams = trigrams()
    rows = (urls.select(F.col(id_col).alias("id"), host.alias("host"), path.alias("path"))
                .select("*", rule.alias("rule"), label.alias("label"), codes.alias("codes"))
                .select("id", "host", "path", "rule", "label", grams.alias("grams")))
    held_out = F.pmod(F.xxhash64("host", "path"), F.lit(HELD_OUT)) == 0
    labelled = rows.where(F.col("label").isNotNull())
    counts: dict[str, dict[int, int]] = {}
    for r in (labelled.where(~held_out).select("label", F.explode("grams").alias("gram"))
                      .groupBy("label", "gram").count().collect()):  # at most 2 * SYMBOLS ** 3 rows
        counts.setdefault(r["label"], {})[r["gram"]] = r["count"]
    if len(counts) < 2:
        return rows.select(F.col("id").alias(id_col), "host", "path", "rule", F.lit(0.0).alias("score"),
                           F.coalesce("label", F.lit("allow")).alias("verdict"))
    table = F.split(F.lit(",".join(f"{x:.3f}" for x in log_ratios(counts))), ",").cast("array<double>")
    total = F.aggregate("grams", F.lit(0.0), lambda score, gram: score + F.get(table, gram))
    score = F.coalesce(total / F.size("grams"), F.lit(0.0))
    bins = (labelled.where(held_out).select("label", F.round(score, 2).alias("score")).groupBy("score")
                    .agg(*(F.count_if(F.col("label") == kind).alias(kind) for kind in ("allow", "block"))))
    limit = best_limit([tuple(b) for b in bins.collect()])
    return (rows.select("*", score.alias("score"))
                .select(F.col("id").alias(id_col), "host", "path", "rule", "score", F.coalesce(
                    "label", F.when(F.col("score") >= limit, "allow").otherwise("block")).alias("verdict")))


def url_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether each page's URL is allowed, and the rule that says so, if any."""
    return filter_urls(read_table(spark, tables_dir, "pages"))
