"""URL filtering by listed rules and by association rules mined from what they judge.

URLs that a listed rule fits are labelled examples.  FP-growth finds the combinations of
host and path words that go with one verdict, and rules with enough support and
confidence judge the URLs that no listed rule fits.  Words that only occur together, such
as those of a path that many URLs share, count as one word; otherwise every subset of them
would be a combination of its own.  Each mined rule is filed under its rarest word, so a URL
is compared only with rules that share it.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.session import written_once

#: Share of the labelled URLs that a word combination must occur in.  At most the mean
#: number of words of a URL divided by it can be frequent words.
MIN_SUPPORT = 0.005
#: Share of the labelled URLs with the combination that must have the verdict.
MIN_CONFIDENCE = 0.8


class Rule(NamedTuple):
    """Judges the URLs of ``host`` and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host, with A-Z in lower case, and path of a URL; both empty without ``://``."""
    rest = F.regexp_extract(url, r"(?s)^.*?://(.*)$", 1)
    host = F.regexp_extract(rest, r"^[^/?#]*", 0)
    path = F.regexp_extract(F.substring(rest, F.length(host) + 1, F.length(rest)), r"^[^?#]*", 0)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.coalesce(F.translate(host, upper, upper.lower()), F.lit("")), F.coalesce(path, F.lit(""))


def listed_rule(host: Column, path: Column, rules: list[Rule]) -> Column:
    """The longest rule that fits, as a struct of ``length, rule, verdict``; else null."""

    def judged(rule: Rule) -> Column:
        name = rule.host + rule.path
        fits = F.endswith(F.concat(F.lit("."), host), F.lit("." + rule.host)) & F.startswith(path, F.lit(rule.path))
        row = F.struct(
            F.lit(len(name)).alias("length"), F.lit(name).alias("rule"), F.lit(rule.verdict).alias("verdict")
        )
        return F.when(fits, row)

    return F.array_max(F.array(*map(judged, rules)))


def words_of(host: Column, path: Column) -> Column:
    """Distinct words of host and path, marked by where they stand."""
    part = lambda text, mark: F.transform(
        F.filter(F.split(text, r"[^\p{L}\p{N}]+"), lambda w: w != ""), lambda w: F.concat(F.lit(mark), w)
    )
    return F.array_distinct(F.concat(part(host, "host:"), part(path, "path:")))


def merged_words(labelled: DataFrame, min_support: float) -> dict[str, str]:
    """Frequent words of the labelled URLs; each stands for the first one of all those that
    occur in exactly the same URLs.

    Frequent words are few for any number of URLs, see :data:`MIN_SUPPORT`.
    """
    rows = labelled.withColumn("row", F.monotonically_increasing_id()).select("row", F.explode("words").alias("word"))
    where = [F.count("*").alias("n"), F.bit_xor(F.xxhash64("row")).alias("p"), F.bit_xor(F.xxhash64("row", "n")).alias("q")]
    words = rows.withColumn("n", F.lit(1)).groupBy("word").agg(*where)
    words = words.where(F.col("n") >= min_support * labelled.count())
    first = F.min("word").over(Window.partitionBy("n", "p", "q"))
    return {r.word: r.first for r in words.select("word", first.alias("first")).collect()}


def _merged(words: Column, merged: dict[str, str]) -> Column:
    """The words that ``words`` stand for, in order; infrequent ones are left out."""
    known = F.create_map(*(F.lit(x) for pair in merged.items() for x in pair))
    return F.array_sort(F.array_distinct(F.filter(F.transform(words, lambda w: known[w]), lambda w: w.isNotNull())))


def mine_rules(labelled: DataFrame, min_support: float, min_confidence: float) -> DataFrame:
    """Association rules from ``words`` to ``verdict``: ``word`` (the rarest of the rule),
    ``words, verdict, confidence, support``."""
    verdict = F.concat(F.lit("verdict:"), F.col("verdict"))
    model = FPGrowth(itemsCol="items", minSupport=min_support, minConfidence=min_confidence).fit(
        labelled.select(F.array_append("words", verdict).alias("items"))
    )
    rules = model.associationRules.select(
        F.col("antecedent").alias("words"),
        F.regexp_extract(F.col("consequent")[0], "^verdict:(.*)$", 1).alias("verdict"),
        "confidence",
        "support",
    ).where((F.col("verdict") != "") & ~F.exists("words", lambda w: w.startswith("verdict:")))
    counts = model.freqItemsets.where(F.size("items") == 1).select(F.col("items")[0].alias("word"), "freq")
    return (
        rules.withColumn("word", F.explode("words"))
        .join(counts, "word")
        .groupBy("words", "verdict", "confidence", "support")
        .agg(F.min_by("word", F.struct("freq", "word")).alias("word"))
    )


def judge_urls(
    pages: DataFrame,
    rules: list[Rule],
    default: str = "allow",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
    id_col: str = "page_id",
    url_col: str = "url",
) -> DataFrame:
    """Judge every URL: ``page_id, host, path, rule, verdict``.

    The longest listed rule that fits decides and is named in ``rule``.  Else the mined
    rule of highest confidence decides, of several the one with most support, then the
    one that blocks; a URL that none fits gets ``default``.

    A null URL, or one without ``://``, has an empty host and path.  Repeated rows are
    judged each time, null ids stay null, other columns are ignored, and an empty table
    gives no rows.
    """
    host, path = split_url(F.col(url_col))
    urls = pages.select(F.col(id_col).alias("page_id"), host.alias("host"), path.alias("path"))
    urls = written_once(
        urls.withColumn("listed", listed_rule(F.col("host"), F.col("path"), rules)).withColumn(
            "words", words_of(F.col("host"), F.col("path"))
        )
    )
    labelled = urls.where("listed is not null").select("words", "listed.verdict")
    merged = merged_words(labelled, min_support)
    if merged:
        urls = urls.withColumn("words", _merged(F.col("words"), merged))
        labelled = urls.where("listed is not null").select("words", "listed.verdict")
    mined = written_once(mine_rules(labelled, min_support, min_confidence))
    better = F.struct("confidence", "support", "verdict")
    verdicts = (
        urls.where("listed is null")
        .select(F.col("words").alias("has"))
        .distinct()
        .withColumn("word", F.explode("has"))
        .join(mined, "word")
        .where(F.size(F.array_except("words", "has")) == 0)
        .groupBy(F.col("has").alias("words"))
        .agg(F.max_by("verdict", better).alias("mined"))
    )
    return urls.join(verdicts, "words", "left").select(
        "page_id",
        "host",
        "path",
        "listed.rule",
        F.coalesce("listed.verdict", "mined", F.lit(default)).alias("verdict"),
    )
