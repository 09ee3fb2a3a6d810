"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words.  Whole copies of it are certain; for the rest, documents
are drawn with chances in proportion to their length, so that few of them meet the target.
Every document gets a uniform random number and is ranked by its odds divided by the odds of
the document's chance.  The first ones in that order, up to the number of words wanted, are
taken once more.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from hostgraph.session import written_once

#: Documents are ranked within ranges of the logarithm of their rank, so many for each unit,
#: after the words of whole ranges are summed; so no task ranks a whole source.
RANGES = 256
SOURCE = ["source", "no_source"]


def source_targets(sizes: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Adds ``target`` to one row per source with its ``source_size``.

    Sources in code-point order, null last, take ``weights`` in turn.  Together they
    get as many words as they hold; none gets over ``most`` times its own, and what
    it would exceed that by goes to the others by weight.
    """
    place = F.row_number().over(Window.orderBy("no_source", "source")) - 1
    weight = F.array(*map(F.lit, weights))[place % len(weights)]
    sources = sizes.withColumn("weight", weight).withColumn("limit", most * F.col("source_size"))
    # Sources reach their limit in order of limit / weight.  With the first of them
    # at their limits, the rest get words by weight at the rate below; the rate is
    # highest when exactly those are limited that would exceed their limit.
    order = Window.orderBy(F.col("limit") / F.col("weight"), *SOURCE)
    total = lambda c: F.sum(c).over(Window.partitionBy())
    earlier = lambda c: F.sum(c).over(order) - F.col(c)
    rate = (total("source_size") - earlier("limit")) / (total("weight") - earlier("weight"))
    best = F.max("rate").over(Window.partitionBy())
    return sources.withColumn("rate", rate).select(
        *SOURCE,
        "source_size",
        F.least(F.col("limit").cast("double"), best * F.col("weight")).alias("target"),
    )


def word_count(text: Column) -> Column:
    """Number of runs without ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def mix_sources(
    docs: DataFrame,
    weights: tuple[int, ...] = (1, 2, 3),
    most: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
) -> DataFrame:
    """How often the mix takes each document: ``doc_id, size, source_size, target, copies``.

    ``size`` is in words, and so are ``source_size`` and ``target`` of the document's
    source.  The words taken of a source differ from its target by at most half a
    document.  No document is taken more than ``most`` times.

    Random numbers come from the id and ``seed``, so reruns agree.  Null texts have no
    words, a null source is a source of its own, repeated rows are documents of their
    own, other columns are ignored, and an empty table gives no rows.
    """
    source = F.col(source_col).cast("string")
    draw = (F.pmod(F.xxhash64(F.col(id_col), F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    sized = written_once(
        docs.select(
            F.col(id_col).alias("doc_id"),
            F.coalesce(source, F.lit("")).alias("source"),
            source.isNull().alias("no_source"),
            word_count(F.col(text_col)).alias("size"),
            draw.alias("draw"),
        )
    )
    log_odds = lambda p: F.log(F.col(p) / (1 - F.col(p)))
    drawn = F.when((F.col("chance") > 0) & (F.col("chance") < 1), log_odds("draw") - log_odds("chance"))
    ranked = sized.join(_chances(sized, weights, most), [*SOURCE, "size"]).withColumn("rank", drawn)
    ranked = written_once(ranked.withColumn("range", F.floor(F.col("rank") * RANGES)))
    ranges = ranked.where("range is not null").groupBy(*SOURCE, "range").agg(F.sum("size").alias("words"))
    earlier = F.sum("words").over(Window.partitionBy(*SOURCE).orderBy("range")) - F.col("words")
    within = Window.partitionBy(*SOURCE, "range").orderBy("rank", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    reached = F.col("earlier") + F.sum("size").over(within)
    columns = ["doc_id", "size", "source_size", "target"]
    chosen = (
        ranked.join(ranges.select(*SOURCE, "range", earlier.alias("earlier")), [*SOURCE, "range"])
        .withColumn("more", (reached - F.col("size") / 2 < F.col("wanted")).cast("long"))
        .select(*columns, (F.col("whole") + F.col("more")).alias("copies"))
    )
    certain = F.col("whole") + (F.col("chance") >= 1).cast("long")
    return chosen.unionByName(ranked.where("range is null").select(*columns, certain.alias("copies")))


def _chances(sized: DataFrame, weights: tuple[int, ...], most: int) -> DataFrame:
    """Per source and size of document: ``source_size, target``; ``whole`` copies that are
    certain; the ``chance`` of one more; and ``wanted``, the words still to be drawn.

    Chances are proportional to sizes.  Documents for which that would exceed 1 are certain,
    and the others share what these leave.
    """
    sizes = sized.groupBy(*SOURCE, "size").agg(F.count("*").alias("n"))
    sizes = sizes.withColumn("words", F.col("n") * F.col("size"))
    targets = source_targets(sizes.groupBy(*SOURCE).agg(F.sum("words").alias("source_size")), weights, most)
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)))
    targets = targets.withColumn("whole", whole).withColumn("rest", F.col("target") - F.col("whole") * F.col("source_size"))
    longest = Window.partitionBy(*SOURCE).orderBy(F.desc("size"))
    smallest = Window.partitionBy(*SOURCE).orderBy("size")
    # The rate, should all longer documents be certain and none of these.
    longer = F.sum("words").over(longest) - F.col("words")
    rate = F.coalesce(F.try_divide(F.col("rest") - longer, F.sum(F.col("words") * F.col("size")).over(smallest)), F.lit(0.0))
    every = Window.partitionBy(*SOURCE)
    fits = F.col("rate") * F.col("size") < 1
    return (
        sizes.join(targets, SOURCE)
        .withColumn("rate", rate)
        .withColumn("limit", F.max(F.when(fits, F.col("size"))).over(every))
        .withColumn("rate", F.max(F.when(F.col("size") == F.col("limit"), F.col("rate"))).over(every))
        .withColumn("chance", F.when(F.col("size") <= F.col("limit"), F.col("rate") * F.col("size")).otherwise(1.0))
        .withColumn("wanted", F.col("rest") - F.sum(F.when(F.col("chance") >= 1, F.col("words")).otherwise(0)).over(every))
        .select(*SOURCE, "size", "source_size", "target", "whole", "chance", "wanted")
    )


def take_copies(docs: DataFrame, mix: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """The rows of ``docs`` as often as ``mix`` takes them.

    Rows that share an id are taken equally often, as often as the one taken most.
    """
    copies = mix.groupBy(F.col("doc_id").alias("__id")).agg(F.max("copies").alias("__copies"))
    return (
        docs.join(copies, F.col(id_col).eqNullSafe(F.col("__id")))
        .where("__copies > 0")
        .withColumn("__copy", F.explode(F.sequence(F.lit(1), F.col("__copies"))))
        .select(*(docs[c] for c in docs.columns))
    )
