"""Mixing the sources of a corpus to target weights by Pareto order sampling.

Every source gets a target number of words. The ratio of target to available words says how
often each of its texts is wanted: the whole part is given to every text as certain copies, and
the fraction is met by a sample. Longer texts are more likely to be in it: a text's inclusion odds are those of the wanted
fraction times its size over the mean size of its source, a quarter at least and four at most. Each text gets a random
number ``u``; texts are ranked by the odds of ``u`` over their inclusion odds, and the first ones are taken
until their words reach what is missing. All steps are DataFrame functions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailstar.llm.components import stored
from retailstar.llm.words import WORD_PATTERN

#: Texts in one slice of a source's ranking, on average.
SLICE_TEXTS = 20_000
#: How far the inclusion odds of a text may differ from those of one of mean size.
MOST_FAVOUR = 4.0


def source_targets(sizes: DataFrame, weights: Sequence[float], most_copies: int) -> DataFrame:
    """Target of every source in ``sizes`` (``source``, ``source_size``).

    Sources in order of code points, null last, get the ``weights`` in turn and share all words
    by them. None gets more than ``most_copies`` times its size; what it leaves is shared by the
    others by weight. With the sources in order of their limit per weight, the level at which
    the words are used up follows from running sums, without iterating. The table has one row
    per source.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    limit = F.col("source_size") * F.lit(float(most_copies))
    weighed = sizes.withColumn(
        "weight", F.element_at(F.array(*(F.lit(float(w)) for w in weights)), (F.row_number().over(in_order) - 1) % len(weights) + 1)
    ).withColumn("limit", limit)
    full_first = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    earlier = full_first.rowsBetween(Window.unboundedPreceding, -1)
    later = full_first.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    everything = Window.partitionBy()
    levels = weighed.withColumn("total", F.sum("source_size").over(everything)).withColumn(
        "level", (F.col("total") - F.coalesce(F.sum("limit").over(earlier), F.lit(0.0))) / F.sum("weight").over(later)
    )
    # The first source below its limit fixes the level for itself and all after it.
    level = F.min(F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.struct(F.col("limit") / F.col("weight"), "level")))
    return levels.withColumn("final", level.over(everything)["level"]).select(
        "source", "source_size", F.least("limit", F.coalesce(F.col("final") * F.col("weight"), "limit")).alias("target")
    )


def mix_sources(
    docs: DataFrame,
    id_column: str = "doc_id",
    text_column: str = "text",
    source_column: str = "source",
    weights: Sequence[float] = (5, 2, 1),
    most_copies: int = 3,
    seed: int = 7,
) -> DataFrame:
    """How often the mix takes every text.

    Returns one row per input row: ``id``, ``size`` (words), ``source_size`` and ``target`` of its
    source, ``copies`` (0 to ``most_copies``) and ``taken`` (copies times size). Null, empty and
    blank texts have size 0 and are never taken. Null is a source of its own. The draw depends only
    on ids, sizes and ``seed``, so a rerun takes the same texts; rows with the same id and size draw
    the same number and follow each other in the ranking. Other columns of ``docs`` are ignored,
    whatever their names.

    The ranking of a source is cut into slices of a fixed number of texts, whose words are summed
    first; only then are the texts of a slice put in order. A source with a third of all texts is
    therefore ranked by many tasks.
    """
    texts = stored(
        docs.select(
            F.col(id_column).cast("long").alias("id"),
            F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column), F.lit(WORD_PATTERN)).cast("long"), F.lit(0).cast("long")).alias("size"),
        ),
        "sizes",
    )
    sizes = texts.groupBy("source").agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("texts"))
    targets = stored(
        source_targets(sizes.select("source", "source_size"), weights, most_copies)
        .join(sizes.select(F.col("source").alias("s"), "texts"), F.expr("source <=> s"))
        .drop("s"),
        "targets",
    )
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    whole = F.floor(ratio + 1e-9)
    share = F.greatest(ratio - whole, F.lit(0.0))
    targets = targets.select(
        F.col("source").alias("s"),
        "source_size",
        "target",
        whole.alias("whole"),
        share.alias("share"),
        (share * F.col("source_size")).alias("missing"),
        F.ceil(F.col("texts") / SLICE_TEXTS).alias("slices"),
        (F.col("source_size") / F.col("texts")).alias("mean_size"),
    )
    uniform = (F.pmod(F.xxhash64("id", "size", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    share = F.least(F.greatest("share", F.lit(1e-12)), F.lit(1 - 1e-12))
    favour = F.least(F.greatest(F.col("size") / F.greatest("mean_size", F.lit(1e-9)), F.lit(1 / MOST_FAVOUR)), F.lit(MOST_FAVOUR))
    # Slices follow the ranking; were all texts favoured alike, this would be u itself, and slices equally long.
    odds = (uniform / (1 - uniform)) / favour
    ranked = texts.join(targets, F.expr("source <=> s")).drop("s").withColumns(
        {"rank": odds / (share / (1 - share)), "slice": F.floor(odds / (1 + odds) * F.col("slices"))}
    )
    slices = ranked.groupBy("source", "slice").agg(F.sum("size").alias("slice_size"))
    before = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    slices = slices.select(
        F.col("source").alias("s"), F.col("slice").alias("p"), F.coalesce(F.sum("slice_size").over(before), F.lit(0)).alias("before")
    )
    in_slice = Window.partitionBy("source", "slice").orderBy("rank", "id", "size").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.col("before") + F.coalesce(F.sum("size").over(in_slice), F.lit(0))
    # A text is taken if at least half of it lies before the point where the sample is complete.
    drawn = (reached + F.col("size") / 2 <= F.col("missing")) & (F.col("share") > 1e-9)
    copies = F.when(F.col("size") > 0, F.least(F.col("whole") + drawn.cast("long"), F.lit(most_copies))).otherwise(0)
    return (
        ranked.join(slices, F.expr("source <=> s and slice = p"))
        .withColumn("copies", copies.cast("long"))
        .select("id", "size", "source_size", "target", "copies", (F.col("copies") * F.col("size")).alias("taken"))
    )
