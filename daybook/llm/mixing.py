"""Mix sources to target weights under one token budget.

The sources form a tree of domains, languages and sources. The budget flows from
the root down: siblings share what their parent gets by weight, and one that
cannot use its share leaves the rest to its siblings. As a parent asks for no more
than its children can supply together, a shortage reaches the parent's own siblings
only when no child is left to take it up.

A leaf can be read several times. Each reading (epoch) has its own seeded order
of the documents; the last one stops where the leaf's budget ends.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from daybook.llm.tables import stored, table
from daybook.llm.word_columns import words

RANGE_BITS = 14
"""An order is cut into 2^14 ranges of equal width, of which one a leaf is sorted."""


@dataclass(frozen=True)
class Mixture:
    """Target weights and budget.

    ``weights`` has, for each level of the tree from the top, the weight of each
    name. Siblings whose names it lacks share the weight ``other`` equally. ``share`` is the budget
    as a share of all tokens of the corpus, and ``epochs`` how often a document may be used.
    """

    weights: Mapping[str, Mapping[str, float]]
    other: float = 0.05
    share: float = 0.8
    epochs: int = 2
    seed: int = 20220922
    names: Mapping[str, Column] = field(default_factory=dict)

    @property
    def levels(self) -> list[str]:
        return list(self.weights)

    def name(self, level: str) -> Column:
        """A document's name at a level; a null counts as an empty name."""
        return F.coalesce(self.names.get(level, F.col(level)).cast("string"), F.lit(""))

    def weight(self, level: str) -> Column:
        """The weight of a name; null if the mixture doesn't name it."""
        known = [x for name, weight in self.weights[level].items() for x in (F.lit(name), F.lit(float(weight)))]
        return F.create_map(*known)[F.col(level)] if known else F.lit(None).cast("double")

    def used(self) -> Column:
        """Whether a leaf has a weight at every level."""
        return F.least(F.lit(1.0), *(F.coalesce(self.weight(level), F.lit(self.other)) for level in self.levels)) > 0


def _shared(nodes: DataFrame, parents: list[str], level: str, mixture: Mixture) -> DataFrame:
    """Divide each parent's ``budget`` among its children, none getting more than its ``supply``.

    With the children in order of supply per weight, those before some point get
    all they can supply and the rest share what is left by weight. The right
    point is the one that gives the rest most.
    """
    siblings = Window.partitionBy(*parents)
    unnamed = F.lit(mixture.other) / F.count(F.when(F.col("weight").isNull(), 1)).over(siblings)
    nodes = nodes.withColumn("weight", mixture.weight(level)).withColumn("weight", F.coalesce("weight", unnamed))
    order = Window.partitionBy(*parents).orderBy(F.col("supply") / F.col("weight"), level)
    used = F.coalesce(F.sum("supply").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    sharing = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
    rate = F.max("rate").over(siblings)
    return (
        nodes.withColumn("rate", (F.col("budget") - used) / sharing)
        .withColumn("rate", rate)
        .withColumn("budget", F.least("supply", F.col("weight") * F.col("rate")))
        .drop("weight", "rate")
    )


def leaf_budgets(leaves: DataFrame, mixture: Mixture) -> DataFrame:
    """Add ``budget`` to leaves that have ``tokens``; those of weight zero at any level are left out."""
    levels = mixture.levels
    supply = F.when(mixture.used(), F.col("tokens") * float(mixture.epochs))
    leaves = leaves.withColumn("supply", supply)
    # The budget of the parents at each level, beginning with the root.
    parents = leaves.agg(F.least(F.sum("tokens") * mixture.share, F.sum("supply")).alias("budget"))
    parents = parents.withColumn("root", F.lit(0))
    leaves = leaves.where("supply is not null")
    for depth, level in enumerate(levels):
        above = ["root", *levels[:depth]]
        nodes = leaves.withColumn("root", F.lit(0)).groupBy(*above, level).agg(F.sum("supply").alias("supply"))
        parents = _shared(nodes.join(parents, above), above, level, mixture).drop("supply")
    return leaves.join(parents.drop("root"), levels).drop("supply")


def _tokens() -> Column:
    """A document's length: its number of words."""
    return F.size(words(F.col("doc.text"))).cast("long")


def _place(mixture: Mixture) -> Column:
    """A document's place in the epoch ``full``; equal rows share a place."""
    return F.xxhash64("row", "full", F.lit(mixture.seed))


def _with_names(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``docs`` as column ``doc`` beside its names in the tree and ``row``, a hash that tells rows apart."""
    names = [mixture.name(level).alias(level) for level in mixture.levels]
    return docs.select(F.struct("*").alias("doc"), F.xxhash64("doc_id", "text").alias("row"), *names)


def reading_plan(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """For each leaf, how many ``full`` epochs to read and the last place to read (``cut``) in the next one."""
    levels = mixture.levels
    counted = _with_names(docs, mixture).select(*levels, "row", _tokens().alias("tokens"))
    counted = stored(counted, "counted")
    leaves = counted.groupBy(*levels).agg(F.sum("tokens").alias("tokens"))
    leaves = leaf_budgets(leaves, mixture)
    # A budget of whole epochs must not lose one to rounding.
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    leaves = leaves.withColumn("full", full)
    leaves = leaves.withColumn("part", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("tokens")))
    leaves = stored(leaves.drop("tokens"), "leaf-budgets")

    shift = 64 - RANGE_BITS
    placed = counted.join(leaves, levels).withColumn("place", _place(mixture))
    placed = placed.withColumn("range", F.shiftright("place", shift))
    ranges = placed.groupBy(*levels, "range", "part").agg(F.sum("tokens").alias("tokens"))
    before = F.sum("tokens").over(Window.partitionBy(*levels).orderBy("range")) - F.col("tokens")
    ranges = ranges.withColumn("before", before)
    last = ranges.where("before <= part and before + tokens > part").select(*levels, "range", "before")
    last = stored(last, "last-ranges")

    inside = placed.join(last, [*levels, "range"])
    read = F.col("before") + F.sum("tokens").over(Window.partitionBy(*levels).orderBy("place"))
    cuts = inside.withColumn("read", read).where("read <= part").groupBy(*levels).agg(F.max("place").alias("place"))
    cut = F.coalesce(F.col("place"), F.shiftleft("range", shift) - 1)
    ends = last.join(cuts, levels, "left").select(*levels, cut.alias("cut"))
    return leaves.join(ends, levels, "left").select(*levels, "budget", "full", "cut")


def _chosen(docs: DataFrame, mixture: Mixture) -> DataFrame:
    plan = stored(reading_plan(docs, mixture), "reading-plan")
    copies = F.col("full") + F.coalesce((_place(mixture) <= F.col("cut")).cast("long"), F.lit(0))
    return _with_names(docs, mixture).join(plan, mixture.levels).withColumn("copies", copies).where("copies > 0")


def mixed(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """The rows of ``docs`` that the mixture takes, each as often as it is read.

    ``docs`` needs ``doc_id``, ``text`` and the columns of the tree. Tokens are words. Null
    and empty texts cost nothing and are taken or left by their place; equal rows
    fare alike. An empty table gives an empty result.
    """
    copies = F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))
    return _chosen(docs, mixture).select("doc", copies).select("doc.*")


def chosen_documents(docs: DataFrame, mixture: Mixture) -> DataFrame:
    """``doc_id``, the names in the tree, ``tokens`` and ``copies`` of every row that :func:`mixed` takes."""
    tokens = _tokens().alias("tokens")
    return _chosen(docs, mixture).select("doc.doc_id", *mixture.levels, tokens, "copies")


def corpus_mixture() -> Mixture:
    """The training mixture: half from the main crawl, half from the smaller sources, and over half in English."""
    domain = F.when(F.col("source") == "src0", "crawl").otherwise("collections")
    return Mixture(
        weights={
            "domain": {"crawl": 0.5, "collections": 0.5},
            "lang": {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15},
            "source": {},
        },
        names={"domain": domain},
    )


def mix_documents_job(spark: SparkSession, folder: str) -> DataFrame:
    """The documents that the training mixture takes, and how often."""
    return chosen_documents(table(spark, folder, "documents"), corpus_mixture())
