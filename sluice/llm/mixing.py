"""Drawing a training mix from a tree of sources with target weights.

The tree has one level per grouping column, e.g. domain, language and source.
A token budget goes down the tree: children share their parent's budget by
weight, and what a child can't supply goes to its siblings before it would
reach other branches.  A leaf supplies its tokens up to ``epochs`` times.  Whole
epochs take every row; the last, partial epoch takes the rows that come first
in an order drawn from the seed and the epoch, while their tokens fit.

Only leaf totals, 256 sums per leaf and the rows near a leaf's cut are ever
grouped, so a leaf with most of the corpus is no larger for a task than others.
The texts are never shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sluice.llm.storage import save
from sluice.sources.tables import table_path

#: Weights of the corpus mix by level; values that are not listed weigh 1.
WEIGHTS = {
    "domain": {"long": 3.0, "short": 2.0},
    "lang": {"en": 5.0, "de": 2.0, "fr": 2.0, "es": 2.0},
    "source": {},
}
BUDGET = 0.8
EPOCHS = 4
SEED = 7

_DIGIT = 8  # bits of the drawn order that one pass settles
_PASSES = 2


def corpus_tree() -> dict[str, Column]:
    """Domain, language and source of a document; long texts have 4,096 bytes or more."""
    long = F.octet_length("text") >= 4096
    return {"domain": F.when(long, "long").otherwise("short"), "lang": F.col("lang"), "source": F.col("source")}


def token_estimate() -> Column:
    """Four bytes of UTF-8 text a token, rounded up; null texts have none."""
    return F.coalesce(F.ceil(F.octet_length("text") / 4), F.lit(0)).cast("long")


def share_out(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float,
              epochs: int) -> DataFrame:
    """Give every leaf its ``budget`` in tokens.

    ``leaves`` has the level columns and ``tokens``.  Children with the least
    supply for their weight are filled first; what remains is split by weight
    among the others, which is the highest common level that uses up the
    parent's budget.  Values with a weight of 0 get nothing, at any level, and
    their tokens count towards no parent's supply.
    """
    barred = F.lit(False)
    for level in levels:
        unwanted = [value for value, w in weights.get(level, {}).items() if w <= 0]
        barred = barred | F.coalesce(F.col(level).isin(unwanted), F.lit(False))
    tree = leaves.withColumn("supply", F.when(barred, 0).otherwise(F.col("tokens") * epochs))
    budgets = None
    for depth, level in enumerate(levels):
        above, here = levels[:depth], levels[:depth + 1]
        children = tree.groupBy(*here).agg(F.sum("supply").alias("supply"))
        weight = F.lit(1.0)
        for value, w in weights.get(level, {}).items():
            weight = F.when(F.col(level) == value, float(w)).otherwise(weight)
        children = children.withColumn("weight", weight).filter("weight > 0")
        if budgets is None:
            children = children.withColumn("given", F.lit(float(total)))
        else:
            children = children.join(budgets.withColumnRenamed("budget", "given"), above)
        by_need = Window.partitionBy(*above).orderBy(F.col("supply") / F.col("weight"), level)
        before = F.coalesce(F.sum("supply").over(by_need.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
        rest = F.sum("weight").over(by_need.rowsBetween(0, Window.unboundedFollowing))
        children = children.withColumn("step", (F.col("given") - before) / rest)
        line = F.max("step").over(Window.partitionBy(*above))
        budgets = children.select(*here, F.least(F.col("supply"), F.col("weight") * line).alias("budget"))
    return leaves.join(budgets, levels, "left").fillna(0.0, ["budget"])


def _draw(seed: int, epoch: Column, doc_id: Column) -> Column:
    """Place of a document in the order of an epoch: 63 bits from a hash."""
    return F.shiftrightunsigned(F.xxhash64(F.lit(seed), epoch, doc_id), 1)


def draw_mix(docs: DataFrame, tree: dict[str, Column], tokens: Column, weights: dict[str, dict[str, float]],
             budget: float, epochs: int = EPOCHS, seed: int = SEED, only_rows: bool = False) -> DataFrame:
    """Draw rows of ``docs`` to meet the weights of a source tree.

    ``budget`` is the size of the mix as a share of all tokens.  The result has
    the columns of ``docs``, the levels of ``tree``, ``n_tokens`` and ``epoch``
    (from 1), with one row per row and epoch in which it is drawn; own columns
    of the same names are replaced.  With ``only_rows`` it has the rows of ``docs``
    just as they were, and nothing else.  A null level value counts as an empty one.
    Rows without tokens take no budget and are drawn when their place comes up.
    Rows that share an id, or have none, share a place and are drawn together or
    not at all.  An empty table, or one without tokens, gives no rows.
    """
    levels = list(tree)
    # Own columns travel in a struct, so that no name can clash with them.
    rows = docs.select(F.struct("*").alias("row"), F.struct(
        *[F.coalesce(c.cast("string"), F.lit("")).alias(k) for k, c in tree.items()]).alias("leaf"),
        tokens.alias("n_tokens"), F.col("doc_id").alias("id"))
    slim = save(rows.select("leaf", "n_tokens", "id"), "mix-rows")
    leaves = save(slim.groupBy("leaf").agg(F.sum("n_tokens").alias("tokens")).select("leaf.*", "tokens"), "mix-leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    plan = share_out(leaves, levels, weights, budget * total, epochs).filter("tokens > 0")
    plan = save(plan.select(
        F.struct(*levels).alias("leaf"), F.floor(F.col("budget") / F.col("tokens")).alias("whole"),
        (F.floor("budget") - F.floor(F.col("budget") / F.col("tokens")) * F.col("tokens")).alias("left")), "mix-plan")

    # Find the last place that fits: the leading bits first, then whole places.
    cut = plan.withColumn("at", F.lit(0).cast("long"))
    placed = slim.join(plan.select("leaf", "whole"), "leaf").select(
        "leaf", "n_tokens", _draw(seed, F.col("whole"), F.col("id")).alias("place"))
    for done in range(_PASSES + 1):
        last = done == _PASSES
        low = 0 if last else 63 - _DIGIT * (done + 1)
        near = placed.join(cut, "leaf").filter(F.shiftrightunsigned("place", 63 - _DIGIT * done) == F.col("at"))
        sums = near.groupBy("leaf", "left", F.shiftrightunsigned("place", low).alias("next")).agg(
            F.sum("n_tokens").alias("n"))
        sums = sums.withColumn("upto", F.sum("n").over(Window.partitionBy("leaf").orderBy("next")))
        over = sums.filter(F.col("upto") > F.col("left")).groupBy("leaf").agg(
            F.min(F.struct("next", (F.col("left") - F.col("upto") + F.col("n")).alias("left"))).alias("first"))
        cut = save(over.select("leaf", F.col("first.next").alias("at"), F.col("first.left").alias("left")), "mix-cuts")
    plan = save(plan.join(cut.select("leaf", "at"), "leaf", "left"), "mix-drawn")

    drawn = rows.join(plan, "leaf")
    partly = (F.col("left") > 0) & (_draw(seed, F.col("whole"), F.col("id")) < F.col("at"))
    times = F.col("whole") + F.coalesce(partly, F.lit(False)).cast("long")
    drawn = drawn.filter(times > 0).withColumn("epoch", F.explode(F.sequence(F.lit(1).cast("long"), times)))
    if only_rows:
        return drawn.select("row.*")
    own = [F.col("row")[c].alias(c) for c in docs.columns if c not in {*levels, "n_tokens", "epoch"}]
    return drawn.select(*own, "leaf.*", "n_tokens", "epoch")


def corpus_mix(spark: SparkSession, base_dir: str) -> DataFrame:
    """The training mix of all ``documents``, by id, up to four epochs of scarce sources."""
    docs = spark.read.parquet(table_path(base_dir, "documents"))
    return draw_mix(docs, corpus_tree(), token_estimate(), WEIGHTS, BUDGET).drop("text", "n_chars")
