"""Mix sources to target weights using weighted sampling without replacement (Efraimidis and Spirakis, 2006).

Each source first contributes as many full epochs as fit in its target. To fill the remainder, each document gets an
exponentially distributed key divided by its quality, and documents are sampled in ascending key order until their
sizes add up to the remainder.

To avoid sorting a whole source in one task, keys are grouped into ordered buckets. A prefix sum over the buckets
finds the one where the budget runs out, and a second prefix sum runs within that bucket. For n documents, each sum
covers O(sqrt(n)) rows. The result is one cutoff per source, so the text is never shuffled.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carelake.llm.corpus import null_to_empty, word_count
from carelake.operators.frames import unique_name
from carelake.operators.ordered import OrderedGroups, total
from carelake.operators.skew import Dimension, lookup_join
from carelake.workspace import stored, materialize_with_metrics

# Maps a source's name and position to its weight. Positions are zero-based, with names in code point order, nulls last.
WeightFunction = Callable[[Column, Column], Column]

_LOWEST_QUALITY, _HIGHEST_QUALITY = 1e-6, 1e6


def weights_by_name(
    weights: Mapping[str, float], default: float = 0.0
) -> WeightFunction:
    weight_map = F.map_from_arrays(
        F.lit(list(weights)), F.lit([float(weight) for weight in weights.values()])
    )
    return lambda name, position: F.coalesce(
        F.try_element_at(weight_map, name), F.lit(default)
    )


def weights_by_position(weights: Sequence[float]) -> WeightFunction:
    return lambda name, position: F.get(
        F.lit(list(weights)), (position % len(weights)).cast("int")
    )


def prose_char_ratio() -> Column:
    """Return a simple quality score: the fraction of characters in ``text`` that are letters or whitespace."""
    non_prose_count = F.regexp_count(null_to_empty(), F.lit(r"[^\p{L}\s]"))
    return 1 - F.try_divide(non_prose_count, F.length("text"))


class DataMixture:
    """A sampling plan that sets the number of copies of each row in ``docs`` (``doc_id``, ``source``, ``text``).

    The budget is ``budget_ratio`` times the total corpus size, split across sources by weight. Each target is capped
    at ``max_epochs`` times the source's size, and the excess is redistributed to the other sources. Documents are
    never split, so a source misses its target by at most half a document. ``size`` defaults to the word count and
    ``quality`` to ``prose_char_ratio``. The random draw depends only on ``seed``, id and text, so it is deterministic
    across reruns and task retries.

    A null source is treated as a separate source. Null or empty text has size 0. A source with zero size or weight
    contributes nothing. Documents with null, NaN or non-positive quality are sampled last. Duplicate rows all count,
    and are included or excluded together. Other columns are ignored, and empty input produces empty output.
    """

    def __init__(
        self,
        docs: DataFrame,
        weight_fn: WeightFunction,
        budget_ratio: float = 1.5,
        max_epochs: float = 2,
        size: Column | None = None,
        quality: Column | None = None,
        seed: int = 0,
    ):
        self._docs = docs
        self._group = F.struct(
            F.isnull("source").alias("unnamed"), F.col("source").alias("name")
        )
        self._key = _weighted_sampling_key(
            prose_char_ratio() if quality is None else quality, seed
        )
        size = F.greatest(word_count() if size is None else size.cast("long"), F.lit(0))
        keyed = docs.select(
            "doc_id",
            self._group.alias("group"),
            self._key.alias("key"),
            size.alias("size"),
        )
        self._drawn, self._rows, total_size = materialize_with_metrics(
            keyed, F.count("*"), F.coalesce(F.sum("size"), F.lit(0))
        )

        bucketed = self._drawn.withColumn("bucket", self._bucket(F.col("key")))
        bucket_sizes = stored(
            bucketed.groupBy("group", "bucket").agg(F.sum("size").alias("size"))
        )
        sources = bucket_sizes.groupBy("group").agg(F.sum("size").alias("source_size"))
        targets = Dimension.of(
            _compute_source_targets(
                sources, weight_fn, budget_ratio * total_size, max_epochs
            )
        )
        cutoff_buckets = Dimension.of(
            lookup_join(bucket_sizes, targets.pick("group", "rest"), ["group"])
            .withColumn("rest", F.col("rest") - _cumulative_size_before("bucket"))
            .where("0 < rest AND rest <= size")
            .select("group", "bucket", "rest")
        )
        cutoffs = (
            lookup_join(
                bucketed, cutoff_buckets, ["group", "bucket"], "inner", size=self._rows
            )
            .groupBy("group", "bucket", "rest", "key")
            .agg(F.sum("size").alias("size"))
            .withColumn(
                "taken",
                _cumulative_size_before("key") + F.col("size") / 2 < F.col("rest"),
            )
            .groupBy("group")
            .agg(
                F.max("bucket").alias("last_bucket"),
                F.max(F.when(F.col("taken"), F.col("key"))).alias("last_key"),
            )
        )
        self._plans = Dimension.of(targets.rows.join(cutoffs, "group", "left"))

    def report(self) -> DataFrame:
        """Return ``(doc_id, source, size, source_size, target, copies, taken)`` for every row, sampled or not."""
        plans = self._plans.pick("group", "struct(*) AS plan")
        copies = self._copies(F.col("plan"), F.col("key")).alias("copies")
        return (
            lookup_join(self._drawn, plans, ["group"], size=self._rows)
            .select(
                "doc_id",
                F.col("group.name").alias("source"),
                "size",
                "plan.source_size",
                "plan.target",
                copies,
            )
            .withColumn("taken", F.col("copies") * F.col("size"))
        )

    def documents(self) -> DataFrame:
        """Return the mixed corpus, with all input columns and one row per sampled copy."""
        group_col, key_col, plan_col, copy_col = map(
            unique_name, ("group", "key", "plan", "copy")
        )
        keyed = self._docs.withColumns({group_col: self._group, key_col: self._key})
        with_plan = lookup_join(
            keyed,
            self._plans.pick(f"group AS {group_col}", f"struct(*) AS {plan_col}"),
            [group_col],
            size=self._rows,
        )
        copies = F.array_repeat(
            F.lit(0), self._copies(F.col(plan_col), F.col(key_col)).cast("int")
        )
        return with_plan.withColumn(copy_col, F.explode(copies)).drop(
            group_col, key_col, plan_col, copy_col
        )

    def _bucket(self, key: Column) -> Column:
        """Bucket by log key. Its density is at most 1/e, so buckets stay small for any quality distribution."""
        return F.floor(F.log(key) * math.sqrt(self._rows))

    def _copies(self, plan: Column, key: Column) -> Column:
        within_cutoff = (self._bucket(key) < plan["last_bucket"]) | (
            key <= plan["last_key"]
        )
        return plan["epochs"] + F.when(within_cutoff, 1).otherwise(0)


def _weighted_sampling_key(quality: Column, seed: int) -> Column:
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), "doc_id", "text"), 12) + 0.5
    ) / 2**52
    weight = F.greatest(
        F.nanvl(quality.cast("double"), F.lit(0.0)), F.lit(_LOWEST_QUALITY)
    )
    return -F.log(uniform) / F.least(weight, F.lit(_HIGHEST_QUALITY))


def _cumulative_size_before(order_col: str) -> Column:
    return F.sum("size").over(Window.partitionBy("group").orderBy(order_col)) - F.col(
        "size"
    )


def _compute_source_targets(
    sources: DataFrame, weight_fn: WeightFunction, budget: float, max_epochs: float
) -> DataFrame:
    """Compute each source's ``target`` size, split into full ``epochs`` and a remainder, ``rest``.

    This is water-filling: once all excess is redistributed, every source is either at its cap or at a common level
    per unit of weight. With sources sorted by when they reach their caps, that level is the maximum obtained by
    capping a prefix of the sources and splitting the remaining budget among the others.
    """
    sources, num_sources = materialize_with_metrics(
        sources.withColumn("corpus", F.lit(0)), F.count("*")
    )
    indexed = OrderedGroups(sources, ["corpus"], ["group"], num_sources).before(
        sources, place=total(F.lit(1))
    )
    weight = F.greatest(
        weight_fn(F.col("group.name"), F.col("place")).cast("double"), F.lit(0.0)
    )
    limit = F.col("source_size") * float(max_epochs)
    weighted = indexed.select(
        *sources.columns, weight.alias("weight"), limit.alias("limit")
    )

    eligible = weighted.where("weight > 0").withColumn(
        "full_at", F.expr("limit / weight")
    )
    ordered = OrderedGroups(eligible, ["corpus"], ["full_at", "group"], num_sources)
    running_totals = ordered.after(
        ordered.before(eligible, held=total("limit")), later_weight=total("weight")
    )
    level = (
        running_totals.agg(
            F.max((budget - F.col("held")) / F.expr("weight + later_weight"))
        ).first()[0]
        or 0.0
    )
    return (
        weighted.select(
            "group",
            "source_size",
            F.least("limit", level * F.col("weight")).alias("target"),
        )
        .withColumn(
            "epochs", F.expr("coalesce(floor(try_divide(target, source_size)), 0)")
        )
        .withColumn("rest", F.expr("target - epochs * source_size"))
    )
