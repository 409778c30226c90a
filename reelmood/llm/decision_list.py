"""Decision lists of threshold rules, learned by sequential covering.

Each rule is grown by information gain on two thirds of the rows and pruned to its best prefix on
the remaining third (Cohen, "Fast effective rule induction", 1995). Covered rows are then removed.
All counts are Spark aggregations; only one row per step is collected to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Candidate thresholds lie between log-scale bins, with this many bins per power of two.
BINS_PER_DOUBLING = 16
# Minimum information gain in bits, roughly the description length of a condition.
MIN_GAIN = 4.0


@dataclass(frozen=True)
class Condition:
    measure: str
    is_above: bool
    threshold: float

    def holds(self) -> Column:
        value = F.col(self.measure)
        return value > self.threshold if self.is_above else value <= self.threshold

    def __str__(self) -> str:
        return f"{self.measure} {'>' if self.is_above else '<='} {self.threshold:g}"


@dataclass(frozen=True)
class Rule:
    """A rule that matches rows satisfying all of its conditions."""

    conditions: tuple[Condition, ...] = ()

    def fires(self) -> Column:
        return reduce(
            and_, (condition.holds() for condition in self.conditions), F.lit(True)
        )

    def __str__(self) -> str:
        return " AND ".join(map(str, self.conditions))


@dataclass(frozen=True)
class DecisionList:
    rules: tuple[Rule, ...] = ()

    def first_match(self) -> Column:
        """Build a single ``CASE WHEN`` returning the text of the first matching rule, or null."""
        if not self.rules:
            return F.lit(None).cast("string")
        first, *rest = self.rules
        first_case = F.when(first.fires(), str(first))
        return reduce(
            lambda acc, rule: acc.when(rule.fires(), str(rule)), rest, first_case
        )


def learn_decision_list(
    examples_df: DataFrame,
    feature_cols: Sequence[str],
    label_col: str,
    min_precision: float,
) -> DecisionList:
    """Learn rules over the non-negative ``feature_cols`` that predict when ``label_col`` is true.

    Training stops when no condition reaches ``MIN_GAIN`` or a pruned rule's precision is below
    ``min_precision``. Ties between conditions are broken by the widest margin around the threshold,
    then by the order of ``feature_cols``. ``examples_df`` is scanned repeatedly.
    """
    is_pruning_row = F.pmod(F.xxhash64(*feature_cols), F.lit(3)) == 0
    model = DecisionList()
    while True:
        uncovered_df = examples_df.filter(model.first_match().isNull())
        unpruned_rule = _grow_rule(
            uncovered_df.filter(~is_pruning_row), feature_cols, F.col(label_col)
        )
        if not unpruned_rule.conditions:
            return model
        rule, precision = _prune_rule(
            unpruned_rule, uncovered_df, is_pruning_row, F.col(label_col)
        )
        if precision < min_precision:
            return model
        model = DecisionList((*model.rules, rule))


def _grow_rule(df: DataFrame, feature_cols: Sequence[str], label: Column) -> Rule:
    rule = Rule()
    while best := _candidates(df.filter(rule.fires()), feature_cols, label).first():
        condition = Condition(
            feature_cols[best.measure],
            best.is_above,
            _rounded_midpoint(best.low, best.high),
        )
        rule = Rule((*rule.conditions, condition))
        if best.hits == best.covered:
            break
    return rule


def _candidates(df: DataFrame, feature_cols: Sequence[str], label: Column) -> DataFrame:
    """Return splits that reach ``MIN_GAIN``, best first. Each lies between ``low`` and ``high``."""
    exploded = F.posexplode(F.array(*feature_cols)).alias("measure", "value")
    values_df = df.select(label.alias("hit"), exploded)
    bins_df = values_df.groupBy(
        "measure", F.floor(F.log2("value") * BINS_PER_DOUBLING)
    ).agg(
        F.min("value").alias("least"),
        F.max("value").alias("low"),
        F.count_if("hit").alias("hits"),
        F.count("*").alias("covered"),
    )
    running_window = Window.partitionBy("measure").orderBy("low")
    full_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    positives = F.sum("hits").over(running_window)
    covered = F.sum("covered").over(running_window)
    total_positives = F.sum("hits").over(full_window)
    total_rows = F.sum("covered").over(full_window)

    def build_side(is_above: bool, positives: Column, covered: Column) -> Column:
        counts = positives.alias("hits"), covered.alias("covered")
        return F.struct(F.lit(is_above).alias("is_above"), *counts)

    sides = F.array(
        build_side(False, positives, covered),
        build_side(True, total_positives - positives, total_rows - covered),
    )
    splits_df = bins_df.select(
        "measure",
        "low",
        F.lead("least").over(running_window).alias("high"),
        (total_positives / total_rows).alias("prior"),
        sides.alias("sides"),
    )
    conditions_df = splits_df.dropna(subset="high").select("*", F.inline("sides"))
    gain = F.col("hits") * (F.log2(F.try_divide("hits", "covered")) - F.log2("prior"))
    margin = (F.col("high") - F.col("low")) / F.col("high")
    return conditions_df.filter(gain >= MIN_GAIN).orderBy(
        gain.desc(), margin.desc(), "measure", "low", "is_above"
    )


def _prune_rule(
    rule: Rule, df: DataFrame, is_pruning_row: Column, label: Column
) -> tuple[Rule, float]:
    """Return the shortest prefix with the best pruning-set score, and its precision on all rows."""
    prefixes = [Rule(rule.conditions[: n + 1]) for n in range(len(rule.conditions))]

    def build_metrics(prefix: Rule) -> Column:
        is_match = prefix.fires()
        signed_label = F.when(label, 1).otherwise(-1)
        score = F.zeroifnull(F.sum(F.when(is_match & is_pruning_row, signed_label)))
        precision = F.count_if(is_match & label) / F.count_if(is_match)
        return F.struct(score.alias("gained"), precision.alias("precision"))

    metrics = df.agg(*map(build_metrics, prefixes)).first()
    best_rule, best_metrics = max(
        zip(prefixes, metrics), key=lambda pair: pair[1].gained
    )
    return best_rule, best_metrics.precision


def _rounded_midpoint(low: float, high: float) -> float:
    """Return a value in ``[low, high)`` near the midpoint with few significant digits."""
    midpoint = (low + high) / 2
    tolerance = (high - low) / 4
    rounded = (float(f"{midpoint:.{digits}g}") for digits in range(1, 17))
    return next(
        (x for x in rounded if abs(x - midpoint) <= tolerance and low <= x < high), low
    )
