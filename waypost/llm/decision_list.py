"""Learn a decision list of threshold rules by sequential covering, using only built-in Spark functions.

Each rule is grown on two thirds of the remaining examples, one condition at a time by information gain, then pruned on
the held-out third (Cohen, "Fast Effective Rule Induction", 1995). Covered examples are removed before the next rule is
learned. Each step is a single aggregation over the examples; only histograms are collected to the driver.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, pairwise
from operator import and_

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    floor,
    lit,
    log,
    pmod,
    signum,
    when,
    xxhash64,
)

from waypost.llm.steps import store

# Candidate thresholds lie between log-scale bins, so doubles of any magnitude need only thousands of bins.
BINS_PER_LOG_UNIT = 12
MIN_BIN_WIDTH = 1e-4

# Minimum count (support) and fraction (precision) of bad examples among those a rule covers.
MIN_SUPPORT = 2
MIN_PRECISION = 0.8

# Thresholds with a wide margin generalize better to unseen examples, so their gain is weighted higher.
MARGIN_BONUS = 2


@dataclass(frozen=True)
class Condition:
    """A predicate: ``feature > threshold`` if ``above`` is true, otherwise ``feature <= threshold``."""

    feature: str
    above: bool
    threshold: float

    def holds(self, features: Mapping[str, Column]) -> Column:
        value = features[self.feature]
        return coalesce(
            value > self.threshold if self.above else value <= self.threshold,
            lit(False),
        )

    def __str__(self) -> str:
        return f"{self.feature} {'>' if self.above else '<='} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def first_match(rules: Sequence[Rule], features: Mapping[str, Column]) -> Column:
    """Build a ``CASE WHEN`` returning the first matching rule's description, or null. Null features never match."""
    case_expr = when(lit(False), lit(""))
    for rule in rules:
        case_expr = case_expr.when(
            _covers(rule, features), " and ".join(map(str, rule))
        )
    return case_expr


def learn_rules(examples: DataFrame, features: Mapping[str, Column]) -> list[Rule]:
    """Learn rules matching examples that are not ``good``, stopping at the first rule rejected during pruning.

    Ties between conditions are broken by feature name. Returns no rules unless both classes are present.
    """
    feature_exprs = [
        value.cast("double").alias(name) for name, value in features.items()
    ]
    in_grow_set = pmod(xxhash64("doc_id"), lit(3)) > 0
    remaining = store(
        examples.select(*feature_exprs, "good", in_grow_set.alias("growing")),
        "examples",
    )
    feature_cols = {name: col(name) for name in features}
    rules = []
    while rule := _prune_rule(
        _grow_rule(remaining.filter("growing"), feature_cols), remaining, feature_cols
    ):
        rules.append(rule)
        remaining = remaining.filter(~_covers(rule, feature_cols))
    return rules


def _covers(rule: Rule, features: Mapping[str, Column]) -> Column:
    return reduce(and_, (condition.holds(features) for condition in rule), lit(True))


def _grow_rule(examples: DataFrame, features: Mapping[str, Column]) -> Rule:
    """Greedily add the best-scoring condition until no good examples are covered or no split improves precision."""
    rule, good_covered = (), True
    while good_covered:
        bins = _compute_histograms(examples.filter(_covers(rule, features)), features)
        splits = [
            split
            for _, hist in groupby(bins, lambda row: row.feature)
            for split in _candidate_splits(list(hist))
        ]
        if not splits:
            break
        _, condition, good_covered = max(splits, key=lambda split: split[0])
        rule += (condition,)
    return rule


def _compute_histograms(
    examples: DataFrame, features: Mapping[str, Column]
) -> list[Row]:
    values = examples.unpivot("good", list(features), "feature", "value").filter(
        F.abs("value") < math.inf
    )
    bin_id = floor(
        signum("value")
        * (log(F.abs("value") + MIN_BIN_WIDTH) - math.log(MIN_BIN_WIDTH))
        * BINS_PER_LOG_UNIT
    )
    bins = values.groupBy("feature", bin_id).agg(
        count_if(~col("good")).alias("bad"),
        count_if("good").alias("good"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    return sorted(bins.collect())


def _candidate_splits(bins: list[Row]) -> Iterator[tuple[float, Condition, int]]:
    """Yield the score, condition and good-example count for each split of one feature that improves precision."""
    n_bad = sum(row.bad for row in bins)
    n_good = sum(row.good for row in bins)
    bad_below = good_below = 0
    for lower, upper in pairwise(bins):
        bad_below = bad_below + lower.bad
        good_below = good_below + lower.good
        margin = (upper.low - lower.high) / (abs(upper.low) + abs(lower.high))
        for above, bad, good in (
            (False, bad_below, good_below),
            (True, n_bad - bad_below, n_good - good_below),
        ):
            if bad * n_good > good * n_bad:
                gain = bad * math.log2(bad / (bad + good) * (n_bad + n_good) / n_bad)
                condition = Condition(
                    lower.feature, above, (lower.high + upper.low) / 2
                )
                yield gain * (1 + MARGIN_BONUS * margin), condition, good


def _prune_rule(
    rule: Rule, examples: DataFrame, features: Mapping[str, Column]
) -> Rule:
    """Return the shortest rule prefix with the best holdout score, or ``()`` if its support or precision is too low."""
    if not rule:
        return ()
    prefix_counts = [
        count_if(_covers(rule[: i + 1], features)) for i in range(len(rule))
    ]
    coverage = examples.groupBy("growing", "good").agg(array(*prefix_counts)).collect()

    def count_covered(i: int, good: bool, *growing_flags: bool) -> int:
        return sum(
            counts[i]
            for growing, is_good, counts in coverage
            if is_good == good and growing in growing_flags
        )

    def score(i: int) -> float:
        return (
            count_covered(i, False, False) * (1 - MIN_PRECISION)
            - count_covered(i, True, False) * MIN_PRECISION
        )

    best = max(range(len(rule)), key=score)
    bad = count_covered(best, False, False, True)
    good = count_covered(best, True, False, True)
    return (
        rule[: best + 1]
        if score(best) >= 0 and bad >= max(MIN_SUPPORT, MIN_PRECISION * (bad + good))
        else ()
    )
