"""Sequential covering with reduced-error pruning (Fürnkranz and Widmer, 1994; Cohen, 1995)."""

from __future__ import annotations

import functools
import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import lit, when

_COMPARISONS = {"<=": operator.le, ">": operator.gt}


@dataclass(frozen=True)
class Condition:
    """A threshold predicate on one statistic."""

    statistic: str
    comparison: str
    threshold: float

    def holds(self, statistics: Mapping):
        """Evaluate the condition on statistics given as NumPy arrays or Spark columns."""
        return _COMPARISONS[self.comparison](statistics[self.statistic], self.threshold)

    def __str__(self) -> str:
        return f"{self.statistic} {self.comparison} {self.threshold:.4g}"


Rule = tuple[Condition, ...]


def covers(rule: Rule, statistics: Mapping):
    """Return whether all conditions of a rule hold."""
    return functools.reduce(
        operator.and_, (condition.holds(statistics) for condition in rule)
    )


@dataclass(frozen=True)
class DecisionList:
    """Rules evaluated in order, each a conjunction of conditions."""

    rules: tuple[Rule, ...]

    def first_match(self, statistics: Mapping[str, Column]) -> Column:
        """Build a ``CASE`` expression that returns the first matching rule as text, or null."""
        case_expr = when(lit(False), lit(None).cast("string"))
        for rule in self.rules:
            case_expr = case_expr.when(
                covers(rule, statistics), " AND ".join(map(str, rule))
            )
        return case_expr


def _best_condition(examples: np.ndarray, wanted: np.ndarray) -> Condition | None:
    """Find the condition with the highest FOIL gain, breaking ties by the widest relative gap."""
    best, best_score = None, (1e-9, 0.0)
    for name in examples.dtype.names:
        order = np.argsort(examples[name], kind="stable")
        values = examples[name][order]
        cum_positives = np.cumsum(wanted[order])
        splits = np.flatnonzero(np.diff(values))
        if not len(splits):
            continue
        low, high = values[splits], values[splits + 1]
        gap = (high - low) / (np.abs(high) + np.abs(low))
        coverage = {
            "<=": (cum_positives[splits], splits + 1),
            ">": (cum_positives[-1] - cum_positives[splits], len(values) - splits - 1),
        }
        for comparison, (true_positives, num_covered) in coverage.items():
            gain = true_positives * np.log(
                np.maximum(true_positives, 1) / num_covered / wanted.mean()
            )
            best_idx = np.lexsort((gap, gain))[-1]
            if (gain[best_idx], gap[best_idx]) > best_score:
                best_score = (gain[best_idx], gap[best_idx])
                best = Condition(
                    name, comparison, float(low[best_idx] + high[best_idx]) / 2
                )
    return best


def _grow_rule(examples: np.ndarray, wanted: np.ndarray) -> Rule:
    rule = []
    while wanted.any() and (condition := _best_condition(examples, wanted)):
        rule.append(condition)
        covered = condition.holds(examples)
        if covered.all():
            break
        examples = examples[covered]
        wanted = wanted[covered]
    return tuple(rule)


def _net_coverage(rule: Rule, examples: np.ndarray, wanted: np.ndarray) -> int:
    """Return the rule's true positives minus its false positives."""
    covered = covers(rule, examples)
    return int(2 * wanted[covered].sum() - covered.sum())


def learn_decision_list(
    names: Sequence[str],
    rows: Sequence[Sequence[float]],
    targets: Sequence[bool],
    min_support: int = 3,
    min_precision: float = 0.8,
) -> DecisionList:
    """Learn rules that cover the ``rows`` of statistics whose target is true.

    Each rule is grown on two thirds of the uncovered examples, then pruned to the shortest prefix
    with the best net coverage on the remaining third. Learning stops at the first rule whose net
    coverage on that pruning set is not positive, or that falls below ``min_support`` true positives
    or ``min_precision`` over all uncovered examples.
    """
    examples = np.array(list(map(tuple, rows)), [(name, float) for name in names])
    labels = np.array(targets, bool)
    rules = []
    while labels.any():
        held_out = np.where(labels, np.cumsum(labels), np.cumsum(~labels)) % 3 == 0
        unpruned_rule = _grow_rule(examples[~held_out], labels[~held_out])
        if not unpruned_rule:
            break
        score_rule = functools.partial(
            _net_coverage, examples=examples[held_out], wanted=labels[held_out]
        )
        rule = max(
            (unpruned_rule[:size] for size in range(1, len(unpruned_rule) + 1)),
            key=score_rule,
        )
        covered = covers(rule, examples)
        true_positives = labels[covered].sum()
        if score_rule(rule) <= 0 or true_positives < max(
            min_support, min_precision * covered.sum()
        ):
            break
        rules.append(rule)
        examples = examples[~covered]
        labels = labels[~covered]
    return DecisionList(tuple(rules))
