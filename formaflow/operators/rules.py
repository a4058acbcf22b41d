"""Validation rules as arrays of reasons, computed in one projection."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def _for_flagged(conditions: list[Column], names: Column) -> Column:
    """``names``, built only where a condition is true: most rows break no rule."""
    broken = reduce(Column.__or__, [F.coalesce(cond, F.lit(False)) for cond in conditions])
    return F.when(broken, names).otherwise(F.array().cast("array<string>"))


def reasons(rules: Iterable[tuple[str, Column]]) -> Column:
    """Sorted distinct names of the rules whose condition is true.

    A condition that is NULL counts as false, so a rule only fires on a value
    it can judge.
    """
    rules = list(rules)
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    return _for_flagged([cond for _, cond in rules],
                        F.array_sort(F.array_distinct(F.array_compact(F.array(*flagged)))))


def ordered_reasons(rules: Iterable[tuple[str, Column]]) -> Column:
    """Names of the rules whose condition is true, in the given order."""
    rules = list(rules)
    flagged = [F.when(cond, F.lit(name)) for name, cond in rules]
    return _for_flagged([cond for _, cond in rules], F.array_compact(F.array(*flagged)))
