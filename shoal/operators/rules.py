"""Ordered classification rules compiled into a few column projections.

A rule either sets one column to a value or deletes rows, where its test holds. Tests:

* ``labels`` - the label is one of a set;
* ``label`` with ``estimate`` and/or ``percent`` - an exact label whose measures equal the given
  values (tells repeated labels apart);
* ``column`` / ``equals`` - a column holds a value, possibly written by an earlier rule.

Rules apply in order and later rules overwrite earlier ones. Consecutive rules are fused into one
stage (one ``F.when`` chain per target column, the latest rule first) until a rule reads a column
written inside the current stage, or deletes; then the stage is closed and a new one starts. The
plan therefore stays a handful of projections however long the rule list is.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Rule:
    """One classification rule; see the module docstring."""

    target: str | None = None
    value: str | None = None
    labels: tuple[str, ...] = ()
    label: str | None = None
    estimate: str | None = None
    percent: str | None = None
    column: str | None = None
    equals: str | None = None
    delete: bool = False
    reads: tuple[str, ...] = field(default=())

    def test(self) -> Column:
        cond = None

        def both(a, b):
            return b if a is None else a & b

        if self.labels:
            cond = both(cond, F.col("label").isin(*self.labels))
        if self.label is not None:
            cond = both(cond, F.col("label") == F.lit(self.label))
        if self.estimate is not None:
            cond = both(cond, F.col("estimate") == F.lit(Decimal(self.estimate)).cast("decimal(38,9)"))
        if self.percent is not None:
            cond = both(cond, F.col("percent") == F.lit(Decimal(self.percent)).cast("decimal(38,9)"))
        if self.column is not None:
            cond = both(cond, F.col(self.column) == F.lit(self.equals))
        if cond is None:
            raise ValueError("a rule needs a test")
        return F.coalesce(cond, F.lit(False))

    def columns_read(self) -> set[str]:
        read = {"label"} if (self.labels or self.label is not None) else set()
        if self.estimate is not None:
            read.add("estimate")
        if self.percent is not None:
            read.add("percent")
        if self.column is not None:
            read.add(self.column)
        return read | set(self.reads)


def _apply_stage(df: DataFrame, stage: list[Rule]) -> DataFrame:
    exprs: dict[str, Column] = {}
    for rule in reversed(stage):
        prev = exprs.get(rule.target)
        exprs[rule.target] = (F.when(rule.test(), F.lit(rule.value)) if prev is None
                              else prev.when(rule.test(), F.lit(rule.value)))
    return df.withColumns({c: e.otherwise(F.col(c)) for c, e in exprs.items()}) if exprs else df


def apply_rules(df: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Apply ``rules`` in order (see the module docstring)."""
    stage: list[Rule] = []
    written: set[str] = set()
    for rule in rules:
        if rule.delete:
            df = _apply_stage(df, stage).where(~rule.test())
            stage, written = [], set()
            continue
        if rule.columns_read() & written:
            df = _apply_stage(df, stage)
            stage, written = [], set()
        stage.append(rule)
        written.add(rule.target)
    return _apply_stage(df, stage)
