"""Masking policies: ordered steps applied one after another to a table.

A step is either a Python callable ``DataFrame -> DataFrame`` or a parsed
script command ``(command, args)``. ``reset`` discards every mask applied so
far and continues from the unmasked input. The whole policy builds one lazy
plan; nothing runs until the caller writes or collects the result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Mapping
from dataclasses import dataclass, field
from itertools import takewhile

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from veil import MARKER
from veil.common import staged
from veil.operators import aggregates, kanon, lookups, masks, ranking
from veil.plans.script_check import ScriptLine, column_kinds, require_runnable

Step = Callable[[DataFrame], DataFrame] | tuple[str, list[str]]

# Commands built on a global rank or clustering.
RANKED = {"UMicroaggregation", "shuffle", "kAnonymity"}


@dataclass
class PolicyContext:
    """Side inputs and options that script commands refer to by name.

    ``ancestors`` is the ``(outline, node, level, ancestor)`` table; a
    ``generalize c l`` command uses the outline named like the column.
    ``mappings`` is ``(map, key, replacement)`` and ``rules`` is
    ``(rule_set, condition, key, replacement)``. ``unique_key`` tells that no
    two rows have the same ``key``.
    """

    ancestors: DataFrame | None = None
    mappings: DataFrame | None = None
    rules: DataFrame | None = None
    key: str = "id"
    unique_key: bool = False
    seed: str | None = None
    on_missing_label: str = "suppress"
    microaggregation_remainder: str = "drop"
    k_block_size: int | None = None
    marker: str = MARKER
    order_by: tuple[str, ...] = ()
    outlines_for: Mapping[str, str] = field(default_factory=dict)


def _need(value, what: str):
    if value is None:
        raise ValueError(f"this policy needs {what}")
    return value


def command_step(command: str, args: list[str], ctx: PolicyContext) -> Callable[[DataFrame], DataFrame]:
    """Turn one parsed script command into a DataFrame transformation."""
    mk = ctx.marker
    if command == "suppress":
        return lambda df: masks.suppress(df, args[0], mk)
    if command == "blurring":
        return lambda df: masks.blur(df, args[0], int(args[1]), int(args[2]), mk)
    if command == "tokenize":
        return lambda df: masks.tokenize(df, args[0])
    if command == "addNoise":
        return lambda df: masks.scale(df, args[0], float(args[1]))
    if command == "bucketize":
        if "," in args[1]:
            bounds = [int(b) for b in args[1].split(",")]
            return lambda df: masks.bucket_bounds(df, args[0], bounds)
        return lambda df: masks.bucket_width(df, args[0], int(args[1]))
    if command == "generalize":
        outline = ctx.outlines_for.get(args[0], args[0])

        def gen(df: DataFrame) -> DataFrame:
            anc = _need(ctx.ancestors, "outline ancestors").filter(F.col("outline") == outline)
            return lookups.generalize(df, args[0], anc.select("node", "level", "ancestor"), int(args[1]),
                                      ctx.on_missing_label, mk)
        return gen
    if command == "substitute":
        def sub(df: DataFrame) -> DataFrame:
            table = _need(ctx.mappings, "mappings").filter(F.col("map") == args[1]).select("key", "replacement")
            return lookups.substitute(df, args[0], table)
        return sub
    if command == "conditionalSubstitute":
        def csub(df: DataFrame) -> DataFrame:
            table = _need(ctx.rules, "conditional rules").filter(F.col("rule_set") == args[2])
            return lookups.substitute_by(df, args[0], args[1], table.select("condition", "key", "replacement"))
        return csub
    if command == "average":
        return lambda df: aggregates.replace_with_mean(df, args[0], float(args[1]), _need(ctx.seed, "a seed")
                                                       if float(args[1]) else None)
    if command == "aggregate":
        return lambda df: aggregates.replace_with_group_sum(df, args[0], args[1])
    if command == "UMicroaggregation":
        return lambda df: aggregates.microaggregate(df, args[0], int(args[1]), [ctx.key, *ctx.order_by],
                                                    ctx.microaggregation_remainder, ctx.unique_key)
    if command == "shuffle":
        return lambda df: ranking.permute(df, args[0], ctx.key, ctx.seed, ctx.unique_key)
    if command == "kAnonymity":
        return lambda df: kanon.k_anonymize(df, int(args[0]), ctx.key, block_size=ctx.k_block_size, marker=mk)
    raise ValueError(f"unknown command {command!r}")


def apply_policy(df: DataFrame, steps: Iterable[Step], ctx: PolicyContext | None = None) -> DataFrame:
    """Apply ``steps`` in order, each to the previous result.

    ``("reset", [])`` returns to the input table. The columns that commands name,
    and whether they hold numbers, are checked for the whole policy before its
    first step; commands behind a Python step are checked when they are reached.
    """
    ctx = ctx or PolicyContext()
    steps = list(steps)
    current = df
    _check_commands(steps, df, df, ctx)
    for n, step in enumerate(steps):
        if callable(step):
            current = current.transform(step)
            _check_commands(steps[n + 1:], df, current, ctx)
            continue
        command, args = step
        if command == "reset":
            current = df
            continue
        current = current.transform(command_step(command, args, ctx))
        if command in RANKED and n < len(steps) - 1:
            # Later steps read this result several times.
            current = staged(current, "policy-step")
    return current


def _check_commands(steps: list[Step], source: DataFrame, current: DataFrame, ctx: PolicyContext) -> None:
    """Check the commands up to the next Python step, whose effect on the columns isn't known."""
    lines = [ScriptLine(step[0], tuple(step[1])) for step in takewhile(lambda s: not callable(s), steps)]
    require_runnable(lines, column_kinds(source.schema), key=ctx.key, current=column_kinds(current.schema))
