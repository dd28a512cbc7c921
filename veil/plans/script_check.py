"""Check operator scripts against declared tables before anything runs.

A script changes its table as it goes: a bucketed age is text, k-anonymity
removes the id and adds a size. The check carries the kind of every column from
line to line, so a command that would meet a missing column, a text where it
needs a number, or an unknown side input is found without reading any data.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NUMBER, TEXT = "number", "text"
NEEDS_NUMBER = {"addNoise", "bucketize", "average", "UMicroaggregation", "aggregate"}
MAKES_TEXT = {"suppress", "blurring", "tokenize", "bucketize", "generalize", "substitute", "conditionalSubstitute"}
# Commands whose second argument names a column too.
TWO_COLUMNS = {"conditionalSubstitute", "aggregate"}
# Commands that refer to a side input, and the argument that names it.
SIDE_INPUT = {"generalize": 0, "substitute": 1, "conditionalSubstitute": 2}


@dataclass(frozen=True)
class ScriptLine:
    command: str
    args: tuple[str, ...]
    valid: bool = True


def column_kinds(schema: T.StructType) -> dict[str, str]:
    """Whether each column holds numbers or text, as far as masks are concerned."""
    return {f.name: NUMBER if isinstance(f.dataType, T.NumericType) else TEXT for f in schema.fields}


def line_problem(line: ScriptLine, kinds: Mapping[str, str], inputs: Mapping[str, set[str]] | None,
                 key: str = "id") -> str | None:
    """The first reason why ``line`` can't run on columns of these ``kinds``, or null.

    ``syntax``, ``column`` (missing), ``type`` (text where a number is needed) or
    ``input``. ``inputs`` holds the known names by command; null leaves that check out.
    """
    if not line.valid:
        return "syntax"
    if line.command == "reset":
        return None
    named = [key] if line.command == "kAnonymity" else line.args[:2 if line.command in TWO_COLUMNS else 1]
    if any(c not in kinds for c in named):
        return "column"
    if line.command in NEEDS_NUMBER and kinds[named[0]] != NUMBER:
        return "type"
    if inputs is not None and line.command in SIDE_INPUT:
        if line.args[SIDE_INPUT[line.command]] not in inputs.get(line.command, ()):
            return "input"
    return None


def script_problems(lines: Iterable[ScriptLine], declared: Mapping[str, str],
                    inputs: Mapping[str, set[str]] | None = None, key: str = "id",
                    current: Mapping[str, str] | None = None) -> list[str | None]:
    """The problem of each line, in order. A line with a problem changes nothing for those after it.

    ``declared`` are the columns that ``reset`` goes back to, and those the script
    starts from unless ``current`` says otherwise.
    """
    kinds, problems = dict(declared if current is None else current), []
    for line in lines:
        problem = line_problem(line, kinds, inputs, key)
        problems.append(problem)
        if problem:
            continue
        if line.command == "reset":
            kinds = dict(declared)
        elif line.command == "kAnonymity":
            kinds = {c: TEXT for c in kinds if c != key} | {"size": NUMBER}
        elif line.command in MAKES_TEXT:
            kinds[line.args[0]] = TEXT
    return problems


def require_runnable(lines: Sequence[ScriptLine], declared: Mapping[str, str],
                     inputs: Mapping[str, set[str]] | None = None, key: str = "id",
                     current: Mapping[str, str] | None = None, what: str = "policy") -> None:
    """Raise, naming every line that has a problem, so that no part of a bad script runs."""
    found = script_problems(lines, declared, inputs, key, current)
    bad = [f"line {n} ({line.command or 'blank'}: {problem})"
           for n, (line, problem) in enumerate(zip(lines, found, strict=True), 1) if problem]
    if bad:
        raise ValueError(f"{what} has problems in {', '.join(bad)}; nothing was run")


def names_by_command(ancestors: DataFrame | None, mappings: DataFrame | None, rules: DataFrame | None) -> dict[str, set[str]]:
    """The outlines, maps and rule sets that exist, under the commands that refer to them."""
    tables = {"generalize": (ancestors, "outline"), "substitute": (mappings, "map"),
              "conditionalSubstitute": (rules, "rule_set")}
    return {command: {r[0] for r in table.select(column).distinct().collect()}
            for command, (table, column) in tables.items() if table is not None}


def check_scripts(scripts: DataFrame, columns: DataFrame, inputs: Mapping[str, set[str]]) -> DataFrame:
    """``(dataset, script, line_no, problem)`` for every script line on every declared dataset.

    ``scripts`` comes from ``load_policy_scripts`` and ``columns`` from
    ``load_record_schemas``. Scripts are checked in parallel; the declarations,
    a few names and types, go to every task.
    """
    declared: dict[str, dict[str, str]] = {}
    for row in columns.orderBy("dataset", "position").collect():
        kind = TEXT if row.spark_type == "string" else NUMBER
        declared.setdefault(row.dataset, {})[row.column_name] = kind

    def check(lines: pd.DataFrame) -> pd.DataFrame:
        lines = lines.sort_values("line_no")
        parsed = [ScriptLine(r.command, tuple(r.args), r.valid) for r in lines.itertuples()]
        found = [(dataset, lines["script"].iloc[0], number, problem) for dataset, kinds in declared.items()
                 for number, problem in zip(lines["line_no"], script_problems(parsed, kinds, inputs), strict=True)]
        return pd.DataFrame(found, columns=["dataset", "script", "line_no", "problem"])

    narrow = scripts.select("script", "line_no", "command", F.col("args"), "valid")
    return narrow.groupBy("script").applyInPandas(check, "dataset string, script string, line_no int, problem string")
