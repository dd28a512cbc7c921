"""Operator scripts: one masking command per line, checked against a grammar.

A script line is a command word followed by space-separated arguments:

    suppress c                      blurring c first last
    tokenize c                      addNoise c factor
    bucketize c width               bucketize c b1,b2,...
    generalize c level              substitute c map
    conditionalSubstitute c d rules average c deviation
    aggregate c by                  UMicroaggregation c n
    shuffle c                       kAnonymity k
    reset

Every line is validated before anything runs, so a bad line stops the job
instead of silently leaving a column unmasked.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_INT = r"-?[0-9]+"
_NUM = r"-?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][-+]?[0-9]+)?"

# Command word and the number of arguments it takes.
ARITY = {
    "suppress": 1,
    "blurring": 3,
    "tokenize": 1,
    "addNoise": 2,
    "bucketize": 2,
    "generalize": 2,
    "substitute": 2,
    "conditionalSubstitute": 3,
    "average": 2,
    "aggregate": 2,
    "UMicroaggregation": 2,
    "shuffle": 1,
    "kAnonymity": 1,
    "reset": 0,
}


def _is_int(c: Column) -> Column:
    return c.rlike(f"^{_INT}$") & c.try_cast("bigint").isNotNull()


def _is_num(c: Column) -> Column:
    return c.rlike(f"^{_NUM}$") & c.try_cast("double").isNotNull()


def _increasing_bounds(c: Column) -> Column:
    parts = F.split(c, ",", -1)
    ints = F.transform(parts, lambda p: F.when(_is_int(p), p.try_cast("bigint")))
    all_ints = F.forall(parts, lambda p: _is_int(p))
    pairs = F.arrays_zip(F.slice(ints, 1, F.size(ints) - 1), F.slice(ints, 2, F.size(ints)))
    rising = F.forall(pairs, lambda p: p.getField("0") < p.getField("1"))
    return F.when(F.size(parts) >= 2, all_ints & rising).otherwise(F.lit(False))


def _valid(command: Column, args: Column) -> Column:
    a = [args.getItem(i) for i in range(3)]
    n = F.size(args)
    nonempty = F.forall(args, lambda x: x != "")
    rules = {
        "suppress": F.lit(True),
        "tokenize": F.lit(True),
        "shuffle": F.lit(True),
        "substitute": F.lit(True),
        "conditionalSubstitute": F.lit(True),
        "aggregate": F.lit(True),
        "reset": F.lit(True),
        "blurring": _is_int(a[1]) & _is_int(a[2]) & (a[1].try_cast("bigint") >= 0) & (a[2].try_cast("bigint") >= 0),
        "addNoise": _is_num(a[1]),
        "bucketize": F.when(a[1].contains(","), _increasing_bounds(a[1])).otherwise(
            _is_int(a[1]) & (a[1].try_cast("bigint") > 0)
        ),
        "generalize": _is_int(a[1]) & (a[1].try_cast("bigint") >= 1),
        "average": _is_num(a[1]) & (a[1].try_cast("double") >= 0),
        "UMicroaggregation": _is_int(a[1]) & (a[1].try_cast("bigint") >= 1),
        "kAnonymity": _is_int(a[0]) & (a[0].try_cast("bigint") >= 2),
    }
    result = F.lit(False)
    for word, check in rules.items():
        result = F.when(command == word, (n == ARITY[word]) & nonempty & F.coalesce(check, F.lit(False))).otherwise(result)
    return result


def load_policy_scripts(lines: DataFrame) -> DataFrame:
    """Parse ``(script, line_no, line)`` into ``(script, line_no, command, args, valid)``.

    Lines split at single spaces; word 1 is the command (empty for a blank
    line) and the rest are its arguments. Column names are not checked here,
    only the grammar: command words are case-sensitive, numbers must parse,
    widths and levels must be in range and bounds strictly increasing.
    """
    words = F.split(F.col("line"), " ", -1)
    command = F.when(F.col("line") == "", F.lit("")).otherwise(words.getItem(0))
    args = F.when(F.col("line") == "", F.array().cast("array<string>")).otherwise(F.slice(words, 2, 1 << 20))
    parsed = lines.select("script", F.col("line_no").cast("int").alias("line_no"),
                          command.alias("command"), args.alias("args"))
    return parsed.withColumn("valid", F.coalesce(_valid(F.col("command"), F.col("args")), F.lit(False)))


def script_steps(scripts: DataFrame, script: str) -> list[tuple[str, list[str]]]:
    """The ordered ``(command, args)`` steps of one script; fails on any invalid line.

    A script is a short program, so its few lines are brought to the driver
    to build the plan.
    """
    rows = scripts.filter(F.col("script") == script).orderBy("line_no").collect()
    if not rows:
        raise ValueError(f"no script named {script!r}")
    bad = [r.line_no for r in rows if not r.valid]
    if bad:
        raise ValueError(f"script {script!r} has invalid lines {bad}; nothing was run")
    return [(r.command, list(r.args)) for r in rows]
