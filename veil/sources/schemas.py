"""Two-line schema files: column names on line 1, their types on line 2."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Type words accepted in schema files and the Spark type each one means.
TYPE_WORDS = {
    "BIGINT": "bigint",
    "INT": "int",
    "STRING": "string",
    "DOUBLE": "double",
    "FLOAT": "float",
}


def load_record_schemas(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Parse ``(dataset, line_no, line)`` schema lines into typed column lists.

    Returns ``(columns, rejected)``: columns are ``(dataset, position,
    column_name, spark_type)`` for every valid dataset; rejected are
    ``(dataset, reason)`` for a missing line, unequal numbers of names and
    types, or an unsupported type word (matched exactly, upper case only).
    """
    mapping = F.create_map(*[x for kv in TYPE_WORDS.items() for x in (F.lit(kv[0]), F.lit(kv[1]))])
    per_dataset = lines.groupBy("dataset").agg(
        F.max(F.when(F.col("line_no") == 1, F.col("line"))).alias("names"),
        F.max(F.when(F.col("line_no") == 2, F.col("line"))).alias("types"),
    )
    split = per_dataset.select(
        "dataset",
        F.split("names", ",", -1).alias("names"),
        F.split("types", ",", -1).alias("types"),
    )
    unsupported = F.filter("types", lambda t: mapping[t].isNull())
    reason = (
        F.when(F.col("names").isNull() | F.col("types").isNull(), F.lit("missing names or types line"))
        .when(F.size("names") != F.size("types"),
              F.format_string("%d names but %d types", F.size("names"), F.size("types")))
        .when(F.size(unsupported) > 0, F.concat(F.lit("unsupported type "), F.array_join(unsupported, ",")))
    )
    checked = split.withColumn("reason", reason)
    rejected = checked.filter(F.col("reason").isNotNull()).select("dataset", "reason")
    valid = checked.filter(F.col("reason").isNull())
    columns = valid.select(
        "dataset", F.posexplode(F.arrays_zip("names", "types")).alias("pos", "nt")
    ).select(
        "dataset",
        (F.col("pos") + 1).cast("int").alias("position"),
        F.col("nt.names").alias("column_name"),
        mapping[F.col("nt.types")].alias("spark_type"),
    )
    return columns, rejected


def declared_schema(columns: DataFrame, dataset: str) -> T.StructType:
    """The ``StructType`` declared for one dataset (a few rows of metadata)."""
    rows = columns.filter(F.col("dataset") == dataset).orderBy("position").collect()
    if not rows:
        raise ValueError(f"no valid schema declared for dataset {dataset!r}")
    return T.StructType.fromDDL(", ".join(f"`{r.column_name}` {r.spark_type}" for r in rows))
