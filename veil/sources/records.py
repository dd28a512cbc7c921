"""Record sources and sinks: CSV lines into typed rows, and CSV release folders.

Lines arrive as ``(file, line_no, line)`` rows, the shape a text scan gives
(``record_lines_from_text`` builds it from files). Parsing is plain Spark
expressions, so it runs in parallel over any number of files and reports
exactly which lines failed instead of silently dropping them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

_INTEGER = r"^-?[0-9]+$"
# One field behind its comma: quoted up to the next comma, else all up to it. The
# possessive quantifiers keep matching linear and flat in long fields.
_QUOTED_FIELD = r',("[^"]*+(?:""[^"]*+)*+"(?=,|\z)|[^,]*+)'


def record_lines_from_text(spark: SparkSession, path: str) -> DataFrame:
    """Read text files into ``(file, line_no, line)``, one row per physical line.

    Large files are read by many tasks. Each numbers the lines of its part of a
    file; a count of the lines in every part gives the number each part starts from.
    """
    part = F.struct("file", "start")
    raw = spark.read.option("lineSep", "\n").text(path).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
        F.monotonically_increasing_id().alias("at"), F.regexp_replace("value", "\r$", "").alias("line"))
    sizes = raw.groupBy("file", "start").agg(F.min("at").alias("first"), F.count(F.lit(1)).alias("lines"))
    earlier = Window.partitionBy("file").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    firsts = sizes.select(part.alias("part"), "first", F.coalesce(F.sum("lines").over(earlier), F.lit(0)).alias("before"))
    return raw.join(firsts, part == F.col("part")).select(
        "file", (F.col("before") + F.col("at") - F.col("first") + 1).alias("line_no"), "line")


def _typed(text: Column, dtype: T.DataType, empty_is_null: bool) -> tuple[Column, Column]:
    """``(value, ok)`` for one text field under a declared type.

    An empty numeric field is null. An empty text field is null when
    ``empty_is_null``; otherwise only a missing field (null text) is.
    """
    empty = text.isNull() | (text == "")
    if isinstance(dtype, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        number = F.when(text.rlike(_INTEGER), text.try_cast(dtype))
        return F.when(~empty, number), empty | number.isNotNull()
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        number = text.try_cast(dtype)
        return F.when(~empty, number), empty | number.isNotNull()
    if isinstance(dtype, T.StringType):
        return (F.when(~empty, text) if empty_is_null else text), F.lit(True)
    raise TypeError(f"unsupported column type {dtype.simpleString()}")


def _classify(fields: Column, texts: list[Column], lines: DataFrame, schema: T.StructType,
           required, empty_is_null: bool) -> DataFrame:
    """Every line with its typed fields and ``status``: ``parsed`` or ``quarantine``."""
    required = tuple(required) or (schema.fieldNames()[0],)
    good = F.size(fields) == len(schema)
    values = []
    for text, field in zip(texts, schema.fields):
        value, ok = _typed(text, field.dataType, empty_is_null)
        good = good & ok
        if field.name in required:
            good = good & value.isNotNull()
        values.append(value.alias(field.name))
    status = F.when(F.coalesce(good, F.lit(False)), F.lit("parsed")).otherwise(F.lit("quarantine"))
    return lines.select("file", "line_no", "line", *values, status.alias("status"))


def split_classified(classified: DataFrame, schema: T.StructType) -> tuple[DataFrame, DataFrame]:
    """``(parsed, quarantine)`` from classified lines: typed rows, and raw bad lines."""
    parsed = classified.filter(F.col("status") == "parsed").select("file", "line_no", *schema.fieldNames())
    quarantine = classified.filter(F.col("status") == "quarantine").select("file", "line_no", "line")
    return parsed, quarantine


def parse_plain(lines: DataFrame, schema: T.StructType, required=()) -> tuple[DataFrame, DataFrame]:
    """Parse headerless CSV lines split at every comma; quotes are ordinary characters.

    A line parses if it has exactly as many fields as the schema, every
    numeric field is empty or a valid number of its type (integers in base
    10 with an optional minus sign, within range), and the ``required``
    columns (default: the first) are not empty. Empty fields read as null;
    text is kept exactly. Returns ``(parsed, quarantine)``: parsed rows keep
    ``file`` and ``line_no``; quarantine holds ``(file, line_no, line)`` of
    every other line.
    """
    return split_classified(classify_plain(lines, schema, required), schema)


def classify_plain(lines: DataFrame, schema: T.StructType, required=()) -> DataFrame:
    """Lines split at every comma, typed, with a parse ``status`` per line."""
    fields = F.split(F.col("line"), ",", -1)
    texts = [F.try_element_at(fields, F.lit(i + 1)) for i in range(len(schema))]
    return _classify(fields, texts, lines, schema, required, empty_is_null=True)


def parse_quoted(lines: DataFrame, schema: T.StructType, required=()) -> tuple[DataFrame, DataFrame]:
    """Parse CSV lines whose fields may be quoted in double quotes.

    A field that starts and ends with a double quote is unquoted and may hold
    commas and line ends, a doubled quote inside standing for one; a quote
    anywhere else is an ordinary character. An unquoted empty field reads as
    null and a quoted empty field as the empty string. Validity is as in
    ``parse_plain``.
    """
    return split_classified(classify_quoted(lines, schema, required), schema)


def classify_quoted(lines: DataFrame, schema: T.StructType, required=()) -> DataFrame:
    """Lines split at commas outside double quotes, unquoted, typed, with a ``status``."""
    fields = F.regexp_extract_all(F.concat(F.lit(","), "line"), F.lit(_QUOTED_FIELD), 1)
    texts = []
    for i in range(len(schema)):
        f = F.try_element_at(fields, F.lit(i + 1))
        inner = F.regexp_replace(f.substr(F.lit(2), F.char_length(f) - 2), '""', '"')
        texts.append(F.when(f.startswith('"') & f.endswith('"') & (F.char_length(f) > 1), inner).when(f == "", F.lit(None).cast("string")).otherwise(f))
    return _classify(fields, texts, lines, schema, required, empty_is_null=False)


def skip_first_line(lines: DataFrame) -> DataFrame:
    """Drop line 1 of every file, whatever it holds (a header line)."""
    return lines.filter(F.col("line_no") > 1)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Scan headerless, unquoted CSV files with a declared schema; fail on a bad line."""
    return (
        spark.read.schema(schema)
        .option("quote", "\u0000")
        .option("mode", "FAILFAST")
        .option("header", "false")
        .csv(path)
    )


def write_csv_by(df: DataFrame, path: str, partition_by: str, columns: list[str]) -> None:
    """Write ``columns`` as headerless CSV under one folder per ``partition_by`` value.

    Fields holding commas, quotes or line breaks are quoted with quotes
    doubled, blanks are kept, null is written as an empty unquoted field and
    the empty string as ``""``, so every value reads back unchanged. A folder
    cannot be named by the empty string: it is written as ``~``, and names of
    tildes alone get one more.
    """
    out = df.select(*columns, partition_by) if partition_by not in columns else df.select(*columns)
    if isinstance(df.schema[partition_by].dataType, T.StringType):
        out = out.withColumn(partition_by, F.regexp_replace(partition_by, r"\A(~*)\z", "~$1"))
    (
        out.write.mode("errorifexists")
        .partitionBy(partition_by)
        .option("header", "false")
        .option("escape", '"')
        .option("emptyValue", '""')
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        .csv(path)
    )


def read_csv_folders(spark: SparkSession, path: str, schema: T.StructType, partition_by: str) -> DataFrame:
    """Read folders written by ``write_csv_by`` back with the declared schema."""
    full = T.StructType([f for f in schema.fields if f.name != partition_by] + [T.StructField(partition_by, T.StringType())])
    back = (
        spark.read.schema(full)
        .option("header", "false")
        .option("multiLine", "true")
        .option("escape", '"')
        .option("mode", "FAILFAST")
        .option("ignoreLeadingWhiteSpace", "false")
        .option("ignoreTrailingWhiteSpace", "false")
        # An unquoted empty field is null, a quoted one the empty string: the
        # reader maps every token equal to nullValue to null, so nullValue must
        # not be the empty string here.
        .option("nullValue", "\u0000")
        .option("emptyValue", "")
        .csv(path)
    )
    return back.withColumn(partition_by, F.regexp_replace(partition_by, r"\A~(~*)\z", "$1"))


def write_records(df: DataFrame, path: str, fmt: str = "parquet", partition_by: str | None = None) -> None:
    """Write a masked table as a distributed release (parquet by default, or headerless CSV)."""
    writer = df.write.mode("errorifexists")
    if partition_by:
        writer = writer.partitionBy(partition_by)
    if fmt == "parquet":
        writer.parquet(path)
    elif fmt == "csv":
        writer.option("header", "false").option("escape", '"').option("emptyValue", '""').option(
            "ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false").csv(path)
    else:
        raise ValueError("format must be 'parquet' or 'csv'")
