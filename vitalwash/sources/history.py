"""History exports: the loaded history table and raw CSV export lines.

A history export is a CSV file whose header names the columns in a
file-specific order, with a blank first name for the saved index.  Given the
lines as rows (file, line number, text), ``parse_csv_lines`` maps each data
line to columns through its own file's header, entirely with Spark's CSV
expression parser.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from vitalwash.columns import CSV_NA_TOKENS, READING_FIELDS
from vitalwash.functions.parsing import lenient_date, lenient_double
from vitalwash.session import cut_lineage

HISTORY_DDL = (
    "row_index bigint, id string, temperature double, date string, hour double, "
    "calories double, distance double, bpm double, steps double, age string, "
    "gender string, bmi string, resting_hr double, spo2 double, mood string, device_note string"
)
# Numeric columns of the history table (NaN counts as missing in them).
HISTORY_NUMERIC = ("row_index", "temperature", "hour", "calories", "distance", "bpm", "steps",
                   "resting_hr", "spo2")
CSV_LINES_DDL = "line_id bigint, file_name string, line_no int, line string"
_NUMERIC_FIELDS = ("temperature", "hour", "calories", "distance", "bpm", "steps")


def read_history(spark: SparkSession, path: str) -> DataFrame:
    """The loaded history table."""
    return spark.read.parquet(path)


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """Raw export lines as rows: line_id, file_name, line_no, line."""
    return spark.read.schema(CSV_LINES_DDL).parquet(path)


def _csv_struct(text: Column, width: int) -> Column:
    schema = ", ".join(f"_c{i} string" for i in range(width))
    # Quotes inside a quoted field are doubled, as CSV writers produce them.
    return F.from_csv(text, schema, {"mode": "PERMISSIVE", "nullValue": "\u0000", "escape": '"'})


def _split_fields(df: DataFrame, text: Column, out: str, keep: Sequence[str],
                  width: int) -> DataFrame:
    """Parse ``text`` once into a struct column, then turn it into an array.

    The parse is a separate projection so that it runs once per line rather
    than once per field read from it.
    """
    parsed = df.select(*keep, _csv_struct(text, width).alias("__parsed"))
    return parsed.select(*keep, F.array(*[F.col("__parsed")[f"_c{i}"]
                                          for i in range(width)]).alias(out))


def _strip_line(line: Column) -> Column:
    """Remove a leading byte-order mark and a trailing carriage return."""
    return F.regexp_replace(F.regexp_replace(line, "^\\x{FEFF}", ""), "\r$", "")


def _missing_to_null(value: Column, tokens: Sequence[str]) -> Column:
    return F.when(~value.isin(*tokens), value)


def type_history_text(df: DataFrame, *, truncate_steps: bool = False) -> DataFrame:
    """Type text history columns as message fields are typed; ``steps`` keeps
    its double value unless ``truncate_steps``."""
    from vitalwash.functions.parsing import whole_number

    exprs = {c: lenient_double(c) for c in _NUMERIC_FIELDS}
    if truncate_steps:
        exprs["steps"] = whole_number(exprs["steps"])
    exprs["date"] = lenient_date("date")
    exprs["row_index"] = F.col("row_index").try_cast("bigint")
    return df.withColumns(exprs)


def parse_csv_lines(lines: DataFrame, *, na_tokens: Sequence[str] = CSV_NA_TOKENS,
                    keep_date_text: bool = False) -> DataFrame:
    """Typed readings from raw export lines, each file read by its own header.

    Line 1 of a file is its header; the blank first name is the saved index
    (``row_index``).  Later non-empty lines are split on commas (quoted
    fields may hold commas) and mapped to columns by name; names missing from
    a file, or fields missing from a short line, are NULL; columns other than
    the reading fields are dropped.  ``na_tokens`` mean NULL in every column.

    Headers are one row per file and are written as a table before they join
    the lines: their size is then known, and the lines of a large file are not
    gathered by its name.
    """
    text = _strip_line(F.col("line"))
    # The CSV parser reads an empty name as NULL; names compare as text.
    first = lines.filter(F.col("line_no") == 1)
    # Fields beyond the widest header have no name.
    width = first.agg(F.max(F.size(F.split("line", ",")))).first()[0] or 1
    headers = _split_fields(first.withColumnRenamed("file_name", "__hf"), text, "__raw_names", ["__hf"], width)
    headers = headers.select("__hf", F.transform("__raw_names", lambda x: F.coalesce(x, F.lit("")))
                             .alias("__names"))
    headers = cut_lineage(headers)
    data = _split_fields(lines.filter((F.col("line_no") > 1) & (text != "")), text, "__fields",
                         ["file_name", "line_no"], width)
    joined = data.join(headers, data["file_name"] == headers["__hf"], "inner")

    def field(name: str) -> Column:
        pos = F.array_position(F.col("__names"), F.lit(name))
        raw = F.when(pos > 0, F.try_element_at(F.col("__fields"), pos.cast("int")))
        return _missing_to_null(raw, na_tokens)

    cols = [field("").alias("row_index")] + [field(c).alias(c) for c in READING_FIELDS]
    out = joined.select("file_name", "line_no", *cols)
    if keep_date_text:
        out = out.withColumn("date_text", F.col("date"))
    out = type_history_text(out)
    tail = ["date_text"] if keep_date_text else []
    return out.select("file_name", "line_no", "row_index", *READING_FIELDS, *tail)


def csv_scan(spark: SparkSession, path: str, *, na_tokens: Sequence[str] = CSV_NA_TOKENS) -> DataFrame:
    """Read headed CSV export files directly with Spark's CSV source.

    All columns are read as text (no inference pass over the data), the
    missing-value tokens become NULL before typing, and the blank-named index
    column becomes ``row_index``.  Reading fields that the export lacks are
    NULL.  All files must have the same header; reading fails at a file whose
    header differs.  Such exports belong in ``parse_csv_lines``.
    """
    reader = spark.read.option("header", True)
    names = [c.strip("\ufeff") for c in reader.csv(path).columns]
    names = ["" if c == "_c0" else c for c in names]
    schema = StructType([StructField(c, StringType()) for c in names])
    # Not enforcing the schema makes Spark compare it with each file's header.
    raw = reader.option("enforceSchema", False).schema(schema).csv(path)
    raw = raw.toDF(*(c or "row_index" for c in names))
    return type_history_text(raw.select(*(
        _missing_to_null(F.col(c), na_tokens).alias(c) if c in raw.columns else F.lit(None).cast("string").alias(c)
        for c in ("row_index", *READING_FIELDS))))
