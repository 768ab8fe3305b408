"""CSV landing files: line numbering, header binding, typing and malformed lines.

Landing files are CSV text with a header line.  Files differ: later ones add
a column, one may reorder its header, fields may be quoted.  Spark's CSV
reader binds values to a schema by position, which would silently drop or
swap columns, so the files are read as text and every line is bound to its
own file's header by column name:

1. ``read_lines`` reads the files with the splittable text source.  A line's
   number is its position in its file: rows of one file split are numbered
   within the split (row ids are consecutive inside a task) and each split
   is offset by the line counts of the earlier splits of the same file, a
   tiny aggregate joined back.  Large files therefore spread over many tasks
   and no file is ever gathered into one row.
2. ``bind_by_header`` splits each line with one regular expression (double
   quotes optional, a doubled quote inside one is a quote) and picks each output
   column from the position its name has in the file's header.
3. ``typed`` and ``malformed_reasons`` apply the declared types and the load
   rules, all as column expressions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.sources.tables import MONEY

#: Order columns of the landing files, in their usual header order.
LANDING_COLUMNS = [
    "order_id", "order_ts", "customer_id", "product_id", "store_id", "quantity", "unit_price", "updated_ts",
    "discount_code",
]
INT_TEXT = r"^[+-]?[0-9]+$"
MONEY_TEXT = r"^[+-]?[0-9]{1,10}(\.[0-9]{1,2})?$"
#: Number columns of the order files: the text they accept, their type and its name in error reports.
ORDER_NUMBERS = {"quantity": (INT_TEXT, T.IntegerType(), "an integer"), "unit_price": (MONEY_TEXT, MONEY, "a decimal(12,2)")}


def _strip_scheme(path: str) -> str:
    for prefix in ("file://", "file:"):
        if path.startswith(prefix):
            return path[len(prefix):]
    return path


def read_lines(spark: SparkSession, root: str, paths: Sequence[str] | None = None,
               glob: str = "*.csv") -> DataFrame:
    """(file_name, line_no, line) for every line of the landing files under ``root``.

    ``file_name`` is the path relative to ``root``; ``paths`` restricts the
    read to those files (absolute paths under ``root``).
    """
    if paths is not None and not paths:
        return spark.createDataFrame([], "file_name string, line_no int, line string")
    reader = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", glob)
    raw = reader.text(list(paths)) if paths is not None else reader.text(root)
    base = _strip_scheme(root).rstrip("/") + "/"
    path = F.col("_metadata.file_path")
    located = raw.select(
        path.alias("_path"),
        F.col("_metadata.file_block_start").alias("_block"),
        F.monotonically_increasing_id().alias("_row_id"),
        F.col("value").alias("line"),
    )
    blocks = located.groupBy("_path", "_block").agg(F.min("_row_id").alias("_first_id"),
                                                    F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = blocks.withColumn("_offset", F.coalesce(F.sum("_n").over(earlier), F.lit(0)))
    numbered = located.join(offsets.select("_path", "_block", "_first_id", "_offset"), ["_path", "_block"])
    rel = F.substring(F.col("_path"), F.instr(F.col("_path"), F.lit(base)) + F.lit(len(base)), 1 << 20)
    return numbered.select(
        rel.alias("file_name"),
        (F.col("_offset") + F.col("_row_id") - F.col("_first_id") + 1).cast("int").alias("line_no"),
        "line",
    )


#: One CSV field after a comma (a comma is put before the line): a
#: double-quoted run (with doubled quotes inside) or any text without a comma.
#: Nothing matched is given back, so a field of any length takes no deep recursion.
_FIELD_PATTERN = r',("[^"]*+(?:""[^"]*+)*+"|[^,]*+)'
_QUOTED = r'^"[^"]*+(?:""[^"]*+)*+"$'


def raw_fields(line: Column) -> Column:
    """The fields of a line as written, quotes included."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(_FIELD_PATTERN), 1)


def _unquote(x: Column) -> Column:
    inner = F.regexp_replace(F.regexp_replace(x, r'^"', ""), r'"$', "")
    return (F.when(x.rlike(_QUOTED), F.replace(inner, F.lit('""'), F.lit('"')))
            .when(x == "", F.lit(None).cast("string"))
            .otherwise(x))


def split_fields(line: Column) -> Column:
    """The CSV fields of a line as text: quotes removed, a quoted empty field is ''.

    Splitting is one regular-expression pass on the JVM; an unquoted empty
    field is null, and ``NULL`` stays text.
    """
    return F.transform(raw_fields(line), _unquote)


def headers(lines: DataFrame) -> DataFrame:
    """(file_name, header, header_fields): the column names of each file's first line."""
    first = lines.filter(F.col("line_no") == 1).select("file_name", split_fields(F.col("line")).alias("header"))
    return first.select("file_name", "header", F.size("header").alias("header_fields"))


def data_lines(lines: DataFrame) -> DataFrame:
    """Lines after the header that are not empty."""
    return lines.filter((F.col("line_no") > 1) & (F.col("line") != ""))


def bind_by_header(lines: DataFrame, columns: Sequence[str] = LANDING_COLUMNS, keep_line: bool = False) -> DataFrame:
    """One row per data line with ``columns`` bound by header name, as text.

    A column absent from a file's header is null; a short line has nulls for
    its missing fields and extra fields are dropped.  Also returns
    ``_fields`` (the line's field count) and ``_header_fields``.
    """
    heads = headers(lines)
    data = data_lines(lines).join(heads, on="file_name", how="inner")
    split = data.select("file_name", "line_no", "line", "header", "header_fields",
                        split_fields(F.col("line")).alias("_values"))
    bound = split.withColumn("_fields", F.size("_values"))
    picks = []
    for c in columns:
        pos = F.array_position(F.col("header"), F.lit(c))
        picks.append(F.when(pos > 0, F.try_element_at(F.col("_values"), pos.cast("int"))).alias(c))
    extra = ["line"] if keep_line else []
    return bound.select("file_name", "line_no", *extra, *picks,
                        F.col("_fields"), F.col("header_fields").alias("_header_fields"))


def null_if_blank(c: Column) -> Column:
    """Empty text and the text ``NULL`` (quoted or not) read as null."""
    return F.when((c == "") | (c == "NULL"), F.lit(None).cast("string")).otherwise(c)


def typed(bound: DataFrame, columns: Sequence[str] = LANDING_COLUMNS, numbers: dict[str, tuple] = ORDER_NUMBERS) -> DataFrame:
    """Declared types: blanks null, and ``numbers`` in their type when their text is exact, else null."""
    out = []
    for c in columns:
        v = null_if_blank(F.col(c))
        if c in numbers:
            pattern, kind, _ = numbers[c]
            v = F.when(v.rlike(pattern), v.try_cast(kind))
        out.append(v.alias(c))
    return bound.select("file_name", "line_no", *out, *[c for c in bound.columns if c.startswith("_")])


def malformed_reasons(numbers: dict[str, tuple] = ORDER_NUMBERS) -> Column:
    """Why a bound (untyped) line is malformed, '; '-joined; the empty string if it is not."""
    reasons = [F.when(F.col("_fields") != F.col("_header_fields"), F.format_string(
        "expected %d fields, found %d", F.col("_header_fields"), F.col("_fields")))]
    for name, (pattern, kind, called) in numbers.items():
        value = null_if_blank(F.col(name))
        sound = F.coalesce(value.rlike(pattern) & value.try_cast(kind).isNotNull(), F.lit(False))
        reasons.append(F.when(value.isNotNull() & ~sound, F.concat(F.lit(f"{name} is not {called}: "), value)))
    return F.concat_ws("; ", *reasons)


def with_errors(bound: DataFrame, numbers: dict[str, tuple] = ORDER_NUMBERS) -> DataFrame:
    return bound.withColumn("_error", malformed_reasons(numbers))


def errors(bound_with_line: DataFrame) -> DataFrame:
    """(file_name, line_no, line, error) for every malformed line."""
    checked = with_errors(bound_with_line)
    return checked.filter(F.col("_error") != "").select("file_name", "line_no", "line",
                                                        F.col("_error").alias("error"))


def text_schema(columns: Sequence[str]) -> T.StructType:
    """All-text schema of the given columns."""
    return T.StructType([T.StructField(c, T.StringType()) for c in columns])


def typed_schema(columns: Sequence[str]) -> T.StructType:
    """Schema of loaded rows: text, with int quantity, decimal price and an int line number."""
    fields = []
    for c in columns:
        dt = {"line_no": T.IntegerType(), "quantity": T.IntegerType(), "unit_price": MONEY}.get(c, T.StringType())
        fields.append(T.StructField(c, dt))
    return T.StructType(fields)
