"""Raw CSV export lines: classification, parsing by each file's own header.

An export table holds one row per delivered line: ``source_file``,
``line_no``, ``line`` (without its newline), ``received_at``, ``line_id``.
Within a file the line with the smallest ``line_no`` is the header.  Lines
may be delivered again (same file, number and text) and may arrive late.

Parsing stays in built-in expressions: a line is cut into fields by one
regular expression (comma separator, double-quote quoting, doubled inner
quotes; possessive quantifiers so long fields cannot exhaust the regex
stack), fields are mapped to columns by position of the column name in the
file's header, and numbers are validated by pattern before casting.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from voyage.config import materialize
from voyage.operators.running import running_totals

# Patterns end with \z: $ would also match before a last line break.

# Columns of a typed passenger record and their types.
RECORD_TYPES = (
    ("PassengerId", "bigint"), ("Survived", "int"), ("Pclass", "int"), ("Name", "string"),
    ("Sex", "string"), ("Age", "double"), ("SibSp", "int"), ("Parch", "int"),
    ("Ticket", "string"), ("Fare", "double"), ("Cabin", "string"), ("Embarked", "string"),
)
RECORD_COLUMNS = tuple(c for c, _ in RECORD_TYPES)

# One CSV field after its leading comma: a quoted part (inner quotes doubled; a
# quote never closed runs to the end) with any text after it, or a run of
# non-commas.  Lines are matched with a comma put in front, so every match is
# non-empty and an empty first field is not skipped.
QUOTED = r'"((?:[^"]++|"")*+)(?:"|\z)'
FIELD_PATTERN = rf',({QUOTED}[^,]*+|[^,]*+)'
INT_PATTERN = r"^[+-]?[0-9]+\z"
DECIMAL_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"

HEADER, SKIPPED, GOOD, BAD = "header", "skipped", "good", "bad"
# Reasons for a bad line.
FIELD_COUNT, BAD_NUMBER = "field_count", "bad_number"


def strip_cr(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def tokens(line: Column) -> Column:
    """Raw field tokens of a CSV line, quotes still on."""
    return F.regexp_extract_all(F.concat(F.lit(","), line), F.lit(FIELD_PATTERN), 1)


def fields(line: Column) -> Column:
    """Unquoted field values of a CSV line.

    A line without any quote is cut at its commas, which gives the same fields for a small part of the work.
    """
    return F.when(line.contains('"'), F.transform(tokens(line), unquote)).otherwise(F.split(line, ","))


def unquote(t: Column) -> Column:
    """A token without the quotes around its quoted part, doubled quotes made single.

    Text after the closing quote is kept as it is.  If the next quote ends the token,
    what lies between is the value, without a search by pattern.
    """
    inner = F.replace(F.regexp_extract(t, f"^{QUOTED}", 1), F.lit('""'), F.lit('"'))
    plain = F.locate('"', t, 2) == F.length(t)
    return (
        F.when(~t.startswith('"'), t)
        .when(plain, F.substring(t, F.lit(2), F.length(t) - 2))
        .otherwise(F.concat(inner, F.regexp_replace(t, f"^{QUOTED}", "")))
    )


def is_int_text(v: Column, sql_type: str) -> Column:
    """True if ``v`` is an integer literal within the range of ``sql_type``."""
    return v.rlike(INT_PATTERN) & v.try_cast(sql_type).isNotNull()


def is_decimal_text(v: Column) -> Column:
    """True if ``v`` is a decimal number (optionally with exponent) or NaN."""
    return v.rlike(DECIMAL_PATTERN) | (v == "NaN")


def first_deliveries(lines: DataFrame) -> DataFrame:
    """One row per (source_file, line_no): text, first arrival and delivery count."""
    return lines.groupBy("source_file", "line_no").agg(
        F.min(strip_cr(F.col("line"))).alias("line"),
        F.min("received_at").alias("received_at"),
        F.max("received_at").alias("last_received_at"),
        F.count(F.lit(1)).alias("deliveries"),
    )


def headers(lines: DataFrame) -> DataFrame:
    """Per source_file: the header text (smallest line_no) and its column names.

    ``lines`` may hold repeated deliveries; each task keeps one line per file before the shuffle.
    """
    top = F.min(F.struct("line_no", strip_cr(F.col("line")).alias("line"))).alias("top")
    return lines.groupBy("source_file").agg(top).select(
        "source_file", F.col("top.line").alias("header"), F.col("top.line_no").alias("header_line_no"),
        fields(F.col("top.line")).alias("header_names"),
    )


def once(value: Column) -> Column:
    """``value`` as a generated column, which filters above it cannot duplicate."""
    return F.explode(F.array(value))


def classify(distinct_lines: DataFrame, file_headers: DataFrame) -> DataFrame:
    """Each distinct line with its kind (header, skipped, good, bad), the reason it is
    bad, and its values as the record types; values that do not parse are null.

    Lines of a file whose header is unknown get no row (inner join).  The columns are
    looked up once for each file.  A line is cut into fields once and checked once,
    whatever is selected or filtered later.
    """
    line = F.col("line")
    places = F.array(*[F.nullif(F.array_position("header_names", c).cast("int"), F.lit(0)) for c in RECORD_COLUMNS])
    known = file_headers.withColumn("_places", places)
    cut = distinct_lines.join(known, "source_file").select("*", once(fields(line)).alias("_fields"))
    # Written out for each column: Spark compiles this, but not a function over an array.
    texts = F.array(*[F.nullif(F.try_element_at("_fields", F.col("_places")[i]), F.lit("")) for i in range(len(RECORD_COLUMNS))])
    cut = cut.select("*", once(texts).alias("_texts"))
    raw = {c: F.col("_texts")[i] for i, c in enumerate(RECORD_COLUMNS)}

    numbers_ok = F.lit(True)
    for c, t in RECORD_TYPES:
        if t != "string":
            fits = is_decimal_text(raw[c]) if t == "double" else is_int_text(raw[c], t)
            numbers_ok = numbers_ok & (raw[c].isNull() | fits)
    found = (
        F.when(line == F.col("header"), HEADER)
        .when((line == "") | line.startswith("#"), SKIPPED)
        .when(F.size("_fields") != F.size("header_names"), FIELD_COUNT)
        .when(numbers_ok, GOOD)
        .otherwise(BAD_NUMBER)
    )
    is_bad = F.col("_found").isin(FIELD_COUNT, BAD_NUMBER)
    return cut.select("*", once(found).alias("_found")).select(
        "source_file", "line_no", "line", "received_at", "last_received_at", "deliveries",
        "header_names", "_fields",
        F.when(is_bad, BAD).otherwise(F.col("_found")).alias("kind"),
        F.when(is_bad, F.col("_found")).alias("reason"),
        *[raw[c].try_cast(t).alias(c) for c, t in RECORD_TYPES],
    )


def records(classified: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Good records, typed, keyed by (source_file, line_no)."""
    return classified.where(F.col("kind") == GOOD).select(
        "source_file", "line_no", *RECORD_COLUMNS, *extra
    )


def quarantine(classified: DataFrame) -> DataFrame:
    """Bad records with the reason and the text (carriage return removed)."""
    return classified.where(F.col("kind") == BAD).select("source_file", "line_no", "reason", "line")


def classify_lines(lines: DataFrame) -> DataFrame:
    """Every distinct line of an export table, classified by its file's own header."""
    return classify(first_deliveries(lines), headers(lines))


def file_summary(lines: DataFrame) -> DataFrame:
    """Per file: line kinds, re-deliveries, labeled or not, first and last arrival."""
    c = classify_lines(lines)
    kind = F.col("kind")

    def n(k: str) -> Column:
        return F.sum((kind == k).cast("long")).cast("bigint").alias(k + "s" if k == HEADER else k)

    return c.groupBy("source_file").agg(
        F.count(F.lit(1)).cast("bigint").alias("lines"),
        n(HEADER), n(SKIPPED), n(GOOD), n(BAD),
        F.sum(F.col("deliveries") - 1).cast("bigint").alias("redelivered"),
        F.max(F.array_contains("header_names", "Survived")).alias("labeled"),
        F.min("received_at").alias("first_received"),
        F.max("last_received_at").alias("last_received"),
    )


def inferred_types(lines: DataFrame) -> DataFrame:
    """Per file and header column: the type a CSV reader would infer, and
    how many non-empty values the column holds.

    Only records with as many fields as the header take part; good and
    number-bad records alike.
    """
    c = classify_lines(lines).where(
        F.col("kind").isin(GOOD, BAD) & (F.size("_fields") == F.size("header_names"))
    )
    cells = c.select("source_file", F.posexplode("_fields").alias("pos0", "v"))
    v = F.col("v")
    present = v != ""

    def count_if(cond: Column) -> Column:
        return F.sum(cond.cast("long"))

    stats = cells.groupBy("source_file", "pos0").agg(
        count_if(present).alias("non_empty"),
        count_if(present & ~is_int_text(v, "int")).alias("not_int"),
        count_if(present & ~is_int_text(v, "bigint")).alias("not_bigint"),
        count_if(present & ~is_decimal_text(v)).alias("not_double"),
    )
    names = headers(lines).select(
        "source_file", F.posexplode("header_names").alias("pos0", "column_name")
    )
    joined = names.join(stats, on=["source_file", "pos0"], how="left")
    ne = F.coalesce(F.col("non_empty"), F.lit(0))
    inferred = (
        F.when(ne == 0, F.lit("string"))
        .when(F.col("not_int") == 0, F.lit("int"))
        .when(F.col("not_bigint") == 0, F.lit("bigint"))
        .when(F.col("not_double") == 0, F.lit("double"))
        .otherwise(F.lit("string"))
    )
    return joined.select(
        "source_file", (F.col("pos0") + 1).cast("int").alias("position"), "column_name",
        inferred.alias("inferred_type"), ne.cast("bigint").alias("non_empty"),
    )


def epoch_micros(df: DataFrame, column: str) -> Column:
    """Microseconds since 1970-01-01 of a timestamp column, with or without time zone."""
    if isinstance(df.schema[column].dataType, T.TimestampNTZType):
        return F.expr(f"timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', `{column}`)")
    return F.unix_micros(F.col(column))


def late_lines(lines: DataFrame, tolerance_seconds: int = 3600) -> DataFrame:
    """Lines whose first arrival is more than ``tolerance_seconds`` after the
    earliest first arrival among later lines (larger line_no) of the file."""
    first = lines.groupBy("source_file", "line_no").agg(F.min("received_at").alias("received_at"))
    first = materialize(first.withColumn("_t", epoch_micros(first, "received_at")))
    later = running_totals(
        first, ["source_file"], "line_no", {"_later_min": "_t"}, op="min", descending=True
    )
    lag = F.col("_t") - F.col("_later_min")
    header_no = first.groupBy("source_file").agg(F.min("line_no").alias("_header_no"))
    late = later.where(F.col("_later_min").isNotNull() & (lag > F.lit(tolerance_seconds * 1_000_000)))
    return late.join(header_no, "source_file").select(
        "source_file", "line_no", "received_at",
        F.floor(lag / F.lit(1_000_000)).cast("bigint").alias("lag_seconds"),
        (F.col("line_no") == F.col("_header_no")).alias("is_header"),
    )
