"""Parse raw comma-separated drops into typed rows, setting bad lines aside.

A drop is a table of ``(line_id, line)``: the raw text of each line and
its position in the drop.  Lines are split on every comma (there is no
quoting) and each field is checked with the strict parsers of
``shoplens.functions.parsing``.  Every line lands in exactly one of two
outputs: ``rows`` (typed, well-formed) or ``rejects`` (line_id, the raw
line and the first reason it was refused).  Parsing is a projection, so
it runs in one pass with no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoplens.functions.calendar import month_of
from shoplens.functions.parsing import (
    field,
    split_fields,
    strict_int,
    strict_long,
    strict_timestamp,
    strip_bom,
)
from shoplens.schemas import SHOP_COLUMNS

REASON = "reason"
# Each line is split once, into this column, and every field is read from it.
FIELDS = "_fields"


@dataclass(frozen=True)
class Parsed:
    """The two outputs of a parse: typed rows and refused lines."""

    rows: DataFrame
    rejects: DataFrame


def read_text_drop(spark: SparkSession, path: str) -> DataFrame:
    """A text drop as ``(line_id, line)``.

    Within one file ``line_id`` increases with the position of the line
    (it need not be consecutive), which is what "newest line wins" needs.
    Spark packs several files by size, not by name, so a drop whose line
    order matters should be one file.
    """
    return spark.read.text(path).select(
        F.monotonically_increasing_id().alias("line_id"), F.col("value").alias("line")
    )


def _first_reason(checks: list[tuple[Column, str]]) -> Column:
    """The label of the first failed check, NULL when all pass; a NULL check fails."""
    expr = None
    for ok, label in checks:
        failed = ~F.coalesce(ok, F.lit(False))
        expr = F.when(failed, F.lit(label)) if expr is None else expr.when(failed, F.lit(label))
    return expr


def _split(parsed: DataFrame, row_columns: list[str]) -> Parsed:
    rows = parsed.where(F.col(REASON).isNull()).select(*row_columns)
    rejects = parsed.where(F.col(REASON).isNotNull()).select("line_id", "line", REASON)
    return Parsed(rows, rejects)


def _optional_number(text: Column, value: Column) -> Column:
    """A numeric field is fine when blank or parsed."""
    return F.coalesce(F.trim(text) == "", F.lit(False)) | value.isNotNull()


def parse_shop_lines(lines: DataFrame) -> Parsed:
    """Shop lines of 9 or 10 fields into typed shop rows.

    An empty field is NULL; with 9 fields the level-3 category is NULL.
    Text fields are kept exactly as written.  Numbers may have blanks
    around them and must otherwise be an optional minus sign and digits
    that fit the column (64 bits for shop_id, 32 for the rest).  A line
    needs a shop_id.  A leading byte-order mark is ignored.
    """
    split = lines.select("line_id", "line", split_fields(strip_bom(F.col("line"))).alias(FIELDS))
    fields = F.col(FIELDS)
    n = F.size(fields)
    raw = [field(fields, i) for i in range(10)]
    shop_id = strict_long(raw[0])
    numbers = {3: "per_pay", 4: "score", 5: "comment_cnt", 6: "shop_level"}
    typed = {}
    for i, name in enumerate(SHOP_COLUMNS):
        if i == 0:
            typed[name] = shop_id
        elif i in numbers:
            typed[name] = strict_int(raw[i])
        else:
            typed[name] = F.nullif(raw[i], F.lit(""))
    checks = [
        (n.isin(9, 10), "field_count"),
        (shop_id.isNotNull(), "shop_id"),
        *[(_optional_number(raw[i], typed[name]), name) for i, name in numbers.items()],
    ]
    parsed = split.select(
        "line_id",
        "line",
        *[typed[name].alias(name) for name in SHOP_COLUMNS],
        _first_reason(checks).alias(REASON),
    )
    return _split(parsed, ["line_id", *SHOP_COLUMNS])


def parse_event_lines(lines: DataFrame) -> Parsed:
    """``user_id,shop_id,yyyy-MM-dd HH:mm:ss`` lines into typed events with their month.

    Exactly three fields; blanks around a field are ignored.  Both ids
    must be 64-bit decimal integers and the time a real calendar time,
    optionally followed by ``.0``.
    """
    split = lines.select("line_id", "line", split_fields(F.col("line")).alias(FIELDS))
    fields = F.col(FIELDS)
    user_id = strict_long(field(fields, 0))
    shop_id = strict_long(field(fields, 1))
    ts = strict_timestamp(field(fields, 2))
    checks = [
        (F.size(fields) == 3, "field_count"),
        (user_id.isNotNull(), "user_id"),
        (shop_id.isNotNull(), "shop_id"),
        (ts.isNotNull(), "ts"),
    ]
    parsed = split.select(
        "line_id",
        "line",
        user_id.alias("user_id"),
        shop_id.alias("shop_id"),
        ts.alias("ts"),
        month_of(ts).alias("month"),
        _first_reason(checks).alias(REASON),
    )
    return _split(parsed, ["line_id", "user_id", "shop_id", "ts", "month"])


def latest_shops(rows: DataFrame) -> DataFrame:
    """One row per shop_id: the one from the line with the highest line_id.

    ``max_by`` is an ordinary aggregate, so a shop repeated on many lines
    is reduced on the map side before the shuffle.
    """
    values = [c for c in SHOP_COLUMNS if c != "shop_id"]
    latest = rows.groupBy("shop_id").agg(
        F.max_by(F.struct(*values), F.col("line_id")).alias("_row")
    )
    return latest.select("shop_id", *[F.col("_row")[c].alias(c) for c in values])


class MalformedLinesError(ValueError):
    """Raised by the file readers in ``fail`` mode when a line is refused."""


ON_ERROR = ("fail", "drop", "quarantine")


def _apply_policy(parsed: Parsed, on_error: str) -> DataFrame | Parsed:
    if on_error == "quarantine":
        return parsed
    if on_error == "drop":
        return parsed.rows
    if on_error == "fail":
        first = parsed.rejects.limit(1).collect()
        if first:
            bad = first[0]
            raise MalformedLinesError(
                f"line {bad['line_id']} refused ({bad[REASON]}): {bad['line']!r}"
            )
        return parsed.rows
    raise ValueError(f"on_error must be one of {ON_ERROR}, not {on_error!r}")


def read_shop_file(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame | Parsed:
    """Read a shop text file: typed rows, or ``Parsed`` with ``on_error="quarantine"``.

    ``fail`` raises on the first refused line (after one check of the
    whole file), ``drop`` skips refused lines.
    """
    return _apply_policy(parse_shop_lines(read_text_drop(spark, path)), on_error)


def read_event_file(spark: SparkSession, path: str, on_error: str = "fail") -> DataFrame | Parsed:
    """Read a payment or page-view text file, with the policies of ``read_shop_file``."""
    return _apply_policy(parse_event_lines(read_text_drop(spark, path)), on_error)
