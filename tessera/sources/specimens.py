"""Raw measurement lines: ``length,width,height,lobes,species``.

Lines come from headerless comma-separated files. Parsing is a pure column
expression over each line, so it runs in one narrow, code-generated stage and
the same rule serves batch jobs and streams.

Rule: split at each comma and drop trailing empty fields. A line is valid when
at least five fields remain and fields 1 to 4 each read as a decimal number
(optional sign, digits with an optional fraction, an optional exponent, white
space around it ignored). Fields after the fifth are ignored. The species is
field 5 exactly as written, so a trailing space or carriage return makes a
different species. Invalid lines carry a reason: ``too_few_fields`` or
``bad_number``.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MEASURES = ["length", "width", "height", "lobes"]

# A decimal number with optional sign, fraction and exponent, white space around it allowed.
NUMBER_PATTERN = "^\\s*([+-]?[0-9]+(\\.[0-9]+)?([eE][+-]?[0-9]+)?)\\s*$"

REASON_TOO_FEW = "too_few_fields"
REASON_BAD_NUMBER = "bad_number"

PARSED_COLUMNS = ["file_name", "line_no", "received_at", *MEASURES, "species"]
REJECT_COLUMNS = ["file_name", "line_no", "received_at", "line", "reason"]


def _fields(line: Column, n_numbers: int = 4, sep: str = ",") -> Column:
    # Trailing empty fields are dropped by stripping trailing separators. At
    # most n_numbers + 2 pieces are cut: the last holds everything after the
    # label, so a very long tail is never split.
    quoted = re.escape(sep)
    return F.split(F.regexp_replace(line, f"(?:{quoted})+\\z", ""), quoted, n_numbers + 2)


def _number(field: Column) -> Column:
    # The pattern needs at least one digit, so a match is never empty and ''
    # means the field is not a number.
    text = F.regexp_extract(field, NUMBER_PATTERN, 1)
    return F.when(text != "", text.cast("double"))


def with_parsed(
    df: DataFrame,
    line_col: str = "line",
    names: list[str] | None = None,
    label: str = "species",
    sep: str = ",",
) -> DataFrame:
    """Add the numbers (``names``, by default the four measures), the label
    and a ``reason`` (null when valid).

    The line is cut into fields by a one-element generator, so a later filter
    on the parse result stays after the cut instead of being copied, with
    the whole parse, down into the scan; the rest is generated code.
    """
    names = list(names or MEASURES)
    k = len(names)
    cut = F.inline(F.array(F.struct(_fields(F.col(line_col), k, sep).alias("_fields"))))
    parsed = df.select("*", cut)
    fields = F.col("_fields")
    n = F.size(fields)
    numbers = [_number(F.get(fields, i)) for i in range(k)]
    any_bad = F.lit(False)
    for x in numbers:
        any_bad = any_bad | x.isNull()
    reason = F.when(n < k + 1, F.lit(REASON_TOO_FEW)).when(any_bad, F.lit(REASON_BAD_NUMBER))
    parts = [F.when(n >= k + 1, x).alias(name) for name, x in zip(names, numbers)]
    lab = F.when(n >= k + 1, F.get(fields, k)).alias(label)
    return parsed.select(*df.columns, *parts, lab, reason.alias("reason"))


def parse_lines(df: DataFrame, strict: bool = False) -> DataFrame:
    """Valid lines as ``file_name, line_no, received_at, length, width,
    height, lobes, species``.

    With ``strict=True`` the first invalid line fails the job instead of
    being set aside.
    """
    parsed = with_parsed(df)
    if strict:
        parsed = parsed.withColumn(
            "reason",
            F.when(
                F.col("reason").isNotNull(),
                F.raise_error(F.concat(F.lit("invalid measurement line: "), F.col("reason"))),
            ),
        )
    return parsed.filter(F.col("reason").isNull()).select(*PARSED_COLUMNS)


def reject_lines(df: DataFrame) -> DataFrame:
    """The quarantine: every invalid line unchanged, with its reason."""
    return with_parsed(df).filter(F.col("reason").isNotNull()).select(*REJECT_COLUMNS)


def specimen_key() -> Column:
    """The split key of a measurement line: ``file_name:line_no``."""
    return F.concat(F.col("file_name"), F.lit(":"), F.col("line_no").cast("string"))
