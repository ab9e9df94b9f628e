"""Readable text for a breach table and the alert row of a run.

The alert replaces a mail: it is one row that a caller can store, show or
send.  Text is built with Spark expressions; lines are made in parallel
and only the final ordered concatenation is a single value.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType, DoubleType, FloatType

SEPARATOR = "|"

HEADINGS = {
    "BREACHED": "Threshold breached",
    "PASSED": "No threshold breached",
}
STOPPED_HEADING = "Validation stopped"
PASS_NOTE = "No breaching groups were found"


def _cell(df: DataFrame, name: str) -> Column:
    """A cell as text: two places for numbers with a fraction, empty for NULL."""
    dtype = df.schema[name].dataType
    col = F.col(name)
    if isinstance(dtype, DecimalType):
        text = (col if dtype.scale == 2 else F.round(col, 2).cast("decimal(38,2)")).cast("string")
    elif isinstance(dtype, (DoubleType, FloatType)):
        text = F.format_string("%.2f", col)
    else:
        text = col.cast("string")
    return F.coalesce(text, F.lit(""))


def render_table_text(
    table: DataFrame,
    order_by: list[str],
    separator: str = SEPARATOR,
) -> DataFrame:
    """One row ``(text, lines)``: a header of column names, then one line per row.

    Cells are joined by ``separator``; a NULL cell is empty so every line
    has the same number of cells; strings are kept as stored (brackets
    included); decimals and doubles show exactly two places.  Lines are
    ordered by ``order_by`` ascending, NULLs first, joined by a newline,
    with no trailing newline.
    """
    columns = table.columns
    header = separator.join(columns)
    keys = [f"_k{i}" for i in range(len(order_by))]
    lines = table.select(
        *[F.col(c).alias(k) for c, k in zip(order_by, keys)],
        F.concat_ws(separator, *[_cell(table, c) for c in columns]).alias("_line"),
    )
    ordering = ", ".join(f"{k} ASC NULLS FIRST" for k in keys)
    body = F.expr(f"listagg(_line, '\\n') WITHIN GROUP (ORDER BY {ordering})")
    return lines.agg(body.alias("_body"), F.count(F.lit(1)).alias("lines")).select(
        F.concat_ws("\n", F.lit(header), F.col("_body")).alias("text"), "lines"
    )


def parameter_lines(params: list[tuple[str, str]]) -> str:
    """``name=value`` pairs, one per line."""
    return "\n".join(f"{k}={'' if v is None else v}" for k, v in params)


def alert_row(
    spark,
    status: str,
    subject: str,
    params: list[tuple[str, str]],
    breach_text: DataFrame | None = None,
) -> DataFrame:
    """The one-row alert: subject, status, heading, parameters and details.

    ``details`` lists the breach lines for ``BREACHED`` (from
    ``breach_text``), a short note for ``PASSED``, and the status value
    for a run stopped by a guard.
    """
    heading = HEADINGS.get(status, STOPPED_HEADING)
    literal = [
        F.lit(subject).alias("subject"),
        F.lit(status).alias("status"),
        F.lit(heading).alias("heading"),
        F.lit(parameter_lines(params)).alias("parameters"),
    ]
    if status == "BREACHED" and breach_text is not None:
        return breach_text.select(*literal, F.col("text").alias("details"))
    details = PASS_NOTE if status == "PASSED" else status
    return spark.range(1).select(*literal, F.lit(details).alias("details"))
