"""Bill sheets: column roles from headers, conformed lines, quantity parsing, previews.

Workbooks arrive as cells, one row per (bill, data row, column) with the
column's header.  Roles are guessed per bill from header names; lines are then
built by one aggregate per (bill, row), so mixed layouts share one plan and no
bill is gathered into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from costspark.functions.numbers import parse_plain_number, is_plain_number
from costspark.functions.text import MISSING_DESCRIPTION
from costspark.operators.joins import only_requested

# Header fragments that mark a role, matched case-insensitively as substrings.
DESCRIPTION_HINTS = ("desc", "item")
RATE_HINTS = ("rate", "price")
TOTAL_HINTS = ("total", "amount")
QUANTITY_HINTS = ("qty", "quant")

ROLES = {"description": DESCRIPTION_HINTS, "rate": RATE_HINTS, "total": TOTAL_HINTS}


def _matches(header: Column, hints) -> Column:
    lowered = F.lower(header)
    cond = F.lit(False)
    for h in hints:
        cond = cond | lowered.contains(h)
    return cond


def column_roles(cells: DataFrame, roles: dict = ROLES, extra: dict | None = None) -> DataFrame:
    """Per bill: for each role the lowest-position header matching its hints, else position 0.

    Output has ``<role>_col`` (header text) and ``<role>_pos`` per role, and
    ``collision`` when two of the main roles share a position.
    """
    all_roles = dict(roles, **(extra or {}))
    aggs = [F.min(F.when(F.col("position") == 0, F.struct("position", "header"))).alias("_first")]
    for name, hints in all_roles.items():
        aggs.append(F.min(F.when(_matches(F.col("header"), hints), F.struct("position", "header"))).alias(f"_{name}"))
    per_bill = cells.groupBy("bill_id").agg(*aggs)
    cols = ["bill_id"]
    for name in all_roles:
        chosen = F.col(f"_{name}") if extra and name in extra else F.coalesce(F.col(f"_{name}"), F.col("_first"))
        cols += [chosen["header"].alias(f"{name}_col"), chosen["position"].alias(f"{name}_pos")]
    out = per_bill.select(*cols)
    names = list(roles)
    pairs = [(a, b) for i, a in enumerate(names) for b in names[i + 1:]]
    collision = F.lit(False)
    clashes = []
    for a, b in pairs:
        same = F.coalesce(F.col(f"{a}_pos") == F.col(f"{b}_pos"), F.lit(False))
        collision = collision | same
        clashes.append(F.when(same, F.lit(f"{a}_col={b}_col")))
    return out.withColumn("collision", collision).withColumn("clashes", F.concat_ws(",", *clashes))


def conform(cells: DataFrame, roles: DataFrame, quantity: bool = False) -> DataFrame:
    """One row per (bill, row) of bills without colliding roles.

    ``Description`` is the description cell as stored; ``AI_Rate`` and
    ``Total_Cost`` are the rate and total cells when they are plain numbers.
    With ``quantity``, also ``Quantity`` from a quantity column when one exists.
    """
    r = roles.filter(~F.col("collision"))
    keep = ["bill_id", "description_pos", "rate_pos", "total_pos"] + (["quantity_pos"] if quantity else [])
    j = cells.join(r.select(*keep), "bill_id")

    def pick(pos_col):
        return F.max(F.when(F.col("position") == F.col(pos_col), F.col("value")))

    aggs = [pick("description_pos").alias("Description"),
            pick("rate_pos").alias("_rate"),
            pick("total_pos").alias("_total")]
    if quantity:
        aggs.append(pick("quantity_pos").alias("_quantity"))
    g = j.groupBy("bill_id", "row_no").agg(*aggs)
    out = g.select("bill_id", "row_no", "Description",
                   parse_plain_number(F.col("_rate")).alias("AI_Rate"),
                   parse_plain_number(F.col("_total")).alias("Total_Cost"),
                   *([parse_plain_number(F.col("_quantity")).alias("Quantity")] if quantity else []))
    return out


def coerce_lines(lines: DataFrame) -> DataFrame:
    """Description as text ('nan' when null) and quantity text as a number.

    A null quantity is 0; text that is not a plain number gives null and
    ``quantity_ok`` false.  Negative and zero quantities are kept.
    """
    q = F.col("quantity")
    return lines.select(
        "bill_id", "line_no",
        F.coalesce(F.col("description"), F.lit(MISSING_DESCRIPTION)).alias("description_text"),
        F.when(q.isNull(), F.lit(0.0)).otherwise(parse_plain_number(q)).alias("quantity"),
        (q.isNull() | is_plain_number(q)).alias("quantity_ok"),
    )


def preview(lines: DataFrame, n: int = 10, order_col: str = "line_no") -> DataFrame:
    """The first ``n`` lines of each bill in line order, ranked from 1.

    The rank filter lets Spark cut each bill to ``n`` rows per partition before
    the shuffle, so a very large bill sends only a few rows per partition.
    """
    w = Window.partitionBy("bill_id").orderBy(order_col)
    return lines.withColumn("preview_rank", F.row_number().over(w)).filter(F.col("preview_rank") <= n)


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Lines that occur more than once with identical values, with their ``copies``.

    Copies share their bill and line number, so these are counted first; only lines whose numbers
    repeat are compared as a whole.  Rows are dealt out before they are counted, because hardly any
    of them could be merged earlier and each task would hold all of its input.
    """
    key, values = ["bill_id", "line_no"], ["item_ref", "description", "unit", "quantity", "loaded_at"]
    repeated = lines.select(*key).repartition(*key).groupBy(*key).agg(F.count(F.lit(1)).alias("n")).filter("n > 1")
    copies = only_requested(lines, repeated, key).repartition(*key).groupBy(*key, *values).agg(F.count(F.lit(1)).alias("copies"))
    return copies.filter("copies > 1").select(*key, "copies", *values)
