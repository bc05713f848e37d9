"""Bill jobs: workbook column roles, conformed lines, quantity parsing, previews, sheet budgets."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from costspark.operators import bills as BL
from costspark.operators import budget as B
from costspark.plans.budget import fit_bills, write_fitted
from costspark.session import new_folder, table, write_snapshot
from costspark.sources.workbook import write_workbooks

PREVIEW_ROWS = 10


def _cells(spark: SparkSession, data_dir: str) -> DataFrame:
    return table(spark, data_dir, "sheet_cells")


def bill_column_roles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each workbook's description, rate and total columns guessed from its headers."""
    roles = BL.column_roles(_cells(spark, data_dir))
    return roles.select("bill_id", "description_col", "rate_col", "total_col", "collision")


def conformed_lines(cells: DataFrame, quantity: bool = False) -> DataFrame:
    """Standard lines of every workbook; bills with colliding roles are quarantined."""
    spark = cells.sparkSession
    extra = {"quantity": BL.QUANTITY_HINTS} if quantity else None
    roles = BL.column_roles(cells, extra=extra)
    (roles.filter("collision").select("bill_id", "description_col", "rate_col", "total_col", "clashes")
     .write.parquet(new_folder(spark, "quarantine/workbook_roles")))
    return BL.conform(cells, roles, quantity=quantity)


def bill_conform(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per workbook line with standard description, rate and total columns."""
    return conformed_lines(_cells(spark, data_dir))


def bill_line_coerce(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each unpriced bill line's description as text and quantity as a number, flagged."""
    return BL.coerce_lines(table(spark, data_dir, "bill_lines"))


def bill_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first ten lines of every unpriced bill, in line order."""
    lines = table(spark, data_dir, "bill_lines")
    return BL.preview(lines, PREVIEW_ROWS).select(
        "bill_id", "preview_rank", "line_no", "item_ref", "description", "unit", "quantity", "loaded_at")


def sheet_bills_to_budget(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit uploaded priced workbooks to their budgets.

    Roles come from the headers (plus a quantity column, 'qty' or 'quant');
    cells are conformed to lines; then each bill is fitted to
    ``bills.target_budget``.  Where a workbook has no quantity column, the
    quantity is the total divided by the rate.  Writes the fitted lines and
    decision logs and returns the fitted lines.
    """
    lines = conformed_lines(_cells(spark, data_dir), quantity=True)
    qty = F.coalesce(F.col("Quantity"), F.try_divide(F.col("Total_Cost"), F.col("AI_Rate")))
    lines = lines.withColumn("Quantity", qty).withColumnRenamed("row_no", "line_no")
    cols = B.LineColumns(description="Description", quantity="Quantity", rate="AI_Rate", amount="Total_Cost")
    targets = table(spark, data_dir, "bills").select("bill_id", "target_budget")
    fitted, _ = fit_bills(lines, targets, cols)
    return write_fitted(fitted, ["bill_id", "line_no", "Description", "Quantity", "AI_Rate", "Total_Cost",
                                 "category", "adjusted"], new_folder(spark, "fitted_workbooks"), cols)


def bill_workbook_sink(spark: SparkSession, data_dir: str, sheet: str = "Priced_BQ") -> DataFrame:
    """Each priced bill written as its own workbook in a new folder; returns the manifest."""
    lines = table(spark, data_dir, "priced_lines")
    run_time = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d_%H%M%S")
    root = new_folder(spark, "workbooks")
    manifest = write_workbooks(lines, f"{root}/files", sheet, run_time)
    return write_snapshot(manifest, f"{root}/manifest")


def bill_line_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unpriced bill lines that were uploaded more than once with identical values."""
    return BL.repeated_lines(table(spark, data_dir, "bill_lines"))
