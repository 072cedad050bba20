"""Stock status predicates, based on either the daily export's units or the warehouse flag."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Values of the warehouse's ooo_flag. Comparisons are case- and whitespace-sensitive.
FLAG_IN_STOCK = "Inv"
FLAG_STOCKOUT = "StockOut"


def is_flagged_in_stock() -> Column:
    """True where the warehouse flags the row as in stock; never null."""
    return F.col("ooo_flag").eqNullSafe(FLAG_IN_STOCK)


def is_flagged_stockout() -> Column:
    """True where the warehouse flags the row as a stock-out; never null."""
    return F.col("ooo_flag").eqNullSafe(FLAG_STOCKOUT)


def has_stock_flag() -> Column:
    """True where the row is flagged as either in stock or a stock-out; never null."""
    return is_flagged_in_stock() | is_flagged_stockout()


def has_net_sales() -> Column:
    """True where more units were sold than returned."""
    return F.col("sls_ut_qn") > 0


def is_in_stock_by_units() -> Column:
    """True where closing inventory is non-null and either it or the day's net sales is positive."""
    on_hand = F.col("inv_oh_ut_qn")
    return on_hand.isNotNull() & ((on_hand > 0) | has_net_sales())


def is_stockout_by_units() -> Column:
    """True where closing inventory is non-null and at most zero, and net sales are zero."""
    on_hand = F.col("inv_oh_ut_qn")
    return on_hand.isNotNull() & (on_hand <= 0) & (F.col("sls_ut_qn") == 0)


def units_sold_or_raise() -> Column:
    """Return units sold, failing the job on a null because neither estimator can interpret it."""
    message = F.format_string(
        "sls_ut_qn (units sold) is null for store %s, SKU %s on %s",
        "store_num",
        "sku",
        F.col("post_date").cast("string"),
    )
    return F.coalesce(F.col("sls_ut_qn"), F.raise_error(message))
