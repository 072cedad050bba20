"""Per-group classification metrics for any table of actual and predicted quantities."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfgap.functions.numbers import deterministic_sum
from shelfgap.operators.ranking import running_totals


def confusion_matrix(
    scored_df: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Count the rows for each (actual, predicted) pair per group, as ``n_rows``.

    On the diagonal, ``share_of_actual`` is recall and ``share_of_predicted`` is precision.
    """
    counts_df = scored_df.groupBy(*keys, actual, predicted).agg(
        F.count("*").alias("n_rows")
    )
    n_rows = F.col("n_rows")
    return counts_df.withColumns(
        {
            "share_of_actual": n_rows
            / F.sum(n_rows).over(Window.partitionBy(*keys, actual)),
            "share_of_predicted": n_rows
            / F.sum(n_rows).over(Window.partitionBy(*keys, predicted)),
        }
    )


def classification_metrics(
    scored_df: DataFrame,
    keys: Sequence[str],
    actual: str = "actual",
    predicted: str = "predicted",
) -> DataFrame:
    """Compute ``n_val``, ``n_hits``, ``accuracy``, Cohen's ``kappa`` and ``f1_macro`` per group.

    Each distinct actual or predicted quantity is a class. Kappa is undefined when all actual and
    predicted values belong to a single class, and defaults to 1 in that case.
    """
    per_class_df = (
        scored_df.selectExpr(
            *keys,
            f"{actual} = {predicted} AS hit",
            f"stack(2, {actual}, true, {predicted}, false) AS (class, is_actual)",
        )
        .groupBy(*keys, "class")
        .agg(
            F.expr("count_if(is_actual) AS n_actual"),
            F.expr("count_if(NOT is_actual) AS n_predicted"),
            F.expr("count_if(is_actual AND hit) AS n_hits"),
        )
    )
    totals_df = per_class_df.groupBy(*keys).agg(
        F.expr("sum(n_actual) AS n_val"),
        F.expr("sum(n_hits) AS n_hits"),
        F.expr("sum(double(n_actual) * n_predicted) AS by_chance"),
        (
            deterministic_sum(F.expr("2 * n_hits / (n_actual + n_predicted)"))
            / F.count("*")
        ).alias("f1"),
    )
    kappa_expr = "try_divide(double(n_val) * n_hits - by_chance, double(n_val) * n_val - by_chance)"
    return totals_df.selectExpr(
        *keys,
        "n_val",
        "n_hits",
        "n_hits / n_val AS accuracy",
        f"coalesce({kappa_expr}, 1) AS kappa",
        "f1 AS f1_macro",
    )


def area_under_roc(
    scored_df: DataFrame, keys: Sequence[str], score_col: str, label_col: str
) -> DataFrame:
    """Compute ``auc`` per group: the probability that a positive row outscores a negative row.

    Ties count as 0.5, and the result is null unless both classes are present. Uses ranks rather
    than pairwise comparisons.
    """
    score_counts_df = scored_df.groupBy(*keys, score_col).agg(
        F.count_if(label_col).alias("n_positive"),
        F.count_if(~F.col(label_col)).alias("n_negative"),
    )
    ranked_df = running_totals(
        score_counts_df, keys, [score_col], negatives=F.col("n_negative")
    )
    u_statistic = "sum(n_positive * (negatives_before + n_negative / 2))"
    n_pairs = "double(sum(n_positive)) * sum(n_negative)"
    return ranked_df.groupBy(*keys).agg(
        F.expr(f"try_divide({u_statistic}, {n_pairs}) AS auc")
    )
