"""Jobs that measure alert precision: the fraud rate among the reviewed payments an alert flagged."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import replace
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from alertworth.functions.times import windows_containing
from alertworth.operators import alert_sets, labels, precision, queue
from alertworth.plans import layout
from alertworth.plans.intake import open_workbooks
from alertworth.plans.run import Run
from alertworth.plans.shared import log_rows, compute_precision
from alertworth.plans.stages import store_precision
from alertworth.settings import DEFAULTS, Settings, TrailingWindow
from alertworth.sources.run_folder import RunFolder
from alertworth.sources.tables import Location, Tables


def precision_report(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write each alert's precision per trailing window, and log the qualifying alerts.

    Only reviewed queue rows are counted, once per name in their alert cell. A row is fraud if any of its
    payment's labels or the analyst's verdict marks it as fraud. An alert has no row for a window in which
    it has no reviews.
    """
    report_df = (
        Run(Tables(spark, data_dir), output_dir, settings)
        .through("precision")
        .read(layout.PRECISION)
    )
    ranked_df = precision.get_qualifying_alerts(report_df, settings).orderBy(
        F.desc("best_precision_pct"), "alert"
    )
    log_rows(
        logging.INFO,
        "%r qualifies with %.2f%% in window %s",
        ranked_df.drop("windows_passed"),
    )
    return report_df


def workbook_precision_quarter(
    spark: SparkSession,
    data_dir: Location,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
    workbook_dir: str | None = None,
    scope_days: int = 90,
    extra_windows: Sequence[TrailingWindow] = (TrailingWindow("3m", 90),),
) -> DataFrame:
    """Write the precision report from XLSX exports instead of the review sheet, with a one-quarter lookback.

    `scope_days` overrides `settings.scope_days`, and `extra_windows` are appended to `settings.windows`.
    """
    settings = replace(
        settings, scope_days=scope_days, windows=(*settings.windows, *extra_windows)
    )
    tables = Tables(spark, data_dir)
    folder = RunFolder(spark, output_dir)
    queue_df = queue.build_review_queue(
        open_workbooks(tables, workbook_dir, folder), settings
    )
    store_precision(queue_df, tables["payment_labels"], folder, settings)
    return folder.read(layout.PRECISION)


def tagged_alert_pairs(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the row-level inputs to precision, so that unexpected values can be traced to sheet rows.

    The result has one row per reviewed queue row and alert name in its cell, with fraud flags from the label
    and the verdict, and the shortest window that contains the row.
    """
    tables = Tables(spark, data_dir)
    pairs_df = precision.get_reviewed_pairs(
        queue.build_review_queue(tables["review_sheet"], settings),
        tables["payment_labels"],
    )
    shortest_window = F.get(windows_containing(F.col("added_at"), settings), 0).alias(
        "shortest_window"
    )
    pair_columns = (
        "source_file",
        "row_no",
        "piece_no",
        "payment_id",
        "alert",
        "added_at",
    )
    return pairs_df.select(
        *pair_columns, "label_fraud", "verdict_fraud", shortest_window
    )


def window_coverage(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count the distinct alerts, reviewed pairs and distinct payments in each trailing window.

    Empty windows are included with zero counts.
    """
    return precision.compute_window_coverage(
        queue.build_review_queue(Tables(spark, data_dir)["review_sheet"], settings),
        settings,
    )


def precision_leaderboard(
    spark: SparkSession, data_dir: Location, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank the alerts that qualify for replay by their highest precision.

    An alert qualifies if it meets the precision threshold in any window, even with a single review.
    `best_window` is the shortest window with its highest precision.
    """
    return precision.build_leaderboard(
        precision.get_qualifying_alerts(
            compute_precision(Tables(spark, data_dir), settings), settings
        )
    )


def precision_confidence(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    z: float = 1.96,
) -> DataFrame:
    """Add a Wilson confidence interval to each precision value, since many are based on small samples.

    `verdict` is 'above' or 'below' if the entire interval lies on that side of the precision threshold, and
    'unsure' otherwise.
    """
    return precision.add_confidence_intervals(
        compute_precision(Tables(spark, data_dir), settings), z, settings
    )


def precision_trend(spark: SparkSession, data_dir: Location) -> DataFrame:
    """Compute each alert's daily counts and rolling 7-day precision over the sheet's full history.

    Precision decays as fraudsters adapt. Each alert has a row for every day from its first to its last;
    rolling precision is null if the window contains no reviews.
    """
    tables = Tables(spark, data_dir)
    return precision.compute_precision_trend(
        precision.get_reviewed_pairs(
            queue.get_dated_rows(tables["review_sheet"]), tables["payment_labels"]
        )
    )


def alert_combinations(
    spark: SparkSession,
    data_dir: Location,
    settings: Settings = DEFAULTS,
    min_rows: int = 5,
    min_share: float = 0.002,
) -> DataFrame:
    """Mine frequent itemsets of alerts that co-occur in a reviewed queue row, and compute each set's precision.

    A set that outperforms its individual alerts is a candidate for a compound rule. Each set must contain at
    least two alerts and appear in at least `min_rows` rows and `min_share` of all reviewed rows.
    """
    tables = Tables(spark, data_dir)
    reviewed_df = queue.filter_reviewed(
        queue.build_review_queue(tables["review_sheet"], settings)
    )
    tagged_df = labels.add_fraud_tags(reviewed_df, tables["payment_labels"])
    return alert_sets.find_frequent_combinations(
        tagged_df, min_rows, Fraction(str(min_share))
    )
