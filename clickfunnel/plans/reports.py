"""The batch entry point: activity files in, an hourly funnel report out.

``batch_funnel_report`` reads JSON-lines files from a folder, sets rejected
lines aside in a quarantine table, and returns the hourly funnel of the chosen
products in key order. ``batch_funnel_sql_report`` is the same report written
in SQL over a registered table of valid events.
"""

from __future__ import annotations

import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from clickfunnel.functions.codec import judge_lines, parse_activities
from clickfunnel.operators import funnel as fn
from clickfunnel.schemas import REPORT_PRODUCTS
from clickfunnel.session import new_work_dir
from clickfunnel.sources.tables import read_activity_log

# The SQL form of the report. Any non-negative action code counts as a view.
FUNNEL_REPORT_SQL = """
SELECT productId AS product_id,
       referrer,
       timeStamp - pmod(timeStamp, 3600000) AS timeStamp,
       CAST(count_if(actionCode >= 0) AS BIGINT) AS viewCount,
       CAST(count_if(actionCode = 1) AS BIGINT) AS cartCount,
       CAST(count_if(actionCode = 2) AS BIGINT) AS purchaseCount
FROM {view}
WHERE productId IN ({products})
GROUP BY productId, referrer, timeStamp - pmod(timeStamp, 3600000)
ORDER BY product_id ASC, referrer ASC NULLS FIRST, timeStamp ASC
"""


def valid_events(spark: SparkSession, input_folder: str, quarantine_path: str) -> DataFrame:
    """Events of the activity files in ``input_folder``; rejected lines go to ``quarantine_path`` with their reason.

    Each line is read and parsed once. What came of it is stored, and both tables are taken from there.
    """
    path = new_work_dir(spark, "judged-lines")
    judge_lines(read_activity_log(spark, input_folder), keep=("path",)).write.parquet(path)
    judged = spark.read.parquet(path)
    judged.where("event IS NULL").select("value", "path", "reason").write.mode("append").parquet(quarantine_path)
    return judged.where("event IS NOT NULL").select("event.*")


def batch_funnel_report(
    spark: SparkSession,
    input_folder: str,
    quarantine_path: str,
    products: Sequence[int] = REPORT_PRODUCTS,
    bucket_kind: str = "hour_start",
) -> DataFrame:
    """Hourly funnel of ``products`` over the activity files in ``input_folder``.

    Rejected lines are written to ``quarantine_path`` first.
    Rows come in key order: product, referrer (null first), hour.
    """
    events = fn.filter_products(valid_events(spark, input_folder, quarantine_path), products)
    return fn.sort_by_key(fn.hourly_funnel(events, bucket_kind=bucket_kind))


def register_activities(spark: SparkSession, lines: DataFrame, view: str = "activities") -> str:
    """Expose the valid events of ``lines`` as a temporary view for SQL."""
    parse_activities(lines).createOrReplaceTempView(view)
    return view


def batch_funnel_sql_report(
    spark: SparkSession,
    input_folder: str,
    quarantine_path: str,
    products: Sequence[int] = REPORT_PRODUCTS,
    view: str | None = None,
) -> DataFrame:
    """The report in SQL: any non-negative code is a view; product column ``product_id``.

    The valid events are registered as ``view`` (a name unique to the call by
    default, so concurrent reports in one session do not collide).
    """
    view = view or f"activities_{uuid.uuid4().hex[:12]}"
    valid_events(spark, input_folder, quarantine_path).createOrReplaceTempView(view)
    ids = ", ".join(str(int(p)) for p in products)
    return spark.sql(FUNNEL_REPORT_SQL.format(view=view, products=ids))


def show_report(report: DataFrame, n: int) -> None:
    """Print the first ``n`` report rows in their order."""
    report.show(n, truncate=False)
