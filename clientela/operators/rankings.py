"""Customer rankings: top customers per year, ABC classification and RFM scores."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions.measures import TOTAL_TYPE, safe_divide
from clientela.operators.summaries import summary_sort_order, summarize_sales
from clientela.plans.ordering import add_running_totals, top_n_per_group
from clientela.plans.staging import stage

RFM_BUCKETS = 5


def get_top_customers_by_year(sales: DataFrame, n: int = 20) -> DataFrame:
    """Return the top ``n`` customers by revenue per year, with their ``share`` of its total."""
    yearly = summarize_sales(sales.filter(F.col("year").isNotNull()), ["year"])
    yearly = stage(yearly.drop("line_count", "last_shipped_at"))
    totals = yearly.groupBy("year").agg(F.sum("revenue").alias("year_revenue"))
    share = safe_divide(F.col("revenue"), F.col("year_revenue"))
    top_n = top_n_per_group(yearly, ["year"], summary_sort_order("revenue"), n).join(
        totals, "year"
    )
    return top_n.withColumnRenamed("rank", "position").select(
        "year",
        "position",
        "customer_code",
        "customer_name",
        "revenue",
        share.alias("share"),
    )


def assign_abc_classes(
    summary: DataFrame,
    a_share: Decimal = Decimal("0.8"),
    b_share: Decimal = Decimal("0.95"),
) -> DataFrame:
    """Assign ABC classes to the customers with positive revenue in a sales summary.

    Customers are ranked by descending revenue. The class is ``A`` if the cumulative revenue share
    of higher-ranked customers is below ``a_share``, ``B`` if below ``b_share``, otherwise ``C``.
    """
    revenue = F.col("revenue")
    running_total = F.col("reached").cast(TOTAL_TYPE)
    customers = stage(
        summary.filter(revenue > 0).select("customer_code", "revenue", "first_row_id")
    )
    total_revenue = F.lit(customers.agg(F.sum(revenue)).first()[0] or Decimal(0))
    abc_class = (
        F.when(running_total - revenue < total_revenue * a_share, "A")
        .when(running_total - revenue < total_revenue * b_share, "B")
        .otherwise("C")
    )
    sort_order = summary_sort_order("revenue")
    return add_running_totals(
        customers, [], sort_order, position=F.lit(1), reached=revenue
    ).select(
        "customer_code",
        "position",
        "revenue",
        safe_divide(running_total, total_revenue).alias("cumulative_share"),
        abc_class.alias("abc_class"),
    )


def add_rfm_scores(profiles: DataFrame) -> DataFrame:
    """Add ``r_score``, ``f_score`` and ``m_score``, from 1 to 5, to buyer profiles.

    Each score is an exact quintile based on the number of buyers ranked strictly lower, so ties
    get the same score. Only distinct values are ranked. This yields a lower bound for each score
    (at most 15 thresholds), which is used to score the buyers without a join.
    """
    profiles = stage(profiles)
    metrics = {
        "r_score": -F.col("recency_days"),
        "f_score": F.col("purchase_days"),
        "m_score": F.col("revenue"),
    }
    value_counts = (
        profiles.select(
            *(metric.cast(TOTAL_TYPE).alias(name) for name, metric in metrics.items())
        )
        .unpivot([], None, "name", "merit")
        .groupBy("name", "merit")
        .count()
    )
    count_below = F.col("reached") - F.col("count")
    bucket = F.call_function(
        "div", count_below * RFM_BUCKETS, F.lit(max(profiles.count(), 1))
    )
    thresholds = (
        add_running_totals(value_counts, ["name"], ["merit"], reached=F.col("count"))
        .groupBy("name", (bucket + 1).alias("score"))
        .agg(F.min("merit").alias("floor"))
        .collect()
    )

    def compute_score(name: str) -> Column:
        scores = (
            F.when(metrics[name] >= row.floor, row.score)
            for row in thresholds
            if row[0] == name
        )
        return F.array_max(F.array(F.lit(1), *scores))

    return profiles.withColumns({name: compute_score(name) for name in metrics})
