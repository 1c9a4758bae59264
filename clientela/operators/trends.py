"""Revenue and backlog over time.

Lines are first aggregated to one row per customer and period, so window partition sizes are
bounded by the number of periods rather than by a customer's line count.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.functions.measures import safe_divide, total
from clientela.operators.purchases import filter_dated_sales, month_number, purchases

# Inclusive (min, max) age in days for each band; the last band has no upper bound.
AGE_BANDS = {
    "age_0_30": (0, 30),
    "age_31_90": (31, 90),
    "age_91_365": (91, 365),
    "age_over_365": (366, None),
}


def daily_revenue(sales: DataFrame, late_after_days: int = 14) -> DataFrame:
    """Aggregate total and late-arriving lines and revenue per ship date. Supports streaming."""
    is_late = F.datediff(F.col("received_at").cast("date"), "day") > late_after_days
    return (
        filter_dated_sales(sales)
        .groupBy(F.col("day").alias("ship_day"))
        .agg(
            F.count("*").alias("line_count"),
            F.count_if("is_return").alias("return_count"),
            F.sum("net_amount").alias("revenue"),
            F.count_if(is_late).alias("late_lines"),
            total("net_amount", is_late).alias("late_revenue"),
        )
    )


def compute_monthly_revenue_trend(sales: DataFrame) -> DataFrame:
    """Compute monthly revenue per customer, with prior-year and trailing 12-month revenue."""
    monthly = (
        filter_dated_sales(sales)
        .groupBy("customer_code", F.trunc("day", "month").alias("month"))
        .agg(F.count("*").alias("line_count"), F.sum("net_amount").alias("revenue"))
    )
    customer_window = Window.partitionBy("customer_code").orderBy(month_number("month"))
    return monthly.withColumns(
        {
            "revenue_year_before": F.sum("revenue").over(
                customer_window.rangeBetween(-12, -12)
            ),
            "revenue_12_months": F.sum("revenue").over(
                customer_window.rangeBetween(-11, 0)
            ),
        }
    )


def compute_revenue_bridge(sales: DataFrame) -> DataFrame:
    """Break down the year-over-year revenue change by customer movement.

    A customer is ``new``, ``returning``, ``lost``, ``up``, ``down`` or ``flat``. A year is
    included only if both it and the previous year have sales lines.
    """
    year, revenue = F.col("year"), F.col("revenue")
    customer_window = Window.partitionBy("customer_code").orderBy("year")
    customer_years = (
        sales.filter(year.isNotNull())
        .groupBy("customer_code", year.cast("bigint").alias("year"))
        .agg(F.sum("net_amount").alias("revenue"))
        .withColumns(
            {
                "gap": year - F.lag(year).over(customer_window),
                "earlier": F.lag(revenue).over(customer_window),
                "stays": F.lead(year).over(customer_window).eqNullSafe(year + 1),
            }
        )
    )

    def build_movement(
        year_col: Column, movement: Column, before: Column, after: Column
    ) -> Column:
        fields = {
            "year": year_col,
            "movement": movement,
            "before": before,
            "after": after,
        }
        return F.struct(*(value.alias(name) for name, value in fields.items()))

    year_gap = F.col("gap")
    prev_revenue = F.col("earlier")
    movement = (
        F.when(year_gap.isNull(), "new")
        .when(year_gap > 1, "returning")
        .when(revenue > prev_revenue, "up")
        .when(revenue < prev_revenue, "down")
        .otherwise("flat")
    )
    active = build_movement(
        year, movement, F.when(year_gap == 1, prev_revenue), revenue
    )
    churned = build_movement(year + 1, F.lit("lost"), revenue, F.lit(None))
    movements = F.when(F.col("stays"), F.array(active)).otherwise(
        F.array(active, churned)
    )
    bridge = (
        customer_years.select(F.inline(movements))
        .groupBy("year", "movement")
        .agg(
            F.count("*").alias("customers"),
            F.sum("before").alias("before"),
            F.sum("after").alias("after"),
        )
    )
    year_window = Window.partitionBy("year")
    min_count = F.least(
        F.count("before").over(year_window), F.count("after").over(year_window)
    )
    return (
        bridge.withColumn("is_covered", min_count > 0)
        .filter("is_covered")
        .select(
            year.cast("int").alias("year"),
            "movement",
            "customers",
            F.zeroifnull("before").alias("revenue_before"),
            F.zeroifnull("after").alias("revenue_after"),
        )
    )


def compute_cohort_retention(sales: DataFrame) -> DataFrame:
    """Compute quarterly customer retention, with cohorts defined by quarter of first purchase."""
    customer_quarters = (
        filter_dated_sales(purchases(sales))
        .select("customer_code", F.trunc("day", "quarter").alias("quarter"))
        .distinct()
        .withColumn(
            "cohort", F.min("quarter").over(Window.partitionBy("customer_code"))
        )
    )
    quarters_since = ((month_number("quarter") - month_number("cohort")) / 3).cast(
        "int"
    )
    # Every member is active in the cohort's first quarter, so the maximum count is the cohort size.
    cohort_size = F.max("customers").over(Window.partitionBy("cohort"))
    return (
        customer_quarters.groupBy("cohort", quarters_since.alias("quarters_since"))
        .agg(F.count("*").alias("customers"))
        .withColumn("cohort_size", cohort_size)
        .withColumn("retention", safe_divide(F.col("customers"), F.col("cohort_size")))
    )


def compute_backlog_aging(orders: DataFrame, as_of: date) -> DataFrame:
    """Sum each customer's backlog by ``AGE_BANDS``. Undated and future lines have unknown age."""
    days_open = F.datediff(F.lit(as_of), F.col("created_at").cast("date"))
    age = F.col("age")
    band_totals = (
        total(
            "open_amount",
            age >= min_age if max_age is None else age.between(min_age, max_age),
        ).alias(name)
        for name, (min_age, max_age) in AGE_BANDS.items()
    )
    return (
        orders.withColumn("age", F.when(days_open >= 0, days_open))
        .groupBy("customer_code")
        .agg(
            *band_totals,
            total("open_amount", age.isNull()).alias("age_unknown"),
            F.sum("open_amount").alias("backlog"),
            F.max(age).alias("oldest_days"),
        )
    )
