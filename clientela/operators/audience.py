"""Mailing list analysis: coverage, unreachable customers, suppression impact and list changes."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clientela.functions import emails
from clientela.functions.measures import first_non_empty_name, safe_divide, total
from clientela.operators.cleansing import Records
from clientela.operators.directory import screen_emails, get_usable_addresses
from clientela.operators.mailing import explode_emails, mailing_list
from clientela.operators.purchases import purchase_day
from clientela.operators.summaries import compute_backlog_measures
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.staging import stage

# Maps a customer's best email status to its unreachable reason. Order matters: worst to best.
UNREACHABLE_REASON_BY_STATUS = {
    "empty": "no_address",
    "invalid": "invalid",
    "suppressed": "suppressed",
    "usable": None,
}


def _get_line_amounts(records: Records) -> DataFrame:
    """Return each sales and order line's customer code and ``revenue`` or ``backlog`` amount."""
    return union_by_name(
        records.sales.select("customer_code", F.col("net_amount").alias("revenue")),
        records.orders.select("customer_code", F.col("open_amount").alias("backlog")),
    ).withColumn("is_line", F.lit(True))


def customer_overview(records: Records) -> DataFrame:
    """Return one row per customer found in any export, with contact, sales and backlog metrics."""
    customer_cols = ["customer_code", "customer_name"]
    is_return = F.col("is_return")
    contacts = records.contacts.groupBy(*customer_cols).agg(
        F.min("row_id").alias("name_row_id")
    )
    addresses = get_usable_addresses(records.contacts, records.opt_outs)
    sales = records.sales.groupBy(*customer_cols).agg(
        F.min("row_id").alias("name_row_id"),
        total("amount", ~is_return).alias("purchased"),
        total("amount", is_return).alias("returned"),
        F.min(purchase_day()).alias("first_purchase"),
        F.max(purchase_day()).alias("last_purchase"),
    )
    sources = enumerate([contacts, sales, compute_backlog_measures(records.orders)])
    combined = union_by_name(
        addresses,
        *(df.withColumn("source", F.lit(priority)) for priority, df in sources),
    )
    return combined.groupBy("customer_code").agg(
        first_non_empty_name(F.struct("source", "name_row_id")).alias("customer_name"),
        (F.min("source") == 0).alias("in_directory"),
        F.count("email").alias("email_count"),
        total("purchased").alias("purchased"),
        total("returned").alias("returned"),
        (total("purchased") - total("returned")).alias("revenue"),
        F.min("first_purchase").alias("first_purchase"),
        F.max("last_purchase").alias("last_purchase"),
        total("open_orders").alias("open_orders"),
        total("backlog").alias("backlog"),
    )


def find_unreachable_customers(records: Records) -> DataFrame:
    """Return customers with lines but no usable address, with ``reason``, revenue and backlog."""
    status_rank = F.array_position(
        F.lit(list(UNREACHABLE_REASON_BY_STATUS)), F.col("status")
    ).cast("int")
    contacts = screen_emails(records.contacts, records.opt_outs).select(
        "customer_code", status_rank.alias("grade")
    )
    best_rank = F.max("grade")
    reason = F.when(best_rank.isNull(), "not_in_directory").otherwise(
        F.element_at(F.lit(list(UNREACHABLE_REASON_BY_STATUS.values())), best_rank)
    )
    return (
        union_by_name(_get_line_amounts(records), contacts)
        .groupBy("customer_code")
        .agg(
            reason.alias("reason"),
            total("revenue").alias("revenue"),
            total("backlog").alias("backlog"),
            F.bool_or("is_line").alias("is_active"),
        )
        .filter(F.col("is_active") & F.col("reason").isNotNull())
        .drop("is_active")
    )


def deduplicate_recipients(records: Records) -> DataFrame:
    """Deduplicate the mailing list by email, keeping the customer with the highest revenue."""
    precedence = F.struct(-F.col("revenue"), "first_row_id")
    return (
        explode_emails(records)
        .groupBy("email")
        .agg(
            F.count("*").alias("customers"),
            F.min_by("customer_code", precedence).alias("customer_code"),
            F.min_by("customer_name", precedence).alias("customer_name"),
            F.bool_or("has_sales").alias("has_sales"),
            F.bool_or("has_open_orders").alias("has_open_orders"),
        )
    )


def diff_mailing_lists(records: Records, old_year: int, new_year: int) -> DataFrame:
    """Return the mailing list rows added, removed or changed from ``old_year`` to ``new_year``."""
    filtered_records = records.with_lines(F.col("year").isin(old_year, new_year))
    entry = F.struct(
        F.col("customer_name").alias("name"), "has_sales", "has_open_orders"
    )

    def get_entry_for_year(year: int) -> Column:
        return F.max(F.when(F.col("year") == year, entry))

    old, new = F.col("old"), F.col("new")
    change_type = (
        F.when(old.isNull(), "added").when(new.isNull(), "removed").otherwise("changed")
    )
    value_cols = (
        F.col(side)[field].alias(f"{side}_{field}")
        for field in ("name", "has_sales", "has_open_orders")
        for side in ("old", "new")
    )
    return (
        mailing_list(filtered_records, per=["year"])
        .groupBy("email", "customer_code")
        .agg(
            get_entry_for_year(old_year).alias("old"),
            get_entry_for_year(new_year).alias("new"),
        )
        .filter(~old.eqNullSafe(new))
        .select("email", "customer_code", change_type.alias("change"), *value_cols)
    )


def build_win_back_list(
    records: Records, as_of: date, idle_days: int = 365
) -> DataFrame:
    """Return addresses of past buyers with no open orders and no purchase in over ``idle_days``."""
    prior_purchase_day = F.when(purchase_day() < as_of, purchase_day())
    lines = union_by_name(
        records.sales.select(
            "customer_code", "net_amount", prior_purchase_day.alias("day")
        ),
        records.orders.select("customer_code", F.lit(True).alias("is_open")),
    )
    lapsed_customers = (
        lines.groupBy("customer_code")
        .agg(
            F.max("day").alias("last_purchase"),
            F.datediff(F.lit(as_of), F.max("day")).alias("idle_days"),
            F.sum("net_amount").alias("revenue"),
            F.count("is_open").alias("open_lines"),
        )
        .filter((F.col("idle_days") > idle_days) & (F.col("open_lines") == 0))
    )
    addresses = get_usable_addresses(records.contacts, records.opt_outs)
    return lookup_join(addresses, lapsed_customers, ["customer_code"]).select(
        "email", "customer_code", "last_purchase", "idle_days", "revenue"
    )


def compute_suppression_impact(records: Records) -> DataFrame:
    """Count the matching customers, removed list rows and lost customers per opted-out address."""
    screened = stage(
        screen_emails(records.contacts, records.opt_outs)
        .filter(F.col("status").isin("suppressed", "usable"))
        .select(
            "customer_code",
            F.when(F.col("status") != "usable", F.col("email")).alias("email"),
        )
        .distinct()
    )
    usable_flags = screened.select(
        "customer_code", F.col("email").isNull().alias("is_usable")
    )
    customers = (
        union_by_name(_get_line_amounts(records), usable_flags)
        .groupBy("customer_code")
        .agg(
            F.bool_or("is_line").alias("is_active"),
            F.bool_or("is_usable").alias("is_reachable"),
        )
    )
    suppressed_contacts = lookup_join(
        screened.dropna(subset="email"), customers, ["customer_code"]
    )
    opt_outs = records.opt_outs.filter(F.col("email") != "").select("email", "added_at")
    return (
        union_by_name(opt_outs, suppressed_contacts)
        .groupBy("email")
        .agg(
            F.count_if(F.col("customer_code").isNull()).alias("entries"),
            F.min("added_at").alias("first_added_at"),
            emails.is_valid(F.col("email")).alias("is_valid"),
            F.count("customer_code").alias("customers"),
            F.count_if("is_active").alias("rows_removed"),
            F.count_if(F.col("is_active") & ~F.col("is_reachable")).alias(
                "customers_lost"
            ),
        )
    )


def summarize_domains(entries: DataFrame) -> DataFrame:
    """Aggregate a mailing list by email domain, including each domain's ``share`` of the rows."""
    domain_counts = stage(
        entries.groupBy(emails.domain("email").alias("domain")).agg(
            F.count("*").alias("list_rows"),
            F.count_distinct("email").alias("addresses"),
            F.count_distinct("customer_code").alias("customers"),
        )
    )
    total_rows = domain_counts.agg(F.sum("list_rows")).scalar()
    return domain_counts.withColumn(
        "share", safe_divide(F.col("list_rows"), total_rows)
    )


def stage_counts(records: Records, year: int | None) -> DataFrame:
    """Compute the ``row_count`` of each pipeline ``stage`` for ``year`` without building it."""
    in_year = F.lit(True) if year is None else F.col("year").eqNullSafe(year)
    combined = union_by_name(
        records.contacts.select("customer_code", F.lit(True).alias("is_contact")),
        get_usable_addresses(records.contacts, records.opt_outs),
        records.sales.select("customer_code", in_year.alias("sale_in_year")),
        records.orders.select("customer_code", in_year.alias("order_in_year")),
    )
    customers = combined.groupBy("customer_code").agg(
        F.bool_or("is_contact").alias("in_directory"),
        F.count("email").alias("addresses"),
        F.count("sale_in_year").alias("sales_lines"),
        F.count("order_in_year").alias("open_lines"),
        F.bool_or("sale_in_year").alias("has_sales"),
        F.bool_or("order_in_year").alias("has_open_orders"),
    )
    counts = customers.agg(
        F.count_if("in_directory").alias("directory"),
        total("sales_lines").alias("sales_lines"),
        total("open_lines").alias("open_lines"),
        F.count_if("has_sales").alias("sales_customers"),
        F.count_if("has_open_orders").alias("backlog_customers"),
        total("addresses", F.col("has_sales") | F.col("has_open_orders")).alias(
            "list_rows"
        ),
    )
    return counts.unpivot([], None, "stage", "row_count")
