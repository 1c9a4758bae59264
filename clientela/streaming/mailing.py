"""Incrementally maintain the mailing list from the contact, shipment, order and opt-out streams.

Stream-stream joins would keep every row in state indefinitely. Instead, a single aggregation
reduces the four streams to *facts*, keyed by customer and email address, with ``''`` for the key
column that does not apply:

- (customer, ''): the customer's name, its flags and when it became active;
- (customer, address): when the address first appeared in the customer's contacts;
- ('', address): the address has opted out.

Each micro-batch upserts the changed facts and recomputes only the affected mailing list rows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from clientela.functions import emails
from clientela.functions.measures import first_non_empty_name
from clientela.operators.cleansing import Records
from clientela.operators.directory import suppress_emails
from clientela.operators.mailing import LIST_COLUMNS
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.staging import stage
from clientela.sources.store import Commit, Store, Table
from clientela.streaming import sink

KEY_COLUMNS = ("email", "customer_code")
FACTS = Table("list_facts", key=KEY_COLUMNS, partition_by=("about",))
LIVE_LIST = Table("live_list", key=KEY_COLUMNS)


def stream_mailing_list(
    streams: Records, store: Store, every: str | None = None
) -> StreamingQuery:
    """Insert, update and delete ``LIVE_LIST`` rows as data arrives on the four cleaned streams."""
    return sink.start(
        _aggregate_facts(streams), store, LIVE_LIST.name, _update_live_list, every
    )


def _aggregate_facts(streams: Records) -> DataFrame:
    email, source = F.col("email"), F.col("source")
    email_keys = F.when(emails.is_valid(email), F.array(F.lit(""), email)).otherwise(
        F.lit([""])
    )
    email_key = F.explode(email_keys).alias("email")
    columns = ["customer_code", "customer_name", "row_id", "received_at"]
    # Sources are ranked by precedence for resolving the customer name.
    contact_rank, sale_rank, order_rank = (F.lit(rank) for rank in range(3))
    events = union_by_name(
        streams.contacts.select(*columns, contact_rank.alias("source"), email_key),
        streams.sales.select(*columns, sale_rank.alias("source")),
        streams.orders.select(*columns, order_rank.alias("source")),
        streams.opt_outs.filter(emails.is_valid(email)).select("email"),
    ).fillna("", list(KEY_COLUMNS))
    effective_from = F.when(
        (email != "") | (source != contact_rank), F.col("received_at")
    )
    fact_type = (
        F.when(email == "", "customer")
        .when(F.col("customer_code") == "", "opt_out")
        .otherwise("address")
    )
    return events.groupBy(*KEY_COLUMNS).agg(
        fact_type.alias("about"),
        first_non_empty_name(F.when(email == "", F.struct("source", "row_id"))).alias(
            "customer_name"
        ),
        F.bool_or(source == sale_rank).alias("has_sales"),
        F.bool_or(source == order_rank).alias("has_open_orders"),
        F.min(effective_from).alias("since"),
    )


def _update_live_list(commit: Commit, touched: DataFrame) -> None:
    updates = stage(touched)
    if not commit.has(FACTS):
        commit.replace(FACTS, updates)
        commit.replace(LIVE_LIST, _build_list_rows(_get_addresses(updates), updates))
        return

    # Most new lines leave the facts unchanged. Skip those to avoid rewriting the customer's rows.
    existing_facts = commit.read(FACTS, updates.select(*KEY_COLUMNS))
    updates = stage(lookup_join(updates, existing_facts, updates.columns, "left_anti"))
    if updates.isEmpty():
        return
    commit.upsert(FACTS, updates)
    customer_facts = commit.read(
        FACTS, _get_active_customers(updates).select("customer_code")
    )
    affected_addresses = stage(
        union_by_name(
            _get_addresses(customer_facts), _get_addresses(updates)
        ).distinct()
    )
    lookup_keys = union_by_name(
        *(affected_addresses.select(key) for key in KEY_COLUMNS)
    ).fillna("")
    commit.upsert(
        LIVE_LIST, _build_list_rows(affected_addresses, commit.read(FACTS, lookup_keys))
    )
    if not (opt_outs := _get_opt_outs(updates)).isEmpty():
        commit.delete(LIVE_LIST, _get_addresses(commit.read(FACTS, opt_outs)))


def _build_list_rows(addresses: DataFrame, facts: DataFrame) -> DataFrame:
    eligible_addresses = suppress_emails(addresses, _get_opt_outs(facts))
    return lookup_join(
        eligible_addresses, _get_active_customers(facts), ["customer_code"]
    ).select(*LIST_COLUMNS, F.greatest("known_since", "since").alias("listed_since"))


def _get_active_customers(facts: DataFrame) -> DataFrame:
    """Return the customer-level facts of active customers."""
    return facts.filter("about = 'customer' AND since IS NOT NULL").drop("email")


def _get_addresses(facts: DataFrame) -> DataFrame:
    return facts.filter("about = 'address'").select(
        *KEY_COLUMNS, F.col("since").alias("known_since")
    )


def _get_opt_outs(facts: DataFrame) -> DataFrame:
    return facts.filter("about = 'opt_out'").select("email")
