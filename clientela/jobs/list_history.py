"""Maintain an SCD Type 2 history of mailing list entries for point-in-time queries.

The history is derived from three small sets of facts: changes to each customer's name and activity
flags, when each of its addresses was first seen, and when each address opted out. Each load is
reduced to these facts and merged with the stored ones, and validity periods are recomputed only
for affected entries. The result does not depend on load order or how rows are split across loads.
"""

from datetime import datetime
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clientela.operators.cleansing import Records
from clientela.operators.directory import valid_emails
from clientela.operators.mailing import LIST_COLUMNS
from clientela.plans.joins import lookup_join, union_by_name
from clientela.plans.ordering import add_running_maxima
from clientela.plans.staging import map_concurrently, stage
from clientela.sources.store import Commit, Snapshot, Store, Table

ENTRY_KEY = ("email", "customer_code")
HISTORY = Table("list_history", key=ENTRY_KEY)
CUSTOMER_STATES = Table("history_states", key=("customer_code",))
# Late-arriving loads can add an earlier row for a key in these two tables. The earliest is used.
ADDRESSES = Table("history_addresses", key=ENTRY_KEY)
OPT_OUTS = Table("history_opt_outs", key=("email",))
STATE_COLUMNS = ("best_name", "has_sales", "has_open_orders")


def update_history(records: Records, store: Store, load: str) -> None:
    """Close and add validity periods in ``HISTORY``, skipping load names already applied."""
    idempotency_key = f"{HISTORY.name}/{load}"
    with store.commit() as commit:
        if commit.has_applied(idempotency_key):
            return
        snapshot = store.snapshot()
        observations = stage(_prune_observations(_extract_observations(records)))
        facts_by_table = {
            ADDRESSES: valid_emails(observations).select(*ENTRY_KEY, "since"),
            OPT_OUTS: valid_emails(records.opt_outs).selectExpr(
                "email", "added_at AS since"
            ),
        }
        append_new_facts = partial(_learn, commit, snapshot)
        new_addresses, new_opt_outs = map_concurrently(
            store.spark, append_new_facts, facts_by_table, facts_by_table.values()
        )

        def read_stored_entries(keys: DataFrame) -> DataFrame:
            return (
                snapshot.read(ADDRESSES, keys)
                if snapshot.has(ADDRESSES)
                else new_addresses.limit(0)
            )

        # These customers cover every entry that can change, so their states are read only once.
        opted_out_entries = stage(read_stored_entries(new_opt_outs.select("email")))
        customers = union_by_name(observations, opted_out_entries).select(
            "customer_code"
        )
        states, changed_customers = _merge_customer_states(
            commit, observations.drop("email"), customers
        )
        affected_entries = stage(
            _aggregate_earliest_facts(
                union_by_name(
                    new_addresses,
                    opted_out_entries,
                    read_stored_entries(changed_customers),
                )
            )
        )
        commit.delete(HISTORY, affected_entries)
        commit.append(
            HISTORY, _build_validity_periods(commit, affected_entries, states)
        )
        commit.mark_applied(idempotency_key)


def essentials(rows: DataFrame) -> DataFrame:
    """Select only the input columns needed to build the history."""
    required_cols = {*ENTRY_KEY, "customer_name", "row_id", "received_at", "added_at"}
    return rows.select(*(column for column in rows.columns if column in required_cols))


def list_at(store: Store, as_of: datetime) -> DataFrame:
    """Return the mailing list entries valid at ``as_of``, a naive datetime in UTC."""
    as_of_ts = F.lit(as_of.isoformat()).cast("timestamp_ntz")
    not_expired = F.col("valid_to").isNull() | (F.col("valid_to") > as_of_ts)
    return (
        store.read(HISTORY)
        .filter((F.col("valid_from") <= as_of_ts) & not_expired)
        .select(*LIST_COLUMNS)
    )


def _extract_observations(records: Records) -> DataFrame:
    """Extract one customer observation per row. The greatest ``best_name`` takes precedence."""

    def to_observations(rows: DataFrame, source_rank: int) -> DataFrame:
        name = F.col("customer_name")
        sort_keys = F.lit(-source_rank).alias("source"), F.bitwise_not("row_id").alias(
            "earliness"
        )
        ranked_name = F.when(name != "", F.struct(*sort_keys, name))
        values = (
            ranked_name,
            F.lit(rows is records.sales),
            F.lit(rows is records.orders),
        )
        state_cols = (
            value.alias(column) for value, column in zip(values, STATE_COLUMNS)
        )
        key_cols = ENTRY_KEY if rows is records.contacts else CUSTOMER_STATES.key
        return rows.select(*key_cols, *state_cols, F.col("received_at").alias("since"))

    return union_by_name(
        *map(
            to_observations, (records.contacts, records.sales, records.orders), range(3)
        )
    )


def _prune_observations(observations: DataFrame) -> DataFrame:
    """Drop observations that cannot affect the history.

    For each entry key and source, keep the earliest row, rows matching the running maximum of
    ``best_name``, and rows with no timestamp. Rows are compared within their input partition to
    avoid skew from large customers.
    """
    group_window = Window.partitionBy(
        "part", *ENTRY_KEY, "has_sales", "has_open_orders"
    )
    running_window = group_window.orderBy(F.asc_nulls_last("since")).rowsBetween(
        Window.unboundedPreceding, 0
    )
    is_first = F.row_number().over(running_window) == 1
    has_best_name = F.col("best_name") == F.max("best_name").over(running_window)
    return (
        observations.withColumn("part", F.spark_partition_id())
        .withColumn("matters", is_first | has_best_name | F.col("since").isNull())
        .filter("matters")
        .select(*observations.columns)
    )


def _learn(
    commit: Commit, before: Snapshot, table: Table, facts: DataFrame
) -> DataFrame:
    """Append and return the facts that are missing from ``table`` or predate the stored ones."""
    stored_facts = facts.limit(0)
    if before.has(table):
        facts = stage(facts)
        stored_facts = before.read(table, facts.select(*table.key))
    merged = _flag_new_facts(
        union_by_name(facts, stored_facts.withColumn("stored", F.lit(True)))
    )
    new_facts = merged.filter("is_new").drop("is_new")
    return commit.append(table, new_facts.sortWithinPartitions(*table.key))


def _merge_customer_states(
    commit: Commit, observations: DataFrame, customers: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Merge observations into ``CUSTOMER_STATES``.

    Returns all states for ``customers``, and the keys of the customers whose states changed.
    """
    stored_states = (
        commit.read(CUSTOMER_STATES, customers)
        if commit.has(CUSTOMER_STATES)
        else observations.limit(0)
    )
    state = F.struct(*STATE_COLUMNS)
    states_by_timestamp = (
        union_by_name(observations, stored_states.withColumn("stored", state))
        .groupBy("customer_code", "since")
        .agg(*(F.max(name).alias(name) for name in (*STATE_COLUMNS, "stored")))
    )
    state_cols = {name: F.col(name) for name in STATE_COLUMNS}
    cumulative_states = add_running_maxima(
        states_by_timestamp, ["customer_code"], ["since"], **state_cols
    )
    merged = _flag_new_facts(
        cumulative_states.withColumn("stored", F.col("stored") == state)
    )
    has_changed = F.bool_or("is_new").over(Window.partitionBy(*CUSTOMER_STATES.key))
    states = stage(merged.withColumn("has_changed", has_changed))
    columns = observations.columns
    commit.upsert(CUSTOMER_STATES, states.filter("has_changed").select(*columns))
    return states.select(*columns), states.filter("is_new").select(*CUSTOMER_STATES.key)


def _flag_new_facts(facts: DataFrame) -> DataFrame:
    """Deduplicate facts, keeping the earliest timestamp of each.

    Sets ``is_new`` unless a ``stored`` row already has that timestamp.
    """
    is_stored = F.col("stored").eqNullSafe(True)
    stored_is_earliest = F.min(F.when(is_stored, F.col("since"))).eqNullSafe(
        F.min("since")
    )
    return _aggregate_earliest_facts(
        facts, (~(F.bool_or(is_stored) & stored_is_earliest)).alias("is_new")
    )


def _aggregate_earliest_facts(facts: DataFrame, *agg_exprs: Column) -> DataFrame:
    grouped = facts.groupBy(*facts.drop("since", "stored").columns)
    return grouped.agg(F.min("since").alias("since"), *agg_exprs)


def _build_validity_periods(
    commit: Commit, addresses: DataFrame, states: DataFrame
) -> DataFrame:
    """Intersect active customers' state periods with each address's first-seen-to-opt-out range."""
    name = F.coalesce("best_name.customer_name", F.lit("")).alias("customer_name")
    tracked_attributes = F.struct(name, "has_sales", "has_open_orders")
    # Window partitions stay small: only a higher-ranked name or a first sale or order adds a state.
    customer_window = Window.partitionBy("customer_code").orderBy("since")
    state_periods = (
        states.filter(F.col("has_sales") | F.col("has_open_orders"))
        .withColumn(
            "is_change",
            ~tracked_attributes.eqNullSafe(
                F.lag(tracked_attributes).over(customer_window)
            ),
        )
        .filter("is_change")
        .select("*", name, F.lead("since").over(customer_window).alias("until"))
    )
    opt_outs = _aggregate_earliest_facts(
        commit.read(OPT_OUTS, addresses.select("email"))
    ).toDF("email", "left_at")
    address_periods = lookup_join(
        addresses.toDF(*ENTRY_KEY, "known_since"), opt_outs, ["email"], "left"
    )
    start = F.greatest("since", "known_since")
    end = F.least("until", "left_at")
    end_reason = F.when(end == F.col("left_at"), "suppressed").when(
        end.isNotNull(), "changed"
    )
    return (
        lookup_join(address_periods, state_periods, ["customer_code"])
        .filter(end.isNull() | (start < end))
        .select(
            *ENTRY_KEY,
            start.alias("valid_from"),
            end.alias("valid_to"),
            *LIST_COLUMNS[len(ENTRY_KEY) :],
            end_reason.alias("ended_by"),
        )
    )
