"""Contract analytics: spend leakage, coverage gaps, commitment burn-down and spend forecasts."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    lit,
    struct,
    when,
)

from dockledger.functions.measures import order_value, safe_divide, total, sum_if
from dockledger.functions.months import label_months, month_start
from dockledger.operators.relational import max_row_per_key
from dockledger.operators.timelines import (
    join_timeline,
    get_latest_valid_date,
    build_term_timeline,
)


def _drop_null_contract_ids(contracts: DataFrame) -> DataFrame:
    return contracts.filter(col("contract_id").isNotNull())


def aggregate_orders(orders: DataFrame, *keys: Column | str) -> DataFrame:
    """Compute ``order_rows`` and ``spend`` grouped by `keys`."""
    return orders.groupBy(*keys).agg(
        count("*").alias("order_rows"), total(order_value()).alias("spend")
    )


def _filter_off_contract_orders(orders: DataFrame, timeline: DataFrame) -> DataFrame:
    """Return the orders whose date is not covered by any term of the referenced contract."""
    joined = join_timeline(orders, timeline, "contract_id", "order_date", "left")
    return joined.filter(coalesce("covering", lit(0)) == 0)


def leakage_by_reason(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Aggregate off-contract spend by supplier, month and reason, counting each order row once."""
    term_bounds = contracts.groupBy("contract_id").agg(
        F.min("start_date").alias("first_start"), F.max("end_date").alias("last_end")
    )
    timeline = build_term_timeline(contracts, ["contract_id"]).join(
        term_bounds, "contract_id"
    )
    reason = (
        when(col("contract_id").isNull(), "no_contract")
        .when(col("terms").isNull(), "unknown_contract")
        .when(col("order_date") < col("first_start"), "not_started")
        .when(col("order_date") > col("last_end"), "expired")
        .otherwise("other")
    )
    return (
        _filter_off_contract_orders(
            aggregate_orders(orders, "supplier_id", "contract_id", "order_date"),
            timeline,
        )
        .groupBy(
            "supplier_id",
            month_start("order_date").alias("month"),
            reason.alias("reason"),
        )
        .agg(
            F.sum("order_rows").alias("order_rows"),
            F.sum("spend").alias("leaked_spend"),
        )
        .transform(label_months)
    )


def build_active_contract_periods(contracts: DataFrame) -> DataFrame:
    """Return each supplier's covered periods with the contract count and latest-ending contract."""
    is_covered = col("covering") > 0
    # Rows of the same contract may overlap. Split them into disjoint intervals first so that each
    # contract counts once in the supplier's timeline.
    terms = _drop_null_contract_ids(contracts).withColumn(
        "longest", struct("end_date", "contract_id")
    )
    contract_intervals = (
        build_term_timeline(terms, ["supplier_id", "contract_id"], peak="longest")
        .filter(is_covered)
        .select(
            "supplier_id",
            "longest",
            col("from_day").alias("start_date"),
            date_sub("until_day", 1).alias("end_date"),
        )
    )
    return (
        build_term_timeline(contract_intervals, ["supplier_id"], peak="longest")
        .filter(is_covered)
        .select(
            "supplier_id",
            "from_day",
            "until_day",
            col("covering").alias("active_contracts"),
            col("longest.contract_id").alias("suggested_contract_id"),
        )
    )


def avoidable_leakage(orders: DataFrame, contracts: DataFrame) -> DataFrame:
    """Return the off-contract orders placed while their supplier had an active contract."""
    off_contract = _filter_off_contract_orders(
        orders, build_term_timeline(contracts, ["contract_id"])
    ).select(
        "order_id",
        "supplier_id",
        "order_date",
        col("contract_id").alias("cited_contract_id"),
        order_value().alias("order_value"),
    )
    avoidable = join_timeline(
        off_contract,
        build_active_contract_periods(contracts),
        "supplier_id",
        "order_date",
    )
    return avoidable.drop("from_day", "until_day")


def find_coverage_gaps(contracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Return the gaps between a supplier's contract terms, with each gap's order count and spend."""
    gaps = (
        build_term_timeline(contracts, ["supplier_id"])
        .filter(col("covering") == 0)
        .select("supplier_id", "from_day", "until_day")
        .dropna()
    )
    daily_totals = aggregate_orders(orders, "supplier_id", "order_date")
    gap_totals = (
        join_timeline(daily_totals, gaps, "supplier_id", "order_date")
        .groupBy("supplier_id", "from_day")
        .agg(F.sum("order_rows").alias("order_rows"), F.sum("spend").alias("spend"))
    )
    return gaps.join(gap_totals, ["supplier_id", "from_day"], "left").select(
        "supplier_id",
        col("from_day").alias("gap_start"),
        date_sub("until_day", 1).alias("gap_end"),
        datediff("until_day", "from_day").alias("gap_days"),
        coalesce("order_rows", lit(0)).alias("order_rows"),
        coalesce("spend", lit(0)).alias("spend"),
    )


def get_latest_commitments(contracts: DataFrame) -> DataFrame:
    """Return the most recently loaded ``committed_value`` for each contract."""
    order_cols = ["loaded_at", "committed_value"]
    return max_row_per_key(
        _drop_null_contract_ids(contracts), ["contract_id"], order_cols
    ).drop("loaded_at")


def _positive_commitment() -> Column:
    return when(col("committed_value") > 0, col("committed_value"))


def compute_burn_down(contracts: DataFrame, orders: DataFrame) -> DataFrame:
    """Compute monthly spend per contract, flagging the month its commitment is first exhausted."""
    dated_orders = orders.filter(col("order_date").isNotNull())
    monthly_totals = aggregate_orders(
        dated_orders, "contract_id", month_start("order_date").alias("month")
    )
    cumulative_window = (
        Window.partitionBy("contract_id")
        .orderBy("month")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    commitment = _positive_commitment()
    exhausted_month = when(col("cumulative_spend") >= commitment, col("month"))
    return (
        monthly_totals.join(get_latest_commitments(contracts), "contract_id")
        .withColumn("cumulative_spend", F.sum("spend").over(cumulative_window))
        .select(
            "contract_id",
            "month",
            col("spend").alias("month_spend"),
            "cumulative_spend",
            safe_divide("cumulative_spend", commitment).alias("utilization_ratio"),
            F.min(exhausted_month)
            .over(cumulative_window)
            .eqNullSafe(col("month"))
            .alias("first_exhausted"),
        )
        .transform(label_months)
    )


def forecast_contract_spend(
    contracts: DataFrame, orders: DataFrame, as_of: date | None = None
) -> DataFrame:
    """Project end-of-term spend from the run rate of each contract active on `as_of`.

    `as_of` defaults to the latest valid order date. The most recently loaded version of each
    contract is used, and only orders dated from its start date through `as_of` are counted.
    """
    as_of_col = lit(as_of or get_latest_valid_date(orders, "order_date")).cast("date")
    order_cols = [
        "loaded_at",
        "committed_value",
        "end_date",
        "start_date",
        "supplier_id",
    ]
    active_contracts = (
        max_row_per_key(_drop_null_contract_ids(contracts), ["contract_id"], order_cols)
        .withColumn("today", as_of_col)
        .filter(col("today").between(col("start_date"), col("end_date")))
    )
    is_in_term = col("order_date").between(col("start_date"), as_of_col)
    elapsed_days, term_days = (
        datediff(date_col, "start_date") + 1 for date_col in ("today", "end_date")
    )
    projected_spend = safe_divide("spend", elapsed_days) * term_days
    return (
        active_contracts.join(
            aggregate_orders(orders, "contract_id", "order_date"), "contract_id", "left"
        )
        .groupBy(*active_contracts.columns)
        .agg(sum_if(is_in_term, "spend").alias("spend"))
        .select(
            "contract_id",
            "supplier_id",
            "end_date",
            datediff("end_date", "today").alias("days_left"),
            "committed_value",
            col("spend").alias("spend_to_date"),
            projected_spend.alias("projected_spend"),
            safe_divide(projected_spend, _positive_commitment()).alias(
                "projected_utilization"
            ),
        )
    )


def with_overrun(spend: DataFrame, contracts: DataFrame) -> DataFrame:
    """Add each contract's commitment and its ``overrun``, if ``actual_spend`` exceeds it."""
    excess = col("actual_spend") - _positive_commitment()
    return spend.join(
        get_latest_commitments(contracts), "contract_id", "left"
    ).withColumn("overrun", when(excess > 0, excess))
