"""Data quality rules and checks for the input tables."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from enum import StrEnum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc_nulls_last,
    coalesce,
    col,
    collect_list,
    concat_ws,
    count_if,
    inline,
    isnull,
    lit,
    nanvl,
    pmod,
    posexplode,
    sort_array,
    struct,
    to_json,
    when,
    xxhash64,
)

from dockledger.functions.measures import safe_divide, total, sum_if
from dockledger.operators.relational import join_lookup, union_all
from dockledger.runtime.sizing import spread_by
from dockledger.schemas import CONTRACTS, ORDERS, SHIPMENTS, SUPPLIERS, Entity

Tables = Mapping[Entity, DataFrame]

_SUPPLIER_FOUND_COLUMN = "_supplier_found"
_SALT_COLUMN = "_lane"
_SALT_BUCKETS = 1024


class CheckType(StrEnum):
    NOT_NULL = "not_null"
    NOT_NEGATIVE = "not_negative"
    KNOWN_SUPPLIER = "known_supplier"


@dataclass(frozen=True)
class QualityRule:
    """A constraint that a column must satisfy before its table is published."""

    entity: Entity
    check: CheckType
    column: str

    @property
    def reason(self) -> str:
        """The quarantine reason code for rows that violate this rule."""
        return {
            CheckType.NOT_NULL: f"null_{self.column}",
            CheckType.NOT_NEGATIVE: f"negative_{self.column}",
            CheckType.KNOWN_SUPPLIER: "unknown_supplier",
        }[self.check]

    def is_broken(self) -> Column:
        """Return a predicate matching invalid rows. Zero, null and NaN are not negative."""
        match self.check:
            case CheckType.NOT_NULL:
                return isnull(self.column)
            case CheckType.NOT_NEGATIVE:
                return col(self.column) < 0
            case CheckType.KNOWN_SUPPLIER:
                return isnull(_SUPPLIER_FOUND_COLUMN)


# Quality gate rules. Their order sets the rule numbers and the precedence of quarantine reasons.
DEFAULT_RULES = (
    QualityRule(SUPPLIERS, CheckType.NOT_NULL, "supplier_id"),
    QualityRule(SUPPLIERS, CheckType.NOT_NULL, "supplier_name"),
    QualityRule(SUPPLIERS, CheckType.NOT_NEGATIVE, "lead_time_days"),
    QualityRule(SUPPLIERS, CheckType.NOT_NEGATIVE, "quality_score"),
    QualityRule(ORDERS, CheckType.NOT_NEGATIVE, "qty_ordered"),
    QualityRule(ORDERS, CheckType.NOT_NEGATIVE, "unit_price"),
    QualityRule(SHIPMENTS, CheckType.NOT_NEGATIVE, "qty_delivered"),
    QualityRule(ORDERS, CheckType.KNOWN_SUPPLIER, "supplier_id"),
)


@dataclass(frozen=True)
class ForeignKey:
    """A child column that references the parent table's column of the same name."""

    child: Entity
    column: str
    parent: Entity
    optional: bool = False


FOREIGN_KEYS = (
    ForeignKey(CONTRACTS, "supplier_id", SUPPLIERS),
    ForeignKey(ORDERS, "supplier_id", SUPPLIERS),
    ForeignKey(SHIPMENTS, "supplier_id", SUPPLIERS),
    ForeignKey(ORDERS, "contract_id", CONTRACTS, optional=True),
    ForeignKey(SHIPMENTS, "order_id", ORDERS),
)


def count_rule_violations(
    tables: Tables, rules: Sequence[QualityRule] = DEFAULT_RULES, by: Sequence[str] = ()
) -> DataFrame:
    """Count ``violations`` per rule: invalid rows, or distinct ids for unknown suppliers.

    If `by` is given, each group is validated separately against the suppliers in that group.
    """
    row_checks: dict[Entity, list[Column]] = {}
    reports = []
    for rule_no, rule in enumerate(rules, start=1):
        if rule.check is CheckType.KNOWN_SUPPLIER:
            orphan_keys = find_orphan_keys(
                tables[rule.entity], tables[SUPPLIERS], [*by, rule.column]
            )
            reports.append(
                _aggregate_rule_results(
                    orphan_keys, by, [_rule_result_struct(rule_no, rule, F.count("*"))]
                )
            )
        else:
            result_struct = _rule_result_struct(
                rule_no, rule, count_if(rule.is_broken())
            )
            row_checks.setdefault(rule.entity, []).append(result_struct)
    reports += [
        _aggregate_rule_results(tables[entity], by, checks)
        for entity, checks in row_checks.items()
    ]
    return union_all(reports).withColumn("passed", col("violations") == 0)


def _rule_result_struct(rule_no: int, rule: QualityRule, violations: Column) -> Column:
    return struct(
        lit(rule_no).alias("rule_no"),
        lit(rule.entity.name).alias("table_name"),
        lit(rule.check.value).alias("rule_name"),
        lit(rule.column).alias("column_name"),
        violations.alias("violations"),
    )


def _aggregate_rule_results(
    df: DataFrame, by: Sequence[str], result_structs: Sequence[Column]
) -> DataFrame:
    """Evaluate `result_structs` in a single pass over `df`, returning a row per group and rule."""
    summary = df.groupBy(*by).agg(array(*result_structs).alias("outcomes"))
    return summary.select(*by, inline("outcomes"))


def with_quarantine_reason(
    entity: Entity,
    df: DataFrame,
    suppliers: DataFrame | None = None,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
) -> DataFrame:
    """Add a ``reason`` column for the first rule each row violates, or null for valid rows.

    `suppliers` is required if the entity has a ``KNOWN_SUPPLIER`` rule.
    """
    entity_rules = [rule for rule in rules if rule.entity is entity]
    enriched = df
    if any(rule.check is CheckType.KNOWN_SUPPLIER for rule in entity_rules):
        known_suppliers = (
            suppliers.select("supplier_id")
            .distinct()
            .withColumn(_SUPPLIER_FOUND_COLUMN, lit(True))
        )
        enriched = join_lookup(df, known_suppliers, "supplier_id", "left")
    reasons = [when(rule.is_broken(), rule.reason) for rule in entity_rules]
    reason = coalesce(*reasons, lit(None).cast("string"))
    return enriched.select(*df.columns, reason.alias("reason"))


def count_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count the nulls in each of `columns`. NaN counts as null; empty strings do not."""
    float_columns = {name for name, dtype in df.dtypes if dtype in ("float", "double")}
    non_null_counts = [
        F.count(nanvl(name, lit(None)) if name in float_columns else name)
        for name in columns
    ]
    return (
        df.agg(F.count("*"), *non_null_counts)
        .toDF("row_count", *columns)
        .unpivot("row_count", None, "column_name", "present")
        .withColumn("null_count", col("row_count") - col("present"))
        .select("column_name", "row_count", "null_count")
        .withColumn("null_share", safe_divide("null_count", "row_count"))
    )


def negative_samples(df: DataFrame, column: str, key: str, size: int = 5) -> DataFrame:
    """Return the first `size` rows by `key` with a negative `column`, and the total violations.

    ``record`` holds the full invalid row as JSON.
    """
    invalid_rows = df.filter(col(column) < 0)
    sort_keys = [col(key).isNull().alias("lacks_key"), col(key), col(column)]
    record = to_json(struct(*df.columns), {"ignoreNullFields": "false"}).alias("record")
    sample = (
        invalid_rows.orderBy(asc_nulls_last(key), column)
        .limit(size)
        .agg(sort_array(collect_list(struct(*sort_keys, record))).alias("sample"))
    )
    return sample.select(posexplode("sample").alias("index", "row")).select(
        lit(column).alias("column_name"),
        (col("index") + 1).alias("sample_no"),
        col("row")[key].cast("string").alias("record_id"),
        col("row")[column].cast("double").alias("bad_value"),
        invalid_rows.agg(F.count("*")).scalar().alias("violations"),
        "row.record",
    )


def find_orphan_keys(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return distinct `keys` missing from `parent`, with ``child_rows``. Null keys never match."""
    child_counts = child.groupBy(*keys).agg(F.count("*").alias("child_rows"))
    return child_counts.join(parent.select(*keys).distinct(), list(keys), "left_anti")


def find_foreign_key_violations(
    tables: Tables, foreign_keys: Sequence[ForeignKey] = FOREIGN_KEYS
) -> DataFrame:
    """Return orphaned foreign key values. Nulls are reported unless the key is optional."""

    def find_violations(foreign_key: ForeignKey) -> DataFrame:
        child = tables[foreign_key.child]
        if foreign_key.optional:
            child = child.filter(col(foreign_key.column).isNotNull())
        return find_orphan_keys(
            child, tables[foreign_key.parent], [foreign_key.column]
        ).select(
            lit(foreign_key.child.name).alias("child_table"),
            lit(foreign_key.column).alias("column_name"),
            col(foreign_key.column).alias("missing_id"),
            "child_rows",
        )

    return union_all(find_violations(foreign_key) for foreign_key in foreign_keys)


def find_duplicate_keys(
    df: DataFrame, key: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Return duplicate keys. ``versions`` counts distinct rows, so 1 means exact duplicates."""
    # Salt to split hot keys. Identical rows share a salt, so partial distinct counts can be summed.
    salt = pmod(xxhash64(*columns), lit(_SALT_BUCKETS))
    return (
        df.dropna(subset=list(key))
        .select(*columns, salt.alias(_SALT_COLUMN))
        .transform(spread_by, *key, _SALT_COLUMN)
        .groupBy(*columns, _SALT_COLUMN)
        .agg(F.count("*").alias("copies"))
        .groupBy(*key, _SALT_COLUMN)
        .agg(F.sum("copies").alias("row_count"), F.count("*").alias("versions"))
        .transform(spread_by, *key)
        .groupBy(*key)
        .agg(F.sum("row_count").alias("row_count"), total("versions").alias("versions"))
        .filter(col("row_count") > 1)
        .select(
            concat_ws("|", *[col(name).cast("string") for name in key]).alias(
                "key_text"
            ),
            "row_count",
            "versions",
        )
    )


def check_shipment_consistency(shipments: DataFrame, orders: DataFrame) -> DataFrame:
    """Count shipment rows per supplier that are inconsistent internally or with their order."""
    per_order = orders.groupBy("order_id").agg(
        F.min("order_date").alias("first_ordered"),
        F.min("supplier_id").alias("usual_supplier"),
    )
    counts = {
        "shipment_rows": F.count("*"),
        "delivered_before_shipped": count_if(
            col("delivered_date") < col("shipped_date")
        ),
        "defects_over_quantity": count_if(col("defect_units") > col("qty_delivered")),
        "shipped_before_ordered": count_if(col("shipped_date") < col("first_ordered")),
    }
    # An amended order can reference any number of suppliers. Checking one of them resolves nearly
    # all shipments, so only mismatches keep their order id for the join against the full set.
    mismatched_order_id = when(
        col("supplier_id") != col("usual_supplier"), col("order_id")
    )
    partial_counts = (
        join_lookup(shipments, per_order, "order_id", "left")
        .groupBy("supplier_id", mismatched_order_id.alias("order_id"))
        .agg(*[count.alias(name) for name, count in counts.items()])
    )
    order_suppliers = (
        orders.select("supplier_id", "order_id")
        .distinct()
        .withColumn("named", lit(True))
    )
    is_unmatched_supplier = col("order_id").isNotNull() & col("named").isNull()
    return (
        partial_counts.join(order_suppliers, ["supplier_id", "order_id"], "left")
        .groupBy("supplier_id")
        .agg(
            *[F.sum(name).alias(name) for name in counts],
            sum_if(is_unmatched_supplier, "shipment_rows").alias("other_supplier"),
        )
    )
