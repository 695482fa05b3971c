"""Export KPIs as sorted CSV files with a header. Nulls are written as empty fields."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import asc_nulls_last

from dockledger.runtime.files import child
from dockledger.runtime.session import map_concurrently


def export_kpis(
    on_time_df: DataFrame, fill_rate_df: DataFrame, leakage_df: DataFrame, out_dir: str
) -> dict[str, DataFrame]:
    """Overwrite the three exports in `out_dir`, read them back, and return them keyed by name.

    Rates are neither clipped nor rounded, and supplier names are omitted. Rows are sorted by
    month and supplier across an export's part files, taken in file name order.
    """
    spark = on_time_df.sparkSession
    exports = {
        "on_time": on_time_df.drop("supplier_name"),
        "fill_rate": fill_rate_df.drop("supplier_name"),
        "leakage": leakage_df,
    }

    def export_csv(name: str) -> DataFrame:
        rows, path = exports[name], child(out_dir, name)
        sort_keys = [
            key for key in ("year_month", "supplier_id") if key in rows.columns
        ]
        rows.orderBy(*map(asc_nulls_last, sort_keys)).write.csv(
            path, mode="overwrite", header=True
        )
        return spark.read.csv(
            path, rows.schema, header=True, enforceSchema=False, mode="FAILFAST"
        )

    return dict(zip(exports, map_concurrently(spark, export_csv, exports), strict=True))
