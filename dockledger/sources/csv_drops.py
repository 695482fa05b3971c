"""Parse raw CSV lines into typed rows. A drop is one site's export of the five CSV files.

Line 1 of a file is its header, and columns are matched by exact name in any order. Every other
non-empty line is one record, so lines can be parsed independently in any partition.
"""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    col,
    count_if,
    explode,
    explode_outer,
    from_json,
    get,
    least,
    lit,
    map_values,
    posexplode,
    size,
    transform,
    when,
)
from pyspark.sql.types import StructField

from dockledger.functions.csv_fields import (
    infer_field_type,
    split_fields,
    parse_field,
    unescaped,
)
from dockledger.runtime.workspace import materialize
from dockledger.schemas import ENTITIES, Entity
from dockledger.sources.raw_files import read_raw_lines

FILE_KEY = ["drop_id", "file_name"]
LINE_REPORT_COLUMNS = [*FILE_KEY, "line_no", "line_text", "reason", "column_name"]
HEADER_LINE_NO = 1


class CsvDropReader:
    """Reader for the CSV files of `entities` in a raw folder. Other files are not read."""

    def __init__(
        self, spark: SparkSession, raw_dir: str, entities: Sequence[Entity] = ENTITIES
    ):
        self._entities = entities
        lines_df = read_raw_lines(
            spark, raw_dir, [entity.file_name for entity in entities]
        )
        lines_df = lines_df.filter(col("line_text") != "")
        is_header = col("line_no") == HEADER_LINE_NO
        fields = split_fields(col("line_text"))

        self._data_lines = lines_df.filter(~is_header).withColumn("fields", fields)
        # Materializing the headers gives Spark their size, so it can broadcast them when they are
        # small and otherwise split the large files in a shuffle.
        header = transform(fields, unescaped).alias("header")
        self._headers = materialize(
            lines_df.filter(is_header).select(*FILE_KEY, header)
        ).dropna()

    def missing_parts(self, drop_ids_df: DataFrame) -> DataFrame:
        """Return missing columns per drop. Null ``column_name`` means a missing file or header."""
        missing_columns = array_except(map_values("declared"), "header")
        return (
            drop_ids_df.select(
                "drop_id", explode(self._declared()).alias("file_name", "declared")
            )
            .join(self._headers, FILE_KEY, "left")
            .filter(col("header").isNull() | (size(missing_columns) > 0))
            .select(*FILE_KEY, explode_outer(missing_columns).alias("column_name"))
        )

    def checked_lines(self) -> DataFrame:
        """Validate every data line against its file's declared schema in a single pass.

        ``reason`` is null for a valid line, otherwise ``quoting``, ``field_count`` or ``value``.
        For ``value``, ``column_name`` is the leftmost column that fails to parse as its type.
        ``is_readable`` marks valid lines in files that have all declared columns. Their parsed
        values are in the slot columns defined by `_assign_column_slots`.
        """
        slot_types = {
            slot: field.dataType
            for entity in self._entities
            for slot, field in _assign_column_slots(entity)
        }
        column_names = self._declared()[col("file_name")]
        field_indexes = {slot: col(f"{slot}_at") for slot in slot_types}
        header_positions = {
            slot: array_position("header", column_names[slot]).cast("int")
            for slot in slot_types
        }
        layouts_df = self._headers.select(
            "*",
            *[
                (position - 1).alias(f"{slot}_at")
                for slot, position in header_positions.items()
            ],
            (least(*header_positions.values()) > 0).alias("is_complete"),
        )

        raw_values = {
            slot: get("fields", index) for slot, index in field_indexes.items()
        }
        invalid_indexes = [
            when(col(slot).isNull() & (raw_values[slot] != ""), field_indexes[slot])
            for slot in slot_types
        ]
        format_error = when(col("fields").isNull(), "quoting").when(
            size("fields") != size("header"), "field_count"
        )
        invalid_column = when(
            format_error.isNull(), get("header", least(*invalid_indexes))
        )
        return (
            self._data_lines.join(layouts_df, FILE_KEY)
            .withColumns(
                {
                    slot: parse_field(raw_values[slot], dtype)
                    for slot, dtype in slot_types.items()
                }
            )
            # The generator stops Spark from inlining this expensive check into downstream filters.
            .withColumn("column_name", explode(array(invalid_column)))
            .withColumn(
                "reason", format_error.when(col("column_name").isNotNull(), "value")
            )
            .withColumn("is_readable", col("reason").isNull() & col("is_complete"))
            .select(*LINE_REPORT_COLUMNS, "is_readable", *slot_types)
        )

    def infer_schemas(self) -> DataFrame:
        """Infer the narrowest type that fits each column's values, including undeclared columns."""
        fields = when(size("fields") == size("header"), col("fields"))
        column_stats_df = (
            self._data_lines.join(self._headers, FILE_KEY)
            .select(*FILE_KEY, posexplode(fields).alias("index", "field"))
            .groupBy(*FILE_KEY, "index")
            .agg(
                count_if(col("field") != "").alias("filled_values"),
                count_if(col("field") == "").alias("empty_values"),
                infer_field_type(col("field")).alias("inferred_type"),
            )
        )
        return (
            self._headers.select(
                *FILE_KEY, posexplode("header").alias("index", "column_name")
            )
            .join(column_stats_df, [*FILE_KEY, "index"], "left")
            .fillna({"filled_values": 0, "empty_values": 0, "inferred_type": "empty"})
            .withColumn("index", col("index") + 1)
            .withColumnRenamed("index", "column_no")
        )

    def _declared(self) -> Column:
        """Build a nested map column: file name -> slot -> declared column name."""
        columns_by_file = {
            entity.file_name: {
                slot: field.name for slot, field in _assign_column_slots(entity)
            }
            for entity in self._entities
        }
        return from_json(
            lit(json.dumps(columns_by_file)), "map<string, map<string, string>>"
        )


def to_typed_rows(lines_df: DataFrame, entity: Entity) -> DataFrame:
    """Project an entity's readable lines from `checked_lines` onto its declared schema."""
    columns = [
        col(slot).alias(field.name) for slot, field in _assign_column_slots(entity)
    ]
    readable_df = lines_df.filter(
        (col("file_name") == entity.file_name) & col("is_readable")
    )
    return readable_df.select("drop_id", "line_no", *columns)


def _assign_column_slots(entity: Entity) -> list[tuple[str, StructField]]:
    """Assign each field a ``<type>_<ordinal>`` slot, so all files share a few typed columns."""
    type_names = [field.dataType.typeName() for field in entity.schema]
    slots = [
        f"{name}_{type_names[:index].count(name)}"
        for index, name in enumerate(type_names)
    ]
    return list(zip(slots, entity.schema, strict=True))
