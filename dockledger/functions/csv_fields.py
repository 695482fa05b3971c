"""Strict CSV line splitting and typed field parsing.

Spark's CSV reader binds columns by position and tolerates stray quotes, padding and loose number
formats. Column order varies between exports and malformed files must be rejected, so the format is
defined explicitly here. The patterns use possessive quantifiers to avoid backtracking on long fields.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    coalesce,
    concat,
    lit,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    when,
)
from pyspark.sql.types import DataType, DateType, DecimalType, DoubleType, IntegralType

_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^",]*+)'
_LINE_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"
_FIELD_CONTENT_PATTERN = r'\G"?+((?<=")(?:[^"]++|"")*+|[^",]*+)"?+,'
_INTEGER_PART_PATTERN = r"\A-?[0-9]++"
_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def split_fields(line: Column) -> Column:
    """Split a line into fields and strip enclosing quotes. Return null if quoting is malformed.

    Escaped quotes stay doubled until `unescaped` is applied. Unescaping them here would need a
    higher-order function, which would prevent code generation.
    """
    fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD_CONTENT_PATTERN), 1)
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_LINE_PATTERN), fields
    )


def unescaped(field: Column) -> Column:
    return replace(field, lit('""'), lit('"'))


def _is_number(field: Column, fraction_pattern: str = "[0-9]++") -> Column:
    return field.rlike(rf"{_INTEGER_PART_PATTERN}(?:\.{fraction_pattern})?\z")


def _is_date(field: Column) -> Column:
    return field.rlike(_DATE_PATTERN) & field.try_cast("date").isNotNull()


def parse_field(field: Column, data_type: DataType) -> Column:
    """Parse a field as `data_type`, returning null if empty or invalid. Any text is a valid string.

    Integers may end in ``.0``, which is how dataframe tools export an id column containing nulls.
    """
    type_name = data_type.simpleString()
    match data_type:
        case IntegralType():
            return when(
                _is_number(field, "0"),
                substring_index(field, ".", 1).try_cast(type_name),
            )
        case DecimalType(scale=scale):
            return when(
                _is_number(field, f"[0-9]{{1,{scale}}}"), field.try_cast(type_name)
            )
        case DoubleType():
            value = field.try_cast(type_name)
            return when(_is_number(field) & (F.abs(value) < float("inf")), value)
        case DateType():
            return when(field.rlike(_DATE_PATTERN), field.try_cast(type_name))
        case _:
            return when(field != "", unescaped(field))


def infer_field_type(field: Column) -> Column:
    """Aggregate to the first type matching all values: empty, integer, float, date or text."""
    empty_bit = 1
    integer_bit = 2
    float_bit = 4
    date_bit = 8
    type_mask = bit_and(
        when(field == "", empty_bit | integer_bit | float_bit | date_bit)
        .when(field.rlike(rf"{_INTEGER_PART_PATTERN}\z"), integer_bit | float_bit)
        .when(_is_number(field), float_bit)
        .when(_is_date(field), date_bit)
        .otherwise(0)
    )
    type_names = {
        empty_bit: "empty",
        integer_bit: "integer",
        float_bit: "float",
        date_bit: "date",
    }
    candidates = [
        when(type_mask.bitwiseAND(bit) != 0, name) for bit, name in type_names.items()
    ]
    return coalesce(*candidates, lit("text"))
