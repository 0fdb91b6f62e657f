"""Schema enforcement and evolution rules for writes to existing tables."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.types import DataType, DecimalType, NullType, StructField, StructType

# Within each chain, a type can be losslessly widened to any later type.
_WIDENING_CHAINS = (("tinyint", "smallint", "int", "bigint"), ("float", "double"))


class SchemaChangeError(ValueError):
    """Raised when a write would make a disallowed change to columns, types or partitioning."""


def align_to_schema(rows: DataFrame, stored: StructType) -> DataFrame:
    """Reorder and cast ``rows`` to match the stored schema, which must have the same columns."""
    incoming_cols = {name.lower() for name in rows.columns}
    expected_cols = {name.lower() for name in stored.names}
    if incoming_cols != expected_cols:
        raise SchemaChangeError(
            f"the rows lack columns {sorted(expected_cols - incoming_cols)} "
            f"and add columns {sorted(incoming_cols - expected_cols)}"
        )
    return merge_schema(rows, stored)


def merge_schema(rows: DataFrame, stored: StructType) -> DataFrame:
    """Select the stored columns from ``rows``, null where missing, followed by any new columns."""
    if rows.schema.simpleString() == stored.simpleString():
        return rows
    incoming_fields = {field.name.lower(): field for field in rows.schema}
    aligned_cols = [
        _cast_to_stored_field(field, incoming_fields.pop(field.name.lower(), None))
        for field in stored
    ]
    return rows.select(
        *aligned_cols, *[_quoted_column(field) for field in incoming_fields.values()]
    )


def _quoted_column(field: StructField) -> Column:
    return col("`" + field.name.replace("`", "``") + "`")


def _cast_to_stored_field(stored: StructField, incoming: StructField | None) -> Column:
    if incoming is None:
        return lit(None).cast(stored.dataType).alias(stored.name)
    if incoming.simpleString() == stored.simpleString():
        return _quoted_column(incoming)
    if not _can_cast_losslessly(stored.dataType, incoming.dataType):
        raise SchemaChangeError(
            f"column {stored.name} is {stored.dataType.simpleString()} "
            f"and cannot hold {incoming.dataType.simpleString()}"
        )
    return _quoted_column(incoming).cast(stored.dataType).alias(stored.name)


def _can_cast_losslessly(stored: DataType, incoming: DataType) -> bool:
    """Return whether the stored type can represent every value of the incoming type."""
    if isinstance(stored, DecimalType) and isinstance(incoming, DecimalType):
        return (
            stored.scale >= incoming.scale
            and stored.precision - stored.scale >= incoming.precision - incoming.scale
        )
    to_type = stored.simpleString()
    from_type = incoming.simpleString()
    return (
        to_type == from_type
        or isinstance(incoming, NullType)
        or any(
            to_type in chain and from_type in chain[: chain.index(to_type)]
            for chain in _WIDENING_CHAINS
        )
    )
