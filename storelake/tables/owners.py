"""Track which stream owns a table. Ownership is stored in a sidecar table to survive rewrites."""

from dataclasses import replace

from pyspark.sql.types import StructType

from storelake.tables.table import Table

_OWNER_PROPERTY = "storelake.stream"


def _get_owner_table(table: Table) -> Table:
    return replace(table, name=f"{table.name}__owner")


def get_owner(table: Table) -> str | None:
    """Return the stream that wrote all of the table's rows, if there is one."""
    return (
        _get_owner_table(table).details().properties.get(_OWNER_PROPERTY)
        if _get_owner_table(table).exists()
        else None
    )


def set_owner(table: Table, stream: str) -> None:
    """Record ``stream`` as the table's writer."""
    _get_owner_table(table).create(StructType().add("unused", "integer")).set_property(
        _OWNER_PROPERTY, stream
    )


def clear_owner(table: Table) -> Table:
    """Clear the table's owner before a non-streaming write."""
    _get_owner_table(table).drop()
    return table
