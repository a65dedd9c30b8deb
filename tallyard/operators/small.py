"""Helpers and size checks for broadcast tables and small job parameter tables."""

from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from tallyard.errors import InputError
from tallyard.functions.columns import quoted

BROADCAST_BYTES = 64 * 2**20
_SLOT_BYTES = 16


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a DataFrame of job parameters whose size is known to the optimizer."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_parameter_rows(df: DataFrame, max_rows: int, description: str) -> list[Row]:
    """Collect a parameter table to the driver, raising ``InputError`` above ``max_rows`` rows."""
    rows = df.take(max_rows + 1)
    if len(rows) > max_rows:
        raise InputError(f"{description} has more than {max_rows} rows")
    return rows


def fits_broadcast(df: DataFrame) -> bool:
    """Check whether the estimated in-memory size is within ``BROADCAST_BYTES``. Scans all rows."""
    row_bytes = sum(
        _estimate_bytes(F.col(quoted(field.name)), field.dataType)
        for field in df.schema
    )
    [(total_bytes,)] = df.agg(F.sum(row_bytes)).collect()
    return (total_bytes or 0) <= BROADCAST_BYTES


def _estimate_bytes(value: Column, kind: DataType) -> Column:
    slot_bytes = F.lit(_SLOT_BYTES).cast("bigint")
    match kind:
        case StringType() | BinaryType():
            return F.coalesce(slot_bytes + F.octet_length(value), slot_bytes)
        case StructType():
            return sum(
                (_estimate_bytes(value[field.name], field.dataType) for field in kind),
                slot_bytes,
            )
        case ArrayType(elementType=element_type):
            array_bytes = F.aggregate(
                value, slot_bytes, lambda acc, x: acc + _estimate_bytes(x, element_type)
            )
            return F.coalesce(array_bytes, slot_bytes)
    return slot_bytes
