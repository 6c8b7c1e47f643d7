"""Declared columns of the star tables: types, widths, nullability and keys.

The declaration is stored with each table as column metadata, which Parquet keeps in the file, so
readers see it without this library. A column declared NOT NULL is also checked: a NULL fails the
write.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, DoubleType, IntegerType, LongType, StringType, StructField, StructType

from reviewstar.operators.dimensions import ALL_DIMENSIONS, DATE, PAIR_DIMENSIONS

ID_WIDTH = 50
YEAR_BIN_WIDTH = 20


def _column(name: str, kind: DataType, nullable: bool = False, max_length: int | None = None,
            key_role: str | None = None, refers_to: str | None = None) -> StructField:
    rules = {"nullable": nullable, "max_length": max_length, "key_role": key_role, "refers_to": refers_to}
    return StructField(name, kind, nullable, {k: v for k, v in rules.items() if v is not None})


def _declare() -> dict[str, StructType]:
    tables = {
        spec.table: StructType([
            _column(spec.key, LongType(), key_role="primary"),
            *(_column(a, StringType(), max_length=w, key_role="unique") for a, w in zip(spec.attrs, spec.widths)),
        ])
        for spec in PAIR_DIMENSIONS
    }
    tables[DATE.table] = StructType([
        _column(DATE.key, LongType(), key_role="primary"),
        _column("report_year", IntegerType(), key_role="unique"),
        _column("decade", IntegerType()),
        _column("four_year_bin", StringType(), max_length=YEAR_BIN_WIDTH),
        _column("four_year_bin_start", IntegerType()),
        _column("four_year_bin_end", IntegerType()),
    ])
    tables["fact_imr"] = StructType([
        _column("reference_id", StringType(), max_length=ID_WIDTH, key_role="primary"),
        *(_column(spec.key, LongType(), nullable=True, key_role="foreign", refers_to=spec.table) for spec in ALL_DIMENSIONS),
        _column("findings", StringType(), nullable=True),
        _column("sentiment", DoubleType(), nullable=True),
        _column("summary", StringType(), nullable=True),
    ])
    return tables


STAR_SCHEMAS: Mapping[str, StructType] = _declare()


def declared(df: DataFrame, table: str, *others: str) -> DataFrame:
    """The columns of a star table in declared order and type, with their declaration as metadata.

    Columns named in ``others`` follow as they are.
    """
    columns = []
    for field in STAR_SCHEMAS[table]:
        value = F.col(field.name).cast(field.dataType)
        if not field.nullable:
            value = F.coalesce(value, F.raise_error(F.lit(f"{table}.{field.name} must not be NULL")).cast(field.dataType))
        columns.append(value.alias(field.name, metadata=field.metadata))
    return df.select(*columns, *others)


def data_dictionary(tables: Mapping[str, DataFrame]) -> DataFrame:
    """One row per declared column, read from the declaration that is stored with each table."""
    rows = [
        (name, field.name, position, field.dataType.simpleString(), *(field.metadata.get(k) for k in ("max_length", "nullable", "key_role", "refers_to")))
        for name, df in tables.items()
        for position, field in enumerate((f for f in df.schema if "nullable" in f.metadata), start=1)
    ]
    spark = next(iter(tables.values())).sparkSession
    return spark.createDataFrame(
        rows, "table_name string, column_name string, position int, data_type string, max_length int, nullable boolean, "
        "key_role string, refers_to string")
