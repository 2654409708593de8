"""Schema enforcement and evolution for writes into an existing table.

Checks that depend only on schemas run on the driver before any job starts.
Checks that depend on values (types that must convert, required columns)
are expressions inside the write plan, so a failing value stops the job and
nothing is committed; the matching ``*_report`` functions list the rows at
fault.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T


class SchemaMismatch(ValueError):
    """A write whose columns do not fit the table."""


def _parse(schema: T.StructType | str) -> T.StructType:
    if isinstance(schema, str):
        return T._parse_datatype_string(schema)
    return schema


def refuse(df: DataFrame, bad: Column, message: Column | str) -> DataFrame:
    """Fail when ``bad`` is true for a row, whichever columns are read afterwards.

    The check is a filter, which stays in the plan when columns are pruned.
    """
    message = F.lit(message) if isinstance(message, str) else message
    return df.filter(F.when(bad, F.raise_error(message).cast("boolean")).otherwise(True))


def _refuse_nulls(df: DataFrame, fields: Sequence[T.StructField]) -> DataFrame:
    for f in fields:
        if not f.nullable:
            df = refuse(df, F.col(f"`{f.name}`").isNull(), f"NULL in required column {f.name}")
    return df


def conform_by_position(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Place source columns by position, ignoring names, cast to the table's types.

    Swapped columns land in the wrong place without an error. A NULL landing
    in a NOT NULL column fails the write.
    """
    schema = _parse(schema)
    if len(df.columns) != len(schema.fields):
        raise SchemaMismatch(
            f"insert has {len(df.columns)} columns, table has {len(schema.fields)}")
    cols = [F.col(f"`{src}`").cast(f.dataType).alias(f.name)
            for src, f in zip(df.columns, schema.fields)]
    return _refuse_nulls(df.select(*cols), schema.fields)


def conform_by_name(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Select the table's columns by name in table order, cast to the table's types.

    A table column missing from the source refuses the write; extra source
    columns are ignored.
    """
    schema = _parse(schema)
    have = set(df.columns)
    missing = [f.name for f in schema.fields if f.name not in have]
    if missing:
        raise SchemaMismatch(f"source lacks table columns: {', '.join(missing)}")
    return _refuse_nulls(df.select(*[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                                     for f in schema.fields]), schema.fields)


def type_failures(df: DataFrame, column: str, to_type: str) -> Column:
    """True where a non-NULL value does not convert to ``to_type``."""
    return F.col(column).isNotNull() & F.col(column).try_cast(to_type).isNull()


def enforce_types(df: DataFrame, types: Mapping[str, str]) -> DataFrame:
    """Cast columns to the table's types; any value that does not convert fails the write."""
    cols = []
    for name in df.columns:
        if name in types:
            bad = type_failures(df, name, types[name])
            msg = F.concat(F.lit(f"[CAST_INVALID_INPUT] value does not fit {types[name]} in {name}: "),
                           F.col(name).cast("string"))
            cols.append(F.when(bad, F.raise_error(msg))
                        .otherwise(F.col(name).try_cast(types[name])).alias(name))
        else:
            cols.append(F.col(name))
    return df.select(*cols)


def enforce_types_report(df: DataFrame, column: str, to_type: str,
                         show: Sequence[str]) -> DataFrame:
    """Rows whose ``column`` value does not convert to ``to_type``."""
    return df.filter(type_failures(df, column, to_type)).select(*show)


def enforce_not_null(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Fail the write when a required column holds NULL."""
    req = set(required)
    fields = [T.StructField(f.name, f.dataType, f.name not in req) for f in df.schema.fields]
    return _refuse_nulls(df, fields)


def enforce_not_null_report(df: DataFrame, required: Sequence[str],
                            show: Sequence[str]) -> DataFrame:
    """Rows holding NULL in a required column."""
    cond = F.lit(False)
    for c in required:
        cond = cond | F.col(c).isNull()
    return df.filter(cond).select(*show)


def extra_columns(df: DataFrame, schema: T.StructType | str) -> list[tuple[str, str]]:
    """Source columns absent from the table, with their lower-case type names."""
    names = {f.name for f in _parse(schema).fields}
    return [(f.name, f.dataType.simpleString()) for f in df.schema.fields
            if f.name not in names]


def enforce_columns(df: DataFrame, schema: T.StructType | str, evolve: bool = False) -> None:
    """Refuse a source with columns the table lacks unless evolution is on."""
    extra = extra_columns(df, schema)
    if extra and not evolve:
        raise SchemaMismatch("source has columns the table lacks: "
                             + ", ".join(name for name, _ in extra))


def add_columns(df: DataFrame, fields: Sequence[tuple[str, str]]) -> DataFrame:
    """Add columns at the end; existing rows read NULL in them."""
    return df.select("*", *[F.lit(None).cast(t).alias(n) for n, t in fields])


def position_column(df: DataFrame, name: str, data_type: str, first: bool = False,
                    after: str | None = None) -> DataFrame:
    """Add a NULL column first or right after ``after``, keeping the other columns in order."""
    new = F.lit(None).cast(data_type).alias(name)
    cols: list[Column] = [F.col(f"`{c}`") for c in df.columns]
    if first:
        cols.insert(0, new)
    elif after is not None:
        if after not in df.columns:
            raise SchemaMismatch(f"no column {after}")
        cols.insert(df.columns.index(after) + 1, new)
    else:
        cols.append(new)
    return df.select(*cols)


# Lossless changes a column may take on request.
WIDENINGS = {
    ("tinyint", "smallint"), ("tinyint", "int"), ("tinyint", "bigint"),
    ("smallint", "int"), ("smallint", "bigint"), ("int", "bigint"),
    ("float", "double"),
}


def _check_widening(old: T.DataType, new: T.DataType) -> None:
    a, b = old.simpleString(), new.simpleString()
    if a == b:
        return
    if (a, b) in WIDENINGS:
        return
    if isinstance(old, (T.VarcharType, T.CharType)) and isinstance(new, T.VarcharType):
        if new.length >= old.length:
            return
    if isinstance(old, (T.VarcharType, T.CharType)) and isinstance(new, T.StringType):
        return
    if isinstance(old, T.DecimalType) and isinstance(new, T.DecimalType):
        if new.scale >= old.scale and new.precision - new.scale >= old.precision - old.scale:
            return
    raise SchemaMismatch(f"type change {a} to {b} is not lossless")


def widen_type(df: DataFrame, column: str, to_type: str) -> DataFrame:
    """Widen one column losslessly (INT to BIGINT, FLOAT to DOUBLE, longer text)."""
    new = T._parse_datatype_string(to_type)
    _check_widening(df.schema[column].dataType, new)
    return df.select(*[F.col(c).cast(new).alias(c) if c == column else F.col(c)
                       for c in df.columns])


def add_nested_field(df: DataFrame, struct_col: str, name: str, data_type: str) -> DataFrame:
    """Add a field at the end of a struct; existing structs read NULL, NULL structs stay NULL."""
    s = F.col(struct_col)
    value = F.when(s.isNotNull(), s.withField(name, F.lit(None).cast(data_type)))
    return df.withColumn(struct_col, value)


def widen_nested_field(df: DataFrame, struct_col: str, name: str, to_type: str) -> DataFrame:
    """Widen a struct field losslessly; NULL structs stay NULL."""
    old = df.schema[struct_col].dataType[name].dataType
    new = T._parse_datatype_string(to_type)
    _check_widening(old, new)
    s = F.col(struct_col)
    return df.withColumn(struct_col, F.when(s.isNotNull(),
                                            s.withField(name, s.getField(name).cast(new))))


def append_evolve(target: DataFrame, source: DataFrame) -> DataFrame:
    """Append by name, adding the source's new top-level and nested fields at the end."""
    return target.unionByName(source, allowMissingColumns=True)


def evolve_schema(target: DataFrame, source: DataFrame) -> DataFrame:
    """The target with the source's extra columns appended as NULL columns."""
    return add_columns(target, extra_columns(source, target.schema))
