"""Use additional numeric sales columns, such as a price or a promotion flag, as model inputs.

The columns get numbered aliases internally, so their original names cannot collide with features.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, NumericType

from kilocast.schema import SalesDataError


def input_columns(names: Sequence[str]) -> list[str]:
    """Return the aliases used for the extra inputs in cleaned data."""
    return [f"extra_input_{i}" for i, _ in enumerate(names, 1)]


def cast_extra_inputs(sales: DataFrame, names: Sequence[str]) -> list[Column]:
    """Cast the named columns to doubles aliased as ``input_columns``. Null and NaN become 0."""
    types = {field.name: field.dataType for field in sales.schema}
    for name in names:
        if not isinstance(types.get(name), NumericType | BooleanType):
            actual_type = types[name].simpleString() if name in types else "missing"
            raise SalesDataError(
                f"The input {name} must be numeric or boolean, but is {actual_type}"
            )
    quoted_cols = (F.col("`" + name.replace("`", "``") + "`") for name in names)
    values = (
        F.zeroifnull(F.nanvl(column.cast("double"), F.lit(0.0)))
        for column in quoted_cols
    )
    return [value.alias(name) for value, name in zip(values, input_columns(names))]


def restore_input_names(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Restore the original names of the ``input_columns``, skipping names already in use."""
    existing_names = {column.lower() for column in df.columns}
    renames = zip(input_columns(names), names)
    return df.withColumnsRenamed(
        {alias: name for alias, name in renames if name.lower() not in existing_names}
    )
