"""JSON pretty-printing for readable, diffable output: one value per line, with two-space indentation."""

import json

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_join,
    concat,
    concat_ws,
    lit,
    regexp_extract,
    size,
    to_json,
    transform,
    when,
)
from pyspark.sql.types import ArrayType, DataType, StructType


def indented(value: Column, data_type: DataType, indent: str = "\n") -> Column:
    """Pretty-print nested structs, arrays and scalars as JSON. Spark's built-in pretty printer doesn't indent arrays."""
    child_indent = f"{indent}  "
    if isinstance(data_type, StructType):
        members = (
            concat(
                lit(f"{json.dumps(field.name)}: "),
                indented(value[field.name], field.dataType, child_indent),
            )
            for field in data_type
        )
        return concat(
            lit("{" + child_indent),
            concat_ws(f",{child_indent}", *members),
            lit(indent + "}"),
        )
    if isinstance(data_type, ArrayType):
        elements = transform(
            value,
            lambda element: indented(element, data_type.elementType, child_indent),
        )
        lines = concat(
            lit(f"[{child_indent}"),
            array_join(elements, f",{child_indent}"),
            lit(f"{indent}]"),
        )
        return when(size(value) > 0, lines).otherwise("[]")
    return regexp_extract(to_json(array(value)), r"(?s)\[(.*)\]", 1)
