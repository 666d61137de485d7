"""Helpers for dotted paths into arrays of structs, such as ``admissions.diagnoses.icdCode``."""

from collections import defaultdict
from collections.abc import Callable, Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, flatten, struct, transform, when
from pyspark.sql.types import ArrayType, DataType, StructField, StructType


def coalesce_to_empty_array(array: Column) -> Column:
    """Replace a null array with an empty array."""
    return coalesce(array, F.array())


def elements_at(path: str) -> Column:
    """Flatten the nested arrays along ``path`` into a single array of elements."""
    root_name, *nested_names = path.split(".")
    elements = col(root_name)
    for name in nested_names:
        elements = flatten(elements[name])
    return elements


def values_at(path: str) -> Column:
    """Return the values at ``path`` as a flat array, with one element for a top-level field."""
    array_path, _, field = path.rpartition(".")
    return elements_at(array_path)[field] if array_path else F.array(field)


def prune_schema(schema: StructType, paths: Iterable[str]) -> StructType:
    """Prune ``schema`` to the fields needed to read ``paths``.

    Spark does not automatically prune fields nested below two levels of arrays. Reading Parquet
    with the pruned schema skips them, so a scan of note timestamps never reads the note text.
    """
    subpaths_by_field = defaultdict(list)
    for path in paths:
        name, _, subpath = path.partition(".")
        if name not in schema.names:
            raise ValueError(f"no field {name} among {', '.join(schema.names)}")
        subpaths_by_field[name].append(subpath)
    return StructType(
        [
            StructField(
                field.name, _prune_type(field.dataType, subpaths_by_field[field.name])
            )
            for field in schema
            if field.name in subpaths_by_field
        ]
    )


def _prune_type(data_type: DataType, paths: list[str]) -> DataType:
    if "" in paths:
        return data_type
    if isinstance(data_type, ArrayType):
        return ArrayType(_prune_type(data_type.elementType, paths))
    if isinstance(data_type, StructType):
        return prune_schema(data_type, paths)
    raise ValueError(f"a {data_type.simpleString()} has no field {paths[0]}")


def map_leaves(
    value: Column, data_type: DataType, convert: Callable[[Column, DataType], Column]
) -> Column:
    """Apply ``convert`` to each leaf of a nested value, preserving its structure."""
    if isinstance(data_type, ArrayType):
        return transform(
            value, lambda item: map_leaves(item, data_type.elementType, convert)
        )
    if isinstance(data_type, StructType):
        fields = [
            map_leaves(value[f.name], f.dataType, convert).alias(f.name)
            for f in data_type
        ]
        return when(value.isNotNull(), struct(*fields))
    return convert(value, data_type)
