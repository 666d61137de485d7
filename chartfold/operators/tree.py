"""Document schema definitions that map source tables to nested arrays and fields."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, struct
from pyspark.sql.types import DataType, DateType, NumericType

from chartfold.functions.times import iso_date


class SchemaError(ValueError):
    """Raised when the source tables do not match the document schema."""


@dataclass(frozen=True)
class Field:
    """A document field mapped from the source ``column``.

    A field with an ``absent_as`` type is optional: if the column is missing, the field is a null
    of that type. With ``date_as_text``, the column must be a date and is stored as an ISO string.
    """

    name: str
    column: str
    absent_as: str | None = None
    date_as_text: bool = False

    def value(self) -> Column:
        column = col(self.column)
        return (iso_date(column) if self.date_as_text else column).alias(self.name)


@dataclass(frozen=True)
class Node:
    """One level of a document, populated from the rows of ``table``.

    ``name`` is the collection name at the root and the array field name at nested levels. A row is
    nested under every parent row whose ``key`` column equals its ``link`` (foreign key) column.
    """

    name: str
    table: str
    fields: tuple[Field, ...]
    link: str | None = None
    key: str | None = None
    children: tuple[Node, ...] = ()

    def __post_init__(self):
        if self.children and not (
            self.key and all(child.link for child in self.children)
        ):
            raise ValueError(
                f"{self.name} needs a key, and each of its children a link"
            )
        level_names = [node.name for node in self.walk()]
        field_names = [entry.name for entry in self.fields + self.children]
        for names in (level_names, field_names):
            if len(set(names)) < len(names):
                raise ValueError(f"a name is used twice among {', '.join(names)}")

    def walk(self) -> Iterator[Node]:
        """Yield this node and its descendants in pre-order."""
        yield self
        for child in self.children:
            yield from child.walk()

    @property
    def tables(self) -> list[str]:
        return [node.table for node in self.walk()]

    @property
    def id_column(self) -> str:
        """The first field's source column, which identifies rows in reports. Need not be unique."""
        return self.fields[0].column

    def lineage(self, name: str) -> list[Node]:
        """Return the nodes from this one down to the named level, inclusive."""
        if name == self.name:
            return [self]
        for child in self.children:
            if any(node.name == name for node in child.walk()):
                return [self, *child.lineage(name)]
        raise KeyError(f"{self.name} has no level {name}")

    def path(self, name: str, *fields: str) -> str:
        """Return the dotted path to a level's array, or to a field of its elements."""
        return ".".join([*(node.name for node in self.lineage(name)[1:]), *fields])

    def key_field(self) -> str:
        """Return the name of the document field that stores this level's key."""
        for field in self.fields:
            if field.column == self.key:
                return field.name
        raise KeyError(f"{self.name} does not store its key {self.key}")

    def without(self, *names: str) -> Node:
        """Return a copy of the tree without the named levels and their descendants."""
        remaining_children = tuple(
            child.without(*names) for child in self.children if child.name not in names
        )
        return replace(self, children=remaining_children)

    def with_field(self, name: str, field: Field) -> Node:
        """Return a copy of the tree with ``field`` appended to the named level."""
        if name == self.name:
            return replace(self, fields=(*self.fields, field))
        return replace(
            self, children=tuple(c.with_field(name, field) for c in self.children)
        )

    def linked_by(self, name: str, column: str) -> Node:
        """Return a copy of the tree that joins the named level to its children on ``column``."""
        if name == self.name:
            children = tuple(replace(child, link=column) for child in self.children)
            return replace(self, key=column, children=children)
        return replace(
            self, children=tuple(c.linked_by(name, column) for c in self.children)
        )

    def element(self) -> Column:
        """Return a struct of this level's fields, excluding child arrays."""
        return struct(*(field.value() for field in self.fields))


def conform_tables(tree: Node, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Validate the tables against the tree and add missing optional columns as nulls.

    Only schemas are read, so an invalid source fails before any processing, even if it is empty.
    """
    conformed, missing_required = dict(tables), []
    for node in tree.walk():
        df = conformed[node.table]
        expected_cols = {field.column: field.absent_as for field in node.fields}
        if node is not tree:
            expected_cols[node.link] = None
        if node.children:
            expected_cols[node.key] = None
        missing_cols = {
            name: dtype
            for name, dtype in expected_cols.items()
            if name not in df.columns
        }
        missing_required += [
            f"{node.table}.{name}"
            for name, dtype in missing_cols.items()
            if dtype is None
        ]
        null_cols = {
            name: lit(None).cast(dtype) for name, dtype in missing_cols.items() if dtype
        }
        conformed[node.table] = df.withColumns(null_cols) if null_cols else df
    if missing_required:
        raise SchemaError(f"required columns are absent: {', '.join(missing_required)}")
    for node in tree.walk():
        _validate_key_types(node, conformed)
    return conformed


def _validate_key_types(node: Node, tables: Mapping[str, DataFrame]) -> None:
    schema = tables[node.table].schema
    for field in node.fields:
        actual_type = schema[field.column].dataType
        if field.date_as_text and actual_type != DateType():
            raise SchemaError(
                f"{node.table}.{field.column} is {actual_type.simpleString()}, not date"
            )
    for child in node.children:
        key_type = schema[node.key].dataType
        foreign_key_type = tables[child.table].schema[child.link].dataType
        if not _are_join_compatible(key_type, foreign_key_type):
            raise SchemaError(
                f"cannot link {child.table}.{child.link} ({foreign_key_type.simpleString()}) "
                f"to {node.table}.{node.key} ({key_type.simpleString()})"
            )


def _are_join_compatible(key_type: DataType, foreign_key_type: DataType) -> bool:
    """Check that the types match or are both numeric, as implicit casts would join '01' to 1."""
    both_numeric = isinstance(key_type, NumericType) and isinstance(
        foreign_key_type, NumericType
    )
    return both_numeric or key_type.simpleString() == foreign_key_type.simpleString()
