"""Table schema definitions: column types, CSV header names, size limits and primary keys."""

from __future__ import annotations

from dataclasses import dataclass, replace

# Unique integer column that records the source order of rows.
ROW_ID = "row_id"


@dataclass(frozen=True)
class Field:
    """A column definition.

    ``size`` is the maximum number of characters (string) or digits (bigint) that the target table accepts.
    A source may omit a column that is not ``required``.
    """

    name: str
    type: str = "string"
    header: str | None = None
    size: int | None = None
    required: bool = True

    @property
    def title(self) -> str:
        """The column's name in a CSV header."""
        return self.header or self.name

    def answers_to(self, header_name: str) -> bool:
        """Return whether ``header_name`` matches this field's name or title, ignoring case and surrounding whitespace."""
        return header_name.strip().lower() in (self.name.lower(), self.title.lower())


@dataclass(frozen=True)
class TableSchema:
    """A table's name, ordered columns and optional primary key."""

    name: str
    fields: tuple[Field, ...]
    primary_key: str | None = None

    @property
    def names(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def titles(self) -> list[str]:
        return [field.title for field in self.fields]

    def select(self, *names: str) -> TableSchema:
        """Return a schema containing only the named columns."""
        selected_fields = tuple(field for field in self.fields if field.name in names)
        return replace(
            self,
            fields=selected_fields,
            primary_key=self.primary_key if self.primary_key in names else None,
        )
