"""Declarative table definitions that drive reads, writes, defaults, validation and DDL."""

from dataclasses import dataclass
from enum import Enum

MONEY = "decimal(10,2)"
MONEY_TOTAL = "decimal(20,2)"
TIME = "timestamp_ntz"


class GeneratedDefault(Enum):
    """Default values generated at write time."""

    LOAD_TIME = "the time of the write"
    SERIAL = "the next id above the stored maximum"


@dataclass(frozen=True)
class Field:
    """A column and its constraints. Null satisfies every constraint except `required`."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    minimum: int | None = None
    maximum: int | None = None
    allowed: tuple[str, ...] = ()
    default: GeneratedDefault | bool | int | None = None
    comment: str = ""


@dataclass(frozen=True)
class ForeignKey:
    """A column whose non-null values must be primary keys of `parent`."""

    name: str
    column: str
    parent: "Table"


@dataclass(frozen=True)
class PeriodPartitioning:
    """One partition per month or day of a date or timestamp column."""

    column: str


@dataclass(frozen=True)
class HashPartitioning:
    """Hash partitioning for tables without a suitable date column.

    The bucket count is a warehouse setting. Each range of `run` consecutive values shares a
    bucket, so new sequential ids touch only a few partitions.
    """

    column: str
    run: int = 1


@dataclass(frozen=True)
class SinglePartitioning:
    """A single partition, for tables small enough to rewrite in full on update."""


@dataclass(frozen=True)
class ValuePartitioning:
    """One partition per value of a low-cardinality column."""

    column: str


@dataclass(frozen=True)
class Table:
    """The definition of a feed or a warehouse table.

    `key` is the primary key, and `natural_key` identifies a row when the primary key is a
    surrogate id. Files are sorted by `sort_by` and, once rewritten, have Bloom filters on the
    `bloom_filters` columns. Together these provide data skipping in place of indexes.
    Append-only, date-partitioned logs can be partitioned further with `subpartitioning`.
    """

    name: str
    comment: str
    fields: tuple[Field, ...]
    key: tuple[str, ...] = ()
    natural_key: tuple[str, ...] = ()
    foreign_keys: tuple[ForeignKey, ...] = ()
    partitioning: (
        PeriodPartitioning
        | HashPartitioning
        | ValuePartitioning
        | SinglePartitioning
        | None
    ) = None
    subpartitioning: HashPartitioning | None = None
    sort_by: tuple[str, ...] = ()
    bloom_filters: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    @property
    def schema(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)

    @property
    def match_key(self) -> list[str]:
        """The merge key used to match incoming rows to stored rows."""
        return list(self.natural_key or self.key)

    @property
    def serial(self) -> str | None:
        """The name of the auto-increment column, if any."""
        return next(
            (f.name for f in self.fields if f.default is GeneratedDefault.SERIAL), None
        )

    def field(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]
