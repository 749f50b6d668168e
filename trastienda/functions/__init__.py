"""Column expressions. All use Spark's built-in functions, so they run entirely in the JVM."""

from pyspark.sql import Column
from pyspark.sql.functions import col

ColumnOrName = Column | str


def as_column(value: ColumnOrName) -> Column:
    return col(value) if isinstance(value, str) else value


def sql_string_literal(text: str) -> str:
    """Escape and quote a string as a Spark SQL literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
