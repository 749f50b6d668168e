"""Helpers for inspecting a job's intermediate query plans, which its final plan does not show."""

import re
from collections.abc import Iterator
from contextlib import contextmanager

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.classic.dataframe import DataFrame

from tests.support.frames import get_physical_plan


def assert_plan_scales(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian product, nested loop join or row-at-a-time Python UDF."""
    assert not re.search("Cartesian|NestedLoop|BatchEvalPython", get_physical_plan(df))


@contextmanager
def every_step_checked() -> Iterator[None]:
    """Apply `assert_plan_scales` to every Parquet write and checkpoint in the block."""
    original_write = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint

    def checked_write(writer, *args, **kwargs):
        assert_plan_scales(writer._df)
        return original_write(writer, *args, **kwargs)

    def checked_checkpoint(df):
        assert_plan_scales(df)
        return original_checkpoint(df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        patch.setattr(DataFrame, "checkpoint", checked_checkpoint)
        yield


@contextmanager
def recorded_steps() -> Iterator[list[str]]:
    """Capture the formatted plan of every Parquet write and checkpoint in the block."""
    original_write = DataFrameWriter.parquet
    original_checkpoint = DataFrame.checkpoint
    plans = []

    def record_plan(df):
        explain = df.sparkSession._jvm.PythonSQLUtils.explainString
        plans.append(explain(df._jdf.queryExecution(), "formatted"))
        return df

    def recorded_write(writer, *args, **kwargs):
        record_plan(writer._df)
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", recorded_write)
        patch.setattr(
            DataFrame, "checkpoint", lambda df: original_checkpoint(record_plan(df))
        )
        yield plans


def get_node_input_columns(node_type: str, plans: list[str]) -> list[set[str]]:
    """Return the input column names of each plan node of the given type, such as `Exchange`."""
    inputs = re.findall(rf"\) {node_type}\nInput \[\d+\]: (.*)", "\n".join(plans))
    return [set(re.findall(r"(\w+)#", columns)) for columns in inputs]
