"""Python and SQL models, defined as functions of their inputs."""

from __future__ import annotations

from collections.abc import Callable
from string import Formatter

from pyspark.sql import DataFrame, SparkSession

from tablewright.plans.inputs import Inputs

Model = Callable[[Inputs], DataFrame]


def sql_model(query: str) -> Model:
    """Create a model from SQL with input placeholders like ``{orders}``. Double literal braces."""
    input_names = {name for _, name, _, _ in Formatter().parse(query) if name}

    def build(inputs: Inputs) -> DataFrame:
        return SparkSession.active().sql(
            query, **{name: inputs[name] for name in input_names}
        )

    return build


def preview(model: Model, inputs: Inputs, limit: int = 5) -> DataFrame:
    """Return the first rows without writing them. Ordered models run a top-k, not a full sort."""
    return model(inputs).limit(limit)
