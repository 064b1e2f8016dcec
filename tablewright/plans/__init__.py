"""Models and their inputs.

A model is a function that takes ``Inputs`` and returns a DataFrame. Because it looks up tables by
name, the same model can run on full tables, a time window or empty inputs. An intermediate step is
just a function that a model calls: Spark inlines it, and nothing is materialized.
"""

from tablewright.plans.inputs import Inputs
from tablewright.plans.models import Model, preview, sql_model

__all__ = ["Inputs", "Model", "preview", "sql_model"]
