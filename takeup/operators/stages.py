"""Base class for pipeline stages whose fitted state is JSON-serializable."""

from __future__ import annotations

from typing import Any

from pyspark.ml import Model
from pyspark.ml.param import Param, Params
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable


class JsonModel(Model, DefaultParamsReadable, DefaultParamsWritable):
    """A model that stores its state in a ``Param``, so it is saved and loaded with the enclosing ``PipelineModel``."""

    state = Param(Params._dummy(), "state", "what was learned from the training data")

    def __init__(self, **state: Any):
        super().__init__()
        self._set(state=state)

    def learned(self, name: str) -> Any:
        """Return the named entry of the fitted state."""
        return self.getOrDefault(self.state)[name]
