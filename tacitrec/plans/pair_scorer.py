"""A Spark ML pipeline stage that scores user-item pairs."""

from __future__ import annotations

from pyspark.ml import Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tacitrec.operators.scoring import score
from tacitrec.sources.model_store import ModelStore


class PairScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``logit``, ``score`` and ``class_id`` to rows with a ``user_id`` and an ``item_id``.

    Each transform loads the latest completed model from the model store, so a saved pipeline picks up
    newly published models.
    """

    store_folder = Param(
        Params._dummy(),
        "store_folder",
        "the folder of the model store",
        TypeConverters.toString,
    )

    def __init__(self, store_folder: str | None = None):
        super().__init__()
        if store_folder is not None:
            self.set(self.store_folder, store_folder)

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return score(
            dataset,
            ModelStore(
                dataset.sparkSession, self.getOrDefault(self.store_folder)
            ).load(),
        )
