"""A gradient-boosted late-shipment model using the same features as the logistic model."""

import math
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_if

from dockledger.ml.scoring import MODEL_INPUTS, require_both_classes

# MLlib caches about 200 bytes per row, and a task scans its partition for each level of each tree.
ROWS_PER_TASK = 250_000


@dataclass(frozen=True)
class BoostedModel:
    stages: PipelineModel

    def with_probability(self, df: DataFrame) -> DataFrame:
        late_probability = vector_to_array(col("probability"))[1]
        return self.stages.transform(df).select(
            *df.columns, late_probability.alias("probability")
        )

    def save(self, path: str) -> None:
        """Save as an MLlib `PipelineModel`, overwriting any existing model at `path`."""
        self.stages.write().overwrite().save(path)


def fit_boosted(train: DataFrame, trees: int = 10, depth: int = 4) -> BoostedModel:
    n_rows, n_positives = train.agg(count("*"), count_if(col("label") == 1)).first()
    require_both_classes(n_rows, n_positives)
    examples = train.select(*MODEL_INPUTS, "label")
    n_partitions = math.ceil(n_rows / ROWS_PER_TASK)
    if n_partitions > examples.rdd.getNumPartitions():
        examples = examples.repartition(n_partitions)
    stages = [
        VectorAssembler(inputCols=list(MODEL_INPUTS), outputCol="features"),
        GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.25, seed=1),
    ]
    return BoostedModel(Pipeline(stages=stages).fit(examples))
