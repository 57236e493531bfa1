"""Train a random forest with Spark ML and compile it into a plain SQL expression."""

from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, Row, SparkSession

from strandline.plans.workspace import materialize_table, new_temp_path


def train_random_forest(
    training_data: DataFrame, label_col: str, n_trees: int = 25, depth: int = 11
) -> PipelineModel:
    """Train a binary classifier for the 0/1 `label_col`. All other columns are features and must be numeric.

    Each split considers most features, because a single feature often separates two kinds of examples.
    """
    assembler = VectorAssembler(
        inputCols=[name for name in training_data.columns if name != label_col],
        outputCol="features",
    )
    params = {"numTrees": n_trees, "maxDepth": depth, "featureSubsetStrategy": "0.6"}
    classifier = RandomForestClassifier(labelCol=label_col, seed=0, **params)
    return Pipeline(stages=[assembler, classifier]).fit(
        materialize_table(training_data, "examples")
    )


@dataclass(frozen=True)
class Forest:
    """A trained random forest. Each entry in `trees` maps node IDs to nodes in Spark ML's persistence format."""

    features: list[str]
    trees: list[dict[int, Row]]

    @classmethod
    def of(cls, spark: SparkSession, pipeline_model: PipelineModel) -> "Forest":
        (assembler, model), model_path = pipeline_model.stages, new_temp_path(
            spark, "forest"
        )
        model.save(model_path)
        trees = [{} for _ in range(model.getNumTrees)]
        for row in spark.read.parquet(f"{model_path}/data").collect():
            trees[row.treeID][row.nodeData.id] = row.nodeData
        return cls(assembler.getInputCols(), trees)

    def probability_sql(self, features_col: str) -> str:
        """Return SQL for the positive-class probability of a feature struct, averaged over all trees."""

        def compile_node(tree: dict[int, Row], node_id: int) -> str:
            node = tree[node_id]
            if node.leftChild < 0:
                return (
                    f"{sum(node.impurityStats[1:]) / (sum(node.impurityStats) or 1)}D"
                )
            feature = self.features[node.split.featureIndex]
            threshold = node.split.leftCategoriesOrThreshold[0]
            left = compile_node(tree, node.leftChild)
            right = compile_node(tree, node.rightChild)
            return f"IF({features_col}.{feature} <= {threshold}D, {left}, {right})"

        return f"({' + '.join(compile_node(tree, 0) for tree in self.trees)}) / {len(self.trees)}"
