"""Export a trained random forest as a node table for serving without MLlib."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskflow.functions.numbers import coalesce_zero
from riskflow.models.encoder import vector_layout
from riskflow.models.pipeline_model import FraudModel
from riskflow.runtime import materialize, get_shared_dir, create_small_dataframe
from riskflow.schemas import FOREST_NODE_SCHEMA
from riskflow.sources.files import FileSystem

# The subset of MLlib's saved node schema needed to build the node table.
_STORED_NODE_SCHEMA = """treeID int, nodeData struct<
    id: int, impurityStats: array<double>, leftChild: int, rightChild: int,
    split: struct<featureIndex: int, leftCategoriesOrThreshold: array<double>>>"""


def forest_nodes(spark: SparkSession, model: FraudModel) -> DataFrame:
    """Return a random forest's nodes, mapping each split's vector index to its payment column.

    MLlib only exposes node class weights in the saved model, so the forest is saved and read back.
    """
    fs = FileSystem(spark, get_shared_dir(spark))
    temp_dir = fs.new_folder(f"{get_shared_dir(spark)}/forest")
    try:
        model.pipeline.stages[-1].save(f"{temp_dir}/saved")
        saved_df = spark.read.schema(_STORED_NODE_SCHEMA).parquet(
            f"{temp_dir}/saved/data"
        )
        nodes_df = materialize(saved_df.select("treeID", "nodeData.*"))
    finally:
        fs.discard(temp_dir)
    layout_df = create_small_dataframe(
        spark,
        [
            (index, *feature_info)
            for index, feature_info in enumerate(vector_layout(model.pipeline))
        ],
        {"position": "int", "column": "string", "indicated": "string"},
    )

    legit_weight = F.col("impurityStats")[0]
    fraud_weight = F.col("impurityStats")[1]
    left_split_value = F.get("split.leftCategoriesOrThreshold", 0)
    # MLlib can route a one-hot value of 1 to either child; the node table always routes a match right.
    should_swap_children = F.isnotnull("indicated") & (left_split_value == 1)

    def resolve_child(side: str, other_side: str) -> Column:
        return F.when(should_swap_children, F.col(other_side)).otherwise(F.col(side))

    columns = {
        "model_version": F.lit(model.version),
        "tree_no": F.col("treeID"),
        "node_no": F.col("id"),
        "feature": F.coalesce("column", F.lit("")),
        "threshold": coalesce_zero(F.when(F.isnull("indicated"), left_split_value)),
        "match_value": F.coalesce("indicated", F.lit("")),
        "left_child": resolve_child("leftChild", "rightChild"),
        "right_child": resolve_child("rightChild", "leftChild"),
        "legit_weight": legit_weight,
        "fraud_weight": fraud_weight,
    }
    return (
        # An empty bootstrap sample produces a tree with one zero-weight leaf, which must not affect the score.
        nodes_df.filter(legit_weight + fraud_weight > 0)
        .join(layout_df, F.col("split.featureIndex") == F.col("position"), "left")
        .select(
            *(
                columns[name].cast(data_type).alias(name)
                for name, data_type in FOREST_NODE_SCHEMA.items()
            )
        )
    )
