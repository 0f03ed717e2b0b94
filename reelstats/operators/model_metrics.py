"""Metric cells recorded by training runs, and the reports built from them."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, max_by, struct, when


class ModelCard(NamedTuple):
    """A model's metrics table key, display name and model-specific cells, primary metric first."""

    model_id: str
    name: str
    own_cells: tuple[str, ...]


# The four production models.
RECOMMENDER_CARD = ModelCard(
    "model_a", "ALS 协同过滤推荐", ("rmse", "rank", "regParam")
)
REVENUE_FOREST_CARD = ModelCard(
    "model_b", "随机森林票房预测", ("r2", "rmse", "trees", "depth")
)
PROFIT_FOREST_CARD = ModelCard(
    "model_c", "随机森林成败分类", ("accuracy", "f1", "trees", "depth")
)
SEGMENTATION_CARD = ModelCard("model_d", "K-Means 电影聚类", ("silhouette", "k"))
MODEL_CARDS = (
    RECOMMENDER_CARD,
    REVENUE_FOREST_CARD,
    PROFIT_FOREST_CARD,
    SEGMENTATION_CARD,
)

# Maps each model-specific cell to its report column.
REPORT_COLUMNS = {
    "rmse": "rmse",
    "r2": "r2",
    "accuracy": "accuracy",
    "f1": "f1",
    "silhouette": "silhouette",
    "rank": "factor_rank",
    "regParam": "reg_param",
    "trees": "trees",
    "depth": "depth",
    "k": "k",
}


def filter_non_null_cells(cells: DataFrame) -> DataFrame:
    """Return the writes with a non-null value. A null write neither sets nor deletes a cell."""
    return cells.filter(col("cell_value").isNotNull())


def metrics_report(cells: DataFrame) -> DataFrame:
    """Return one row per production model with its latest values as strings.

    ``cells`` is the metrics table or a raw write log. A model-specific cell that was never written
    is an empty string; columns that apply only to other models are null.
    """

    def get_latest_value(cell: str, default: str) -> Column:
        write_order = when(col("cell") == cell, struct("written_at", "write_id"))
        return coalesce(max_by("cell_value", write_order), lit(default))

    def get_model_specific_value(cell: str) -> Column:
        model_ids = [card.model_id for card in MODEL_CARDS if cell in card.own_cells]
        return when(col("model_id").isin(model_ids), get_latest_value(cell, ""))

    return (
        filter_non_null_cells(cells)
        .filter(col("model_id").isin([card.model_id for card in MODEL_CARDS]))
        .groupBy("model_id")
        .agg(
            get_latest_value("name", "").alias("model_name"),
            get_latest_value("train_samples", "0").alias("train_samples"),
            get_latest_value("training_time", "0").alias("training_time"),
            *[
                get_model_specific_value(cell).alias(column)
                for cell, column in REPORT_COLUMNS.items()
            ],
        )
    )


def get_primary_metrics(cells: DataFrame) -> DataFrame:
    """Return ``train_samples``, the primary ``metric`` and its ``score`` for each production model."""
    primary_metrics = [
        (col("model_id") == card.model_id, card.own_cells[0]) for card in MODEL_CARDS
    ]
    score = coalesce(*[when(is_model, col(cell)) for is_model, cell in primary_metrics])
    return metrics_report(cells).select(
        "model_id",
        col("train_samples").try_cast("bigint").alias("train_samples"),
        coalesce(*[when(is_model, cell) for is_model, cell in primary_metrics]).alias(
            "metric"
        ),
        score.try_cast("double").alias("score"),
    )
