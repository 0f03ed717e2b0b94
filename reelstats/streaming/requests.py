"""Streaming jobs that respond to each request exactly once, including late and retried requests.

Each job takes a streaming DataFrame and returns the started query; see ``runtime.start`` for
``interval``.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from reelstats.operators import forecasts, recommend
from reelstats.operators.features import build_scoring_features
from reelstats.operators.requests import parse_liked_films
from reelstats.plans.box_office import PROFIT, REVENUE, load_forests
from reelstats.sources.versions import BatchLog
from reelstats.sources.workspace import Workspace
from reelstats.streaming import runtime

_LIKE_RESPONSES_TABLE = "like_answers"
_SCORE_RESPONSES_TABLE = "score_answers"
_SCORE_SCHEMA = (
    "request_id bigint, valid boolean, raw_revenue double, revenue double, forced_loss boolean, "
    "prediction int, verdict string"
)


def answer_likes(
    workspace: Workspace,
    like_requests: DataFrame,
    film_vectors: DataFrame,
    catalog: DataFrame,
    interval: str | None = None,
) -> StreamingQuery:
    """Append recommendations, with film titles, for each new request to :func:`like_answers`.

    The recommender is built from the film vectors once, at startup.
    """
    recommender = recommend.build_like_recommender(film_vectors)

    def build_responses(requests_df: DataFrame) -> DataFrame:
        return recommend.with_titles(
            recommender(parse_liked_films(requests_df)), catalog
        )

    deduplicated_df = like_requests.dropDuplicates(["request_id"])
    writer = runtime.build_response_sink(
        deduplicated_df, like_answers(workspace), build_responses
    )
    return runtime.start(writer, workspace, _LIKE_RESPONSES_TABLE, interval)


def like_answers(workspace: Workspace) -> BatchLog:
    """Return the batch log of recommendations for all processed like requests."""
    return BatchLog(workspace.spark, workspace.table_path(_LIKE_RESPONSES_TABLE))


def answer_scores(
    workspace: Workspace, score_requests: DataFrame, interval: str | None = None
) -> StreamingQuery:
    """Append each new request's revenue forecast and profit verdict to :func:`score_answers`.

    Both saved forest models are loaded at startup. Raises ``FileNotFoundError`` if either is
    missing.
    """
    revenue_forest, profit_forest = load_forests(workspace, REVENUE, PROFIT)
    responses_df = (
        build_scoring_features(score_requests.dropDuplicates(["request_id"]))
        .transform(forecasts.with_revenue_forecast, revenue_forest)
        .transform(forecasts.with_profit_verdict, profit_forest)
        .select(StructType.fromDDL(_SCORE_SCHEMA).names)
    )
    writer = runtime.build_append_sink(
        responses_df, workspace.table_path(_SCORE_RESPONSES_TABLE)
    )
    return runtime.start(writer, workspace, _SCORE_RESPONSES_TABLE, interval)


def score_answers(workspace: Workspace) -> DataFrame:
    """Read the responses to all processed forecast requests."""
    return workspace.spark.read.schema(_SCORE_SCHEMA).parquet(
        workspace.table_path(_SCORE_RESPONSES_TABLE)
    )
