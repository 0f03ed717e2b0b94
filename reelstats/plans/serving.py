"""Batch serving of request logs from the stored models and tables."""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, count_distinct, lit

from reelstats.operators import catalog, forecasts, paging, requests
from reelstats.operators.features import build_scoring_features
from reelstats.operators.forests import Forest
from reelstats.operators.model_metrics import metrics_report
from reelstats.operators.recommend import serve_like_requests
from reelstats.plans.box_office import PROFIT, REVENUE, load_forests
from reelstats.plans.catalog import CHARTS_TABLE, POINTS_TABLE, publish_dashboard
from reelstats.plans.recommender import load_recommender
from reelstats.scratch import scratch_table
from reelstats.session import map_concurrently
from reelstats.sources.workspace import Workspace

REPORT_TABLE = "metrics_report"


class ServingData(NamedTuple):
    """A snapshot of the serving tables and models, loaded once so all responses are consistent."""

    catalog: DataFrame
    genre_names: DataFrame
    metric_cells: DataFrame
    film_vectors: DataFrame
    revenue_forest: Forest
    profit_forest: Forest

    @classmethod
    def load(cls, workspace: Workspace, genre_names: DataFrame) -> "ServingData":
        """Load from a workspace. Raises ``FileNotFoundError`` if a table or model is missing."""
        return cls(
            workspace.catalog.read(),
            genre_names,
            workspace.model_metrics.read(),
            load_recommender(workspace).films,
            *load_forests(workspace, REVENUE, PROFIT),
        )


def serve_all_requests(
    workspace: Workspace,
    data: ServingData,
    like_requests: DataFrame,
    score_requests: DataFrame,
    browse_requests: DataFrame,
) -> DataFrame:
    """Route the logged requests by kind and overwrite each kind's ``answers_<kind>`` table.

    Forecast requests are served under both ``revenue`` and ``profit``. Returns, per ``kind``, the
    number of distinct ``requests``, how many were ``answered`` with at least one row, and the total
    ``answer_rows``. Browse requests of an unknown kind are counted as ``unrouted``.
    """
    spark = workspace.spark
    request_logs = [
        requests.deduplicate_requests(like_requests),
        build_scoring_features(requests.deduplicate_requests(score_requests)),
        requests.deduplicate_requests(browse_requests).withColumn(
            "kind", requests.classify_browse_request()
        ),
    ]
    like_df, score_df, browse_df = map_concurrently(spark, scratch_table, request_logs)

    def filter_by_kind(kind: str) -> DataFrame:
        return browse_df.filter(col("kind") == kind)

    catalog_tables = data.catalog, data.genre_names
    routes = {
        "recommendation": (
            like_df,
            lambda df: serve_like_requests(df, data.film_vectors, *catalog_tables),
        ),
        "revenue": (
            score_df,
            lambda df: forecasts.score_revenue_requests(df, data.revenue_forest),
        ),
        "profit": (
            score_df,
            lambda df: forecasts.score_profit_requests(df, data.profit_forest),
        ),
        requests.LOOKUP: (
            filter_by_kind(requests.LOOKUP),
            lambda df: catalog.lookup_films(df, *catalog_tables),
        ),
        requests.DETAIL: (
            filter_by_kind(requests.DETAIL),
            lambda df: catalog.film_details(df, *catalog_tables),
        ),
        requests.PAGE: (
            filter_by_kind(requests.PAGE),
            lambda df: paging.get_requested_pages(df, *catalog_tables),
        ),
        requests.CHARTS: (
            filter_by_kind(requests.CHARTS),
            lambda df: _build_chart_responses(df, workspace, data),
        ),
    }

    def serve(kind: str) -> DataFrame:
        requests_df, handler = routes[kind]
        responses_df = workspace.snapshot_table(f"answers_{kind}").replace(
            handler(requests_df)
        )
        return _count_requests_and_responses(kind, requests_df, responses_df)

    unrouted = filter_by_kind(requests.UNROUTED)
    counts = map_concurrently(spark, serve, routes)
    return reduce(
        DataFrame.union,
        counts,
        _count_requests_and_responses(requests.UNROUTED, unrouted, unrouted.limit(0)),
    )


def _build_chart_responses(
    chart_requests: DataFrame, workspace: Workspace, data: ServingData
) -> DataFrame:
    """Publish the tables shared by all chart requests once and return their paths per request."""
    publish_dashboard(workspace, data.catalog, data.genre_names)
    workspace.snapshot_table(REPORT_TABLE).replace(metrics_report(data.metric_cells))
    path_columns = [
        lit(workspace.snapshot_table(name).latest()).alias(name)
        for name in (CHARTS_TABLE, POINTS_TABLE, REPORT_TABLE)
    ]
    return chart_requests.select("request_id", *path_columns)


def _count_requests_and_responses(
    kind: str, requests_df: DataFrame, responses_df: DataFrame
) -> DataFrame:
    counts = responses_df.agg(
        count_distinct("request_id").alias("answered"), count("*").alias("answer_rows")
    )
    request_count = requests_df.agg(count("*")).scalar()
    return counts.select(lit(kind).alias("kind"), request_count.alias("requests"), "*")
