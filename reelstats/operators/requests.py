"""Request log processing: deduplication, classification and parsing of user-entered id lists."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit, posexplode, when

from reelstats.functions.parsing import id_list

# The kinds of request in the browse log.
LOOKUP = "lookup"
PAGE = "page"
DETAIL = "detail"
CHARTS = "charts"
UNROUTED = "unrouted"


def deduplicate_requests(requests: DataFrame) -> DataFrame:
    """Drop duplicate requests. Retries are exact copies, so they are combined before the shuffle."""
    return requests.distinct()


def classify_browse_request() -> Column:
    """Return an expression that classifies each browse log row by request kind."""
    kinds = [when(condition, kind) for kind, condition in _routing_conditions().items()]
    return coalesce(*kinds, lit(UNROUTED))


def filter_by_kind(browse_requests: DataFrame, kind: str) -> DataFrame:
    """Return the deduplicated browse requests of ``kind``, which must have a routing condition."""
    return deduplicate_requests(browse_requests.filter(_routing_conditions()[kind]))


def parse_liked_films(like_requests: DataFrame) -> DataFrame:
    """Explode each distinct request's id list into ``request_id``, ``position`` and ``film_id``."""
    requests = deduplicate_requests(like_requests.select("request_id", "liked"))
    return requests.select(
        "request_id", posexplode(id_list(col("liked"))).alias("position", "film_id")
    )


def _routing_conditions() -> dict[str, Column]:
    tab, film_key = col("tab"), col("film_key")
    return {
        LOOKUP: (tab == "database") & (film_key != ""),
        PAGE: (tab == "database") & (film_key.isNull() | (film_key == "")),
        DETAIL: tab == "cluster",
        CHARTS: tab == "charts",
    }
