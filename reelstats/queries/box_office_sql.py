"""DuckDB reference SQL for the box-office queries that do not require a random forest model."""

from reelstats.queries.curation_sql import FIRST_DIRECTOR
from reelstats.queries.inputs_sql import (
    CLEAN_FILMS,
    IS_PROFIT_EXAMPLE,
    IS_REVENUE_EXAMPLE,
    MAPPED_RATINGS,
    NORMALIZED_FILMS,
    clean_text,
    main_genres,
)


def _parse_number(column: str) -> str:
    return rf"""CASE WHEN regexp_full_match({column}, ' *[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)? *')
        AND isfinite(try_cast({column} AS DOUBLE)) THEN try_cast({column} AS DOUBLE) END"""


REVENUE_TRAINING_SET = f"""
    SELECT film_id, ln(budget) AS log_budget, ln(popularity) AS log_popularity, runtime,
        ln(revenue) AS log_revenue
    FROM {CLEAN_FILMS} WHERE {IS_REVENUE_EXAMPLE}"""

PROFIT_TRAINING_SET = f"""
    SELECT film_id, ln(budget) AS log_budget, ln(popularity) AS log_popularity, runtime,
        (revenue > budget)::INT AS profitable
    FROM {CLEAN_FILMS} WHERE {IS_PROFIT_EXAMPLE}"""

SCORING_FEATURES = f"""
    WITH parsed AS (
        SELECT DISTINCT request_id, {_parse_number("budget")} AS b, {_parse_number("popularity")} AS p,
            {_parse_number("runtime")} AS r
        FROM score_requests)
    SELECT request_id, b IS NOT NULL AND p IS NOT NULL AND r IS NOT NULL AS valid,
        if(valid, b, NULL) AS budget, if(valid, p, NULL) AS popularity,
        if(valid, r, NULL) AS runtime, if(valid, ln(greatest(b, 1000)), NULL) AS log_budget,
        if(valid, ln(greatest(p, 0.1)), NULL) AS log_popularity
    FROM parsed"""

CALIBRATE_REVENUE = """
    WITH steps AS (
        SELECT film_id, revenue AS raw_revenue,
            revenue * CASE WHEN popularity < 5 THEN 0.3 WHEN popularity < 15 THEN 0.6 ELSE 1 END
                AS discounted,
            if(budget < 5000000 AND popularity < 10, least(discounted, 5 * budget), discounted)
                AS capped_once,
            if(popularity < 100, least(capped_once, 20 * budget), capped_once) AS capped_twice,
            greatest(capped_twice, 0.5 * budget) AS floored
        FROM raw_movies WHERE revenue > 0 AND budget IS NOT NULL AND popularity IS NOT NULL)
    SELECT film_id, raw_revenue, floored AS revenue, format('{:,.2f}', floored) AS revenue_text
    FROM steps"""

REVENUE_BASELINE_SCORES = f"""
    SELECT count(*) AS films, sqrt(avg((log_revenue - log_budget) ^ 2)) AS rmse,
        if(count(DISTINCT log_revenue) > 1,
            1 - sum((log_revenue - log_budget) ^ 2) / sum((log_revenue - mean) ^ 2), NULL) AS r2
    FROM (SELECT *, avg(log_revenue) OVER () AS mean FROM ({REVENUE_TRAINING_SET}))"""

PROFIT_RULE_SCORES = f"""
    WITH judged AS (
        SELECT revenue > budget AS truth,
            NOT (budget < 1000000 AND popularity < 5 OR budget > 100000000 AND popularity < 30)
                AS predicted
        FROM {CLEAN_FILMS} WHERE {IS_PROFIT_EXAMPLE}),
    classes AS (
        SELECT count(*) AS size, count(*) FILTER (predicted = truth) AS hits,
            (SELECT count(*) FROM judged AS other WHERE other.predicted = judged.truth) AS claims
        FROM judged GROUP BY truth)
    SELECT count(*) AS films, count(*) FILTER (NOT predicted) AS forced_losses,
        avg((truth = predicted)::INT) AS accuracy,
        (SELECT sum(size * 2 * hits / (size + claims)) / sum(size) FROM classes) AS f1
    FROM judged"""

_REPORTED_FILTER = "FILTER (budget > 0 AND revenue > 0)"

_BOX_OFFICE_AGGREGATES = f"""
    count(*) AS films, count(*) {_REPORTED_FILTER} AS reported,
    sum(budget) {_REPORTED_FILTER} AS total_budget, sum(revenue) {_REPORTED_FILTER} AS total_revenue"""

BOX_OFFICE_TRENDS = f"""
    SELECT year(release_date)::INT AS release_year, coalesce(genre, '未知') AS genre, {_BOX_OFFICE_AGGREGATES},
        median(revenue / budget) {_REPORTED_FILTER} AS median_return,
        avg((revenue > budget)::INT) {_REPORTED_FILTER} AS profit_share
    FROM {NORMALIZED_FILMS} LEFT JOIN {main_genres(NORMALIZED_FILMS)} USING (film_id)
    WHERE release_date IS NOT NULL
    GROUP BY 1, 2"""

DIRECTOR_TRACK_RECORD = f"""
    SELECT director, {_BOX_OFFICE_AGGREGATES}, coalesce(sum(given), 0)::BIGINT AS ratings,
        sum(total) / sum(given) AS avg_rating
    FROM (SELECT DISTINCT film_id, {clean_text(FIRST_DIRECTOR)} AS director FROM raw_credits)
        JOIN raw_movies USING (film_id)
        LEFT JOIN (
            SELECT film_id, count(rating) AS given, sum(rating) AS total
            FROM {MAPPED_RATINGS} GROUP BY 1
        ) USING (film_id)
    WHERE director <> ''
    GROUP BY 1"""
