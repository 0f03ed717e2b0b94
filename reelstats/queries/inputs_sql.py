"""DuckDB expressions and subqueries shared across the reference SQL queries."""


def strip_whitespace(text: str) -> str:
    """Build an expression that trims leading and trailing Unicode whitespace."""
    whitespace = r"[\t-\r\x{85}\p{Z}]+"
    return f"regexp_replace({text}, '^{whitespace}|{whitespace}$', '', 'g')"


def clean_text(text: str) -> str:
    """Build an expression that replaces tabs and line breaks with spaces and trims the result."""
    return strip_whitespace(rf"regexp_replace({text}, '[\t\r\n]', ' ', 'g')")


def parse_json_list(text: str) -> str:
    """Build an expression that parses a JSON array, returning an empty list for any other input."""
    return f"""CASE WHEN json_valid({text}) THEN json_extract({text}, '$[*]') ELSE [] END"""


def extract_top_names(text: str) -> str:
    """Build an expression that joins a JSON array's first five names with '|' ('' if any is null)."""
    names = f"[entry ->> '$.name' FOR entry IN ({parse_json_list(text)})[:5]]"
    return f"""CASE WHEN list_count({names}) = len({names}) AND len({names}) > 0
        THEN array_to_string({names}, '|') ELSE '' END"""


def parse_iso_date(text: str) -> str:
    """Build an expression that parses a yyyy-MM-dd date, returning NULL if it is invalid."""
    return rf"""CASE WHEN regexp_full_match({text}, '\d{{4}}-\d\d-\d\d') AND {text} >= '0001'
        THEN try_cast({text} AS DATE) END"""


def with_imputed_amounts(films: str) -> str:
    """Build a subquery that imputes zero budgets and revenues with the mean of the positive values."""
    return f"""(
        SELECT * REPLACE (
            if(budget = 0, avg(budget) FILTER (budget > 0) OVER (), budget) AS budget,
            if(revenue = 0, avg(revenue) FILTER (revenue > 0) OVER (), revenue) AS revenue)
        FROM {films})"""


def main_genres(films: str) -> str:
    """Build a subquery that selects the films that have a main genre, with its label as ``genre``."""
    first_genre = strip_whitespace("regexp_split_to_array(genres, '[|,]')[1]")
    return f"""(
        SELECT film_id, coalesce(genre_label, piece) AS genre
        FROM (SELECT film_id, {first_genre} AS piece FROM {films} WHERE genres <> '-')
            LEFT JOIN genre_names ON genre_names.genre = piece
        WHERE piece <> '')"""


def format_dollars(amount: str) -> str:
    """Build an expression that formats an amount as whole dollars for display."""
    return f"'$' || format('{{:,}}', round_even(coalesce({amount}, 0), 0)::BIGINT)"


NORMALIZED_FILMS = f"""(
    SELECT film_id, {clean_text("title")} AS title, budget, revenue,
        coalesce(popularity, 0) AS popularity, coalesce(vote_average, 0) AS vote_average,
        coalesce(vote_count, 0) AS vote_count, coalesce(runtime, 0) AS runtime,
        coalesce(nullif({clean_text(extract_top_names("genres"))}, ''), '-') AS genres,
        coalesce(nullif({clean_text(extract_top_names("keywords"))}, ''), '-') AS keywords,
        {parse_iso_date("release_date")} AS release_date
    FROM raw_movies)"""

CLEAN_FILMS = with_imputed_amounts(NORMALIZED_FILMS)

LATEST_LINKS = """(
    SELECT movie_id, film_id, line_no, count(*) OVER (PARTITION BY movie_id) AS links
    FROM raw_links WHERE film_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY line_no DESC) = 1)"""

FILM_MAPPING = (
    f"(SELECT movie_id, film_id FROM {LATEST_LINKS} JOIN raw_movies USING (film_id))"
)

MAPPED_RATINGS = f"""(
    SELECT user_id, film_id, rating FROM raw_ratings JOIN {FILM_MAPPING} USING (movie_id))"""

LIKED_FILMS = f"""(
    SELECT request_id, position, try_cast({strip_whitespace("piece")} AS BIGINT) AS film_id
    FROM (SELECT DISTINCT * FROM like_requests),
        unnest(regexp_split_to_array(liked, '[,，]')) WITH ORDINALITY AS pieces(piece, position)
    WHERE regexp_full_match({strip_whitespace("piece")}, '[0-9]+'))"""

SEGMENT_LABEL = "coalesce(nullif(cluster_name, ''), '未归类 (Model D Missing)')"

DISPLAYED_FILMS = f"""(
    SELECT film_id, coalesce(title, 'Unknown') AS title, coalesce(line, '未知') AS genres,
        {format_dollars("budget")} AS budget_text, {format_dollars("revenue")} AS revenue_text,
        {SEGMENT_LABEL} AS segment, cluster_id, cluster_name
    FROM movie_info LEFT JOIN (
        SELECT film_id,
            string_agg(coalesce(genre_label, {strip_whitespace("piece")}), ', ' ORDER BY position) AS line
        FROM (FROM movie_info, unnest(regexp_split_to_array(genres, '[|,]'))
                WITH ORDINALITY AS pieces(piece, position))
            LEFT JOIN genre_names ON genre = {strip_whitespace("piece")}
        WHERE genres NOT IN ('', '-')
        GROUP BY film_id) USING (film_id))"""

IS_REVENUE_EXAMPLE = (
    "budget > 100000 AND revenue > 100000 AND popularity > 0.1 AND runtime > 60"
)
IS_PROFIT_EXAMPLE = "budget > 100000 AND popularity > 0 AND revenue IS NOT NULL"
IS_CLUSTERABLE = "budget > 0 AND popularity > 0"
