import numpy as np
from pyspark.sql.functions import col, lit

from reelstats.operators import dashboard, paging
from reelstats.session import create_local_df
from tests.support import assert_same_rows


def test_genre_filters_match_by_literal_substring(spark):
    rng = np.random.default_rng(0)

    def make_random_strings(count, max_length):
        lengths = rng.integers(0, max_length + 1, count)
        return sorted(
            {"".join(rng.choice(list("ab|% 雾🎬"), length)) for length in lengths}
        )

    texts = make_random_strings(150, 12)
    filters = make_random_strings(300, 4)
    matches_df = paging.match_genre_filters(
        create_local_df(spark, zip([*texts, None]), "genres string"),
        create_local_df(spark, zip([*filters, *filters, None]), "genre string"),
    )
    expected = [
        (genre_filter, text)
        for text in texts
        for genre_filter in filters
        if genre_filter in text
    ]
    assert "" in filters and "" in texts
    assert_same_rows(matches_df.select("genre", "genres").collect(), expected)


def test_pagination_is_exact_for_ids_beyond_double_precision(spark):
    film_ids = [*range(-50, 900, 3), *range(2**62, 2**62 + 130)]
    films_df = create_local_df(
        spark,
        [(film_id, "Drama") for film_id in film_ids],
        "film_id bigint, genres string",
    )
    empty_filters_df = create_local_df(spark, [], "genre string, genres string")
    index_df = paging.build_page_index(
        films_df.repartition(7), empty_filters_df, page_size=7
    )
    num_pages = -(-len(film_ids) // 7)
    expected = [
        ("all", film_id, i // 7 + 1, i % 7 + 1, num_pages)
        for i, film_id in enumerate(film_ids)
    ]
    assert_same_rows(index_df.collect(), expected)


def test_scatter_sample_has_exact_size_and_is_uniform_and_deterministic(spark):
    films_df = spark.range(12_000).select(
        col("id").alias("film_id"),
        (col("id") * 5.0).alias("budget"),
        lit(20_000.0).alias("revenue"),
    )

    def sample_film_ids(df, **options):
        return sorted(
            row.film_id for row in dashboard.scatter_sample(df, **options).collect()
        )

    sample = sample_film_ids(films_df)
    assert len(set(sample)) == 2000 and min(sample) > 2000
    assert (
        np.abs((np.array(sample) - 2000) / 10_000 - np.linspace(0, 1, 2000)).max()
        < 0.04
    )
    assert (
        sample
        == sample_film_ids(films_df.repartition(5))
        != sample_film_ids(films_df, seed=1)
    )
    assert sample_film_ids(films_df.filter("film_id < 2010")) == list(range(2001, 2010))
