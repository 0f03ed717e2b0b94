import pytest

from reelstats.operators.evaluation import with_copy_numbers, with_split_columns
from reelstats.queries import recommender
from reelstats.session import create_local_df
from reelstats.sources.tables import read_table
from tests.support import assert_same_rows


def test_rating_split_preserves_rows_and_is_unbiased(spark, medium_dir):
    split_df = recommender.split_ratings(spark, medium_dir)
    raw_df = read_table(spark, medium_dir, "raw_ratings")
    assert (
        split_df.drop("held_out", "fold").exceptAll(raw_df.drop("rated_at")).isEmpty()
    )

    rows = split_df.toPandas()
    assert len(rows) == raw_df.count()
    assert (rows.held_out == rows.fold.isna()).all()
    assert rows.held_out.mean() == pytest.approx(0.2, abs=0.01)
    fold_fractions = rows.fold.value_counts(normalize=True).to_dict()
    assert fold_fractions == pytest.approx({0: 1 / 3, 1: 1 / 3, 2: 1 / 3}, abs=0.01)
    for column in ("user_id", "movie_id", "rating"):
        mode_rows = rows[rows[column] == rows[column].mode()[0]]
        assert mode_rows.held_out.mean() == pytest.approx(0.2, abs=0.06)


def test_split_depends_on_seed_but_not_row_order(spark):
    df = spark.range(500)
    split_rows = sorted(with_split_columns(df, ["id"]).collect())
    assert split_rows == sorted(with_split_columns(df.repartition(7), ["id"]).collect())
    assert split_rows != sorted(with_split_columns(df, ["id"], seed=1).collect())


def test_duplicates_are_numbered_consecutively_across_chunks(spark):
    copy_counts = {"once": 1, "full run": 4, "one over": 5, None: 11}
    rows = [
        (name, number) for name, count in copy_counts.items() for number in range(count)
    ]
    df = create_local_df(spark, rows, "name string, number int").drop("number")
    assert_same_rows(with_copy_numbers(df, run_length=4).collect(), rows)
