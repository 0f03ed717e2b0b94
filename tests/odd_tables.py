"""Small input tables of edge-case rows. All data, including malformed text, is synthetic."""

import json
from datetime import datetime

LARGE_INT = 2**62 + 1
IDEOGRAPHIC_SPACE = "\N{IDEOGRAPHIC SPACE}"
NO_BREAK_SPACE = "\N{NO-BREAK SPACE}"


def names(*entries):
    return json.dumps(
        [{"id": index, "name": name} for index, name in enumerate(entries)]
    )


def make_crew_json(*members):
    return json.dumps([{"job": job, "name": name} for job, name in members])


def make_vector(*leading_values):
    return [*map(float, leading_values), *[0.0] * (20 - len(leading_values))]


def make_timestamp(day, hour=12):
    return datetime(2024, 3, day, hour)


_RAW_MOVIES = [
    (
        1,
        " Plain\tTitle\r\n",
        2e8,
        9e8,
        120.0,
        7.9,
        900,
        150.0,
        names("Action", "War"),
        "[]",
        "2009-12-10",
    ),
    (
        2,
        None,
        0.0,
        0.0,
        12.5,
        None,
        None,
        None,
        None,
        names("a  b", "Émile"),
        "2009-13-45",
    ),
    (3, "NA", None, 5e6, 3.0, 6.0, 10, 95.0, "[{'name': 'Drama'}]", "not json", "2009"),
    (
        4,
        f'{IDEOGRAPHIC_SPACE}"Q"\\{NO_BREAK_SPACE}',
        -1.0,
        -1.0,
        0.0,
        0.0,
        0,
        0.0,
        names(" Drama"),
        None,
        None,
    ),
    (
        5,
        "null",
        1e5,
        1e5,
        0.1,
        5.5,
        3,
        60.0,
        names("Drama, Noir", "War"),
        names(None),
        "0000-00-00",
    ),
    (
        6,
        "  ",
        3e6,
        3e6,
        4.9,
        7.1,
        40,
        61.0,
        '{"name": "Drama"}',
        names(*"abcde", None),
        "2024-02-29",
    ),
    (
        7,
        "Tiny",
        5e5,
        9e7,
        4.0,
        5.0,
        7,
        88.0,
        names("", "War"),
        '[{"name": "cut',
        "2023-02-29",
    ),
    (
        8,
        "Flop",
        1.5e8,
        None,
        29.0,
        4.0,
        70,
        130.0,
        names("-"),
        names("x\ny"),
        " 2020-01-01",
    ),
    (
        9,
        "Quiet",
        3e7,
        2e7,
        None,
        6.6,
        5,
        101.0,
        names("动作"),
        names("Spy"),
        "2020-1-1",
    ),
    (
        10,
        "Mid",
        3e7,
        8e7,
        16.0,
        6.6,
        55,
        110.0,
        names("Science Fiction"),
        "[]",
        "1999-03-31",
    ),
    (
        LARGE_INT,
        "Far",
        8e6,
        2.5e6,
        15.0,
        6.5,
        1,
        75.0,
        names("TV Movie", "action"),
        "[]",
        "1970-01-01",
    ),
]

_RAW_CREDITS = [
    (
        1,
        names(*"ABCDEF"),
        make_crew_json(
            ("Writer", "W"), ("Director", " First\n"), ("Director", "Second")
        ),
    ),
    (
        1,
        names(*"ABCDEF"),
        make_crew_json(
            ("Writer", "W"), ("Director", " First\n"), ("Director", "Second")
        ),
    ),
    (1, "[]", make_crew_json(("Director", "Revised"))),
    (
        2,
        names(" padded ", ""),
        make_crew_json(("director", "Lower"), ("Art Director", "Art")),
    ),
    (3, names("A", None), make_crew_json(("Director", None), ("Director", "Second"))),
    (4, None, None),
    (5, "", '[{"job": "Director", "name": "Cut'),
    (99, names('Q"uote\\'), make_crew_json(("Director", "Nobody's"))),
]

_RAW_LINKS = [
    (1, 101, 2),
    (2, 101, 1),
    (3, 101, None),
    (5, 102, 1),
    (6, 103, None),
    (7, 104, 3),
    (8, 104, 404),
    (9, 105, 10),
    (10, 105, 10),
    (12, LARGE_INT, LARGE_INT),
    (13, 106, 3),
]

_RAW_RATINGS = [
    (1, 101, 4.0, make_timestamp(1)),
    (1, 101, 4.0, make_timestamp(1)),
    (1, 102, 2.5, make_timestamp(1, 23)),
    (1, 105, None, make_timestamp(2, 0)),
    (2, 105, 10.0, None),
    (2, 103, 3.0, make_timestamp(3)),
    (2, 104, 3.0, make_timestamp(3)),
    (3, 777, 1.0, make_timestamp(2)),
    (None, 101, 5.0, make_timestamp(2)),
    (None, 103, 5.0, make_timestamp(2)),
    (4, None, 5.0, make_timestamp(2)),
    (5, 106, 4.0, make_timestamp(1)),
    (5, 106, 4.5, make_timestamp(2)),
    (5, 101, 5.0, make_timestamp(1)),
    (LARGE_INT, LARGE_INT, -1.0, make_timestamp(4)),
    (LARGE_INT, 105, 4.0, make_timestamp(1)),
    (None, None, None, None),
]

_MOVIE_INFO = [
    (1, "Plain Title", "Action|War", 2e8, 9e8 + 0.005, 0, "超级大片"),
    (2, None, None, None, None, 1, "口碑佳作"),
    (3, "", "", 2.5, 3.5, None, "文艺小品"),
    (5, "Old", "-", -1200.5, 0.0, 1, "中等制作"),
    (6, "Commas", f" Drama ,{IDEOGRAPHIC_SPACE}War|", 1234567.5, 2e4, 2, ""),
    (7, "Edge", "|Action", 2e4, 2e6, None, None),
    (8, "Lower", "action|TV Movie", 2e4, 1999999.0, 3, "超级大片"),
    (10, "Mid", "Science Fiction", 3e7, 8e7, 2, None),
    (-4, "Negative", "动作", 1e4, 5e4, 4, "网络新作"),
    *[
        (100 + n, f"Filler {n}", "Drama|Comedy", 0.0, 1.0, 5, "小众低分片")
        for n in range(41)
    ],
]

_ITEM_FACTORS = [
    (1, make_vector(1, 0)),
    (2, make_vector(0, 1)),
    (3, make_vector(1, 1)),
    (4, make_vector(3, 4)),
    (5, make_vector(4, 3)),
    (6, make_vector()),
    (7, make_vector(2, 0)),
    (10, make_vector(1, 1)),
    (LARGE_INT, make_vector(900, 800, 1)),
]

_METRIC_CELLS = [
    ("model_a", "rmse", "0.9", make_timestamp(2), 1),
    ("model_a", "rmse", "0.8", make_timestamp(2), 2),
    ("model_a", "rmse", "0.8", make_timestamp(2), 2),
    ("model_a", "rmse", None, make_timestamp(3), 3),
    ("model_a", "k", "5", make_timestamp(1), 4),
    ("model_b", "name", "", make_timestamp(1), 5),
    ("model_c", "f1", None, make_timestamp(1), 6),
    ("Model_d", "k", "7", make_timestamp(1), 7),
    ("trial_1", "regParam", "0.0500", make_timestamp(1), 8),
    ("model_a", "rmse", "1.5", make_timestamp(1), 9),
]

_LIKE_REQUESTS = [
    (1, "1"),
    (2, f"1，{IDEOGRAPHIC_SPACE}002\t"),
    (3, "1,1,2"),
    (4, "99,abc,-3,4.5,,+1,1;2,99999999999999999999999"),
    (5, None),
    (6, "6"),
    (7, f"{'0' * 30}7,{LARGE_INT},100"),
    (1, "1"),
]

_SCORE_REQUESTS = [
    (1, " 1.5e+07 ", ".05", "+90"),
    (2, "0", "-3", "5."),
    (3, "1e999", "1", "1"),
    (4, "1000", "NaN", "1"),
    (5, "1d", "1", "1"),
    (6, "$1,000", "7,5", "90 min"),
    (7, None, "1", "1"),
    (8, "1\n", "1", ""),
    (9, "999999", "4.9", "100"),
    (10, "200000000", "150", "140"),
    (1, " 1.5e+07 ", ".05", "+90"),
]

_BROWSE_REQUESTS = [
    (1, "database", "1", "Drama", "9"),
    (1, "database", "1", "Drama", "9"),
    (2, "database", "01", None, None),
    (3, "database", " ", None, None),
    (4, "database", "-4", None, None),
    (5, "cluster", "2", None, None),
    (6, "cluster", "6", None, None),
    (7, "cluster", "6.0", None, None),
    (8, "Database", "1", None, None),
    (9, None, None, None, None),
    (10, "database", None, None, None),
    (11, "database", "", "all", " +2 "),
    (12, "database", None, "", "9" * 30),
    (13, "database", None, "Drama", "-" + "9" * 30),
    (14, "database", None, "Drama", "003"),
    (15, "database", None, "Movie", "2.5"),
    (16, "database", None, "|", "0"),
    (17, "database", None, ".*", "1"),
    (18, "database", None, "%", "1"),
    (19, "database", None, " Drama", "last"),
    (20, "database", None, "ALL", "1"),
    (21, "database", None, "作", "1"),
    (22, "charts", None, None, None),
]

EDGE_CASE_TABLES = {
    "raw_movies": _RAW_MOVIES,
    "raw_credits": _RAW_CREDITS,
    "raw_links": _RAW_LINKS,
    "raw_ratings": _RAW_RATINGS,
    "movie_info": _MOVIE_INFO,
    "item_factors": _ITEM_FACTORS,
    "user_factors": [
        (1, make_vector(2, 0.5)),
        (2, make_vector()),
        (77, make_vector(0, 0, 1)),
    ],
    "metric_cells": _METRIC_CELLS,
    "like_requests": _LIKE_REQUESTS,
    "score_requests": _SCORE_REQUESTS,
    "browse_requests": _BROWSE_REQUESTS,
    "genre_names": [
        ("Action", "动作"),
        ("Drama", "剧情"),
        ("War", "战争"),
        ("Western", "西部"),
    ],
}
