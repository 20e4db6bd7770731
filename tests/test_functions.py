"""Unit tests for column expressions using hand-picked inputs."""

from datetime import datetime

import pytest
from pyspark.sql.functions import avg, col, transform

from staycast.functions.csv_fields import field_text, split_fields, try_cast_text
from staycast.functions.metrics import (
    population_stddev,
    huber_loss,
    mae,
    mse,
    r_squared,
    rmse,
)
from staycast.functions.numbers import to_number, min_max_scale
from staycast.functions.times import hours_between
from staycast.io.small_tables import create_local_dataframe


def evaluate(spark, column_fn, inputs):
    df = create_local_dataframe(spark, [(text,) for text in inputs], "text string")
    return dict(df.select("text", column_fn(col("text"))).collect())


def test_to_number_ignores_padding_percent_signs_and_commas(spark):
    expected = {
        "98.6": 98.6,
        " 5 ": 5,
        "\t5\r\n": 5,
        "+5": 5,
        ".5": 0.5,
        "5.": 5,
        "-1E3": -1000,
        "1e-999": 0,
    }
    expected |= {
        "98%": 98,
        "98 %": 98,
        "9%8": 98,
        "1,234.5": 1234.5,
        "1,5": 15,
        "% 7 ,": 7,
    }
    assert evaluate(spark, to_number, expected) == expected


def test_to_number_returns_null_for_invalid_input(spark):
    texts = [
        None,
        "",
        "%",
        ".",
        "-",
        "e5",
        "1e",
        "ERROR",
        "120/80",
        "<5",
        "5 mg",
        "1 2",
        "+-1",
        "1.2.3",
        "nan",
        "inf",
    ]
    texts += ["Infinity", "1e999", "1d", "1F", "0x1p3", "1_000", "٣٧"]
    texts += ["\u22125", "5\u00a0", "5\u2028", "\x005", "9" * 5000 + "x"]
    assert evaluate(spark, to_number, texts) == dict.fromkeys(texts)


def test_min_max_scale_does_not_clip_and_maps_constant_to_zero(spark):
    df = create_local_dataframe(
        spark,
        [(3, 2, 6), (10, 2, 6), (4, 4, 4)],
        "value double, low double, high double",
    )
    assert [
        row[0] for row in df.select(min_max_scale(*map(col, df.columns))).collect()
    ] == [0.25, 2, 0]


def test_hours_between_ignores_session_time_zone_and_keeps_fractions(strained_spark):
    intervals = [
        (datetime(2024, 3, 10, 2, 30), datetime(2024, 3, 11, 2, 30)),
        (datetime(2024, 1, 1, 0, 0, 1, 800_000), datetime(2024, 1, 1)),
        (datetime(2024, 1, 1), None),
    ]
    df = create_local_dataframe(
        strained_spark, intervals, "start timestamp_ntz, end timestamp_ntz"
    )
    assert [row[0] for row in df.select(hours_between("start", "end")).collect()] == [
        24,
        -0.0005,
        None,
    ]


def compute_metrics(spark, pairs):
    error = col("predicted") - col("actual")
    actual = col("actual")
    metrics = (
        mae(error),
        mse(error),
        rmse(error),
        r_squared(error, actual),
        avg(huber_loss(error)),
        population_stddev(actual),
    )
    return tuple(
        create_local_dataframe(spark, pairs, "actual double, predicted double")
        .agg(*metrics)
        .first()
    )


def test_metrics_match_hand_computed_values(spark):
    expected = 0.833333, 1.416667, 1.190238, 0.888158, 0.541667, 3.559026
    assert compute_metrics(spark, [(7, 6.5), (6, 8), (-1, -1)]) == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize(
    "pairs, expected",
    [
        ([(1, 2)], None),
        ([(0.1, 0.1)] * 3, 1),
        ([(0.1, 0.1), (0.1, 0.2), (0.1, 0)], 0),
        ([(0, 3), (2, -1)], -8),
    ],
)
def test_r_squared_edge_cases(spark, pairs, expected):
    assert compute_metrics(spark, pairs)[3] == expected


def test_csv_parsing_preserves_whitespace_and_unquotes_fields(spark):
    note = 'a "long" note, ' * 2000
    expected = {
        "a, b ,": ["a", " b ", None],
        '"a,b","say ""hi""",c': ["a,b", 'say "hi"', "c"],
        '"",NA,"N/A",NULL,NaN,null': [None] * 5 + ["null"],
        '5",x\\,""""': ['5"', "x\\", '"'],
        '"' + note.replace('"', '""') + '"': [note],
    }
    assert (
        evaluate(
            spark, lambda line: transform(split_fields(line), field_text), expected
        )
        == expected
    )


@pytest.mark.parametrize(
    "kind, readable, unreadable",
    [
        (
            "bigint",
            {"7": 7, "-7.0": -7, "9223372036854775807.0": 2**63 - 1},
            ["7.5", "7.", " 7", "1e3", str(2**63)],
        ),
        ("int", {"1.0": 1}, [str(2**31)]),
        (
            "timestamp_ntz",
            {
                "2132-02-29": datetime(2132, 2, 29),
                "2131-01-02T03:04:05": datetime(2131, 1, 2, 3, 4, 5),
            },
            [
                "2131-02-29",
                "2131-1-2",
                "2131-01-02 24:00:00",
                "2131-01-02 03:04:60",
                "2131-01-02 03:04",
                "now",
            ],
        ),
    ],
)
def test_try_cast_text_casts_valid_values_and_nulls_invalid_ones(
    spark, kind, readable, unreadable
):
    expected = readable | dict.fromkeys(unreadable)
    assert evaluate(spark, lambda text: try_cast_text(text, kind), expected) == expected
