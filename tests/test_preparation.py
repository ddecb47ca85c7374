"""Test parsing, encoding, scaling and projection."""

import csv
import datetime
import io
import random

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from clumpwise.functions.draws import portable_hash
from clumpwise.functions.numbers import leading_year, parse_decimal
from clumpwise.functions.vectors import distance
from clumpwise.operators.categories import collect_values_by_frequency, one_hot_encode
from clumpwise.operators.pca import FeatureSpace
from clumpwise.sources import csv_lines
from clumpwise.sources.tables import create_local_table
from tests.support.compare import assert_rows
from tests.support.shapes import create_points_df

SPECIAL_CHARS = 'aa  ,,""\\#\t\r\0\x85\u2028\ufeff'


def apply_column_function(spark, function, values, data_type="string"):
    df = create_local_table(spark, zip(values), f"x {data_type}")
    return [row[0] for row in df.select(function(col("x"))).collect()]


def test_parse_decimal(spark):
    valid = {"1.5": 1.5, " -.5e1 ": -5.0, "+7.": 7.0, "1E-2": 0.01}
    invalid = [
        "x",
        None,
        "",
        ".",
        "NaN",
        "-inf",
        "0,31",
        "1e999",
        "5d",
        "0x1p3",
        "1\n",
        "\t1",
        "1 2",
    ]
    assert apply_column_function(spark, parse_decimal, [*valid, *invalid]) == [
        *valid.values(),
        *[None] * len(invalid),
    ]


def test_leading_year(spark):
    dates = ["2019-06-14", "2012", "0000", "n/a", " 2011", "201", "+201", None]
    assert apply_column_function(spark, leading_year, dates) == [
        2019,
        2012,
        0,
        *[None] * 5,
    ]
    assert apply_column_function(
        spark, leading_year, [datetime.date(1999, 2, 3)], "date"
    ) == [1999]


def test_portable_hash(spark):
    assert apply_column_function(
        spark, lambda key: portable_hash(key, 123456), [7], "bigint"
    ) == [1231253787]


def test_distance_over_leading_dimensions(spark):
    left = lit([0.0, 3.0, 99.0])
    right = lit([4.0, 0.0])
    assert spark.range(1).select(distance(left, right, dimensions=2)).first()[0] == 5


def test_csv_parsing_matches_standard_library(spark):
    # Fuzz the parser with random records of special characters, most of them truncated.
    rng, lines = random.Random(0), []
    for _ in range(5000):
        fields = [
            "".join(rng.choices(SPECIAL_CHARS, k=rng.randrange(4))) for _ in range(4)
        ]
        buffer = io.StringIO()
        csv.writer(buffer, lineterminator="").writerow(fields)
        lines.append(buffer.getvalue()[: rng.randint(1, 20)])
    expected = []
    for line in lines:
        fields = next(csv.reader([line]))
        values = [field or None for field in [*fields, "", ""][:3]]
        expected.append((line, *values, len(fields) == 3))
    df = create_local_table(spark, zip(lines), "raw_line string")
    assert_rows(csv_lines.with_fields(df, ["a", "b", "c"]), expected)


def test_line_numbers_preserve_order_across_file_splits(spark, tmp_path):
    file_lines = [
        (name, f"{name},{n}") for name in ("a.csv", "b.csv") for n in range(300)
    ]
    for name, line in file_lines:
        with open(tmp_path / name, "a") as file:
            file.write(f"{line}\r\n")
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1000)
    try:
        lines = csv_lines.read_lines(spark, str(tmp_path))
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert_rows(lines, [(number, *line) for number, line in enumerate(file_lines)])


def test_one_hot_orders_by_frequency_and_encodes_null_as_zeros(spark):
    df = create_local_table(
        spark, enumerate(["pop", "pop", "rock", "edm", None]), "id int, g string"
    )
    vectors = [[1, 0, 0], [1, 0, 0], [0, 0, 1], [0, 1, 0], [0, 0, 0]]
    assert_rows(
        one_hot_encode(df, {"g": "vector"}).drop("g"),
        enumerate(np.array(vectors, float)),
    )
    assert collect_values_by_frequency(df, "g", limit=3) == ["pop", "edm", "rock"]
    with pytest.raises(ValueError, match="too many"):
        collect_values_by_frequency(df, "g", limit=2)


def test_standardization_zeroes_constants_and_is_stable_with_large_offset(spark):
    points = create_points_df(
        spark, range(3), [[1e12 + 1, 0.1], [1e12 + 2, 0.1], [1e12 + 3, 0.1]]
    )
    scaled = points.select(
        "id", FeatureSpace.fit(points, 2).standardize(col("features"))
    )
    assert_rows(scaled, [(0, [-1.0, 0.0]), (1, [0.0, 0.0]), (2, [1.0, 0.0])])


def test_single_vector_has_no_explained_variance(spark):
    point = create_points_df(spark, [0], [[3.0, 4.0]])
    space = FeatureSpace.fit(point, 2)
    assert (len(space.variance_shares), space.components_for(0.8)) == (0, 0)
    assert point.select(space.projection()("features")).first()[0] == [0, 0]


def test_projection_is_scale_invariant_and_preserves_duplicates(spark):
    rng = np.random.default_rng(0)
    vectors = np.tile(rng.normal(size=(101, 5)) @ rng.normal(size=(5, 5)), (3, 1))
    projected = []
    for scales in (np.ones(5), [1, 1000, 1e-3, 60, 1]):
        points = create_points_df(spark, range(303), vectors * scales)
        projection = FeatureSpace.fit(points, 5).projection(3)
        reduced = points.withColumn("features", projection("features"))
        projected.append(np.array([row.features for row in sorted(reduced.collect())]))
    assert projected[0] == pytest.approx(projected[1], abs=1e-9)
    assert len(np.unique(projected[0], axis=0)) == 101
