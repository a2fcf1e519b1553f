"""Test scores and rankings with hand-computed examples and property-based checks."""

import math
from collections import defaultdict

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import ceil, col

from fairstars import cli
from fairstars.analytics import reviewers
from fairstars.analytics.normalization import normalize_ratings, standardize_ratings
from fairstars.analytics.products import product_scores
from fairstars.analytics.rankings import (
    ranking_report,
    sort_products,
    top_products,
    top_products_min_support,
    top_products_per_user,
)
from fairstars.jobs.ranking import publish_report, top_products_from_text
from fairstars.sources.tables import as_reviews, read_reviews
from tests.support import assert_rows, data_dir, make_df, collect_rows

BASIC_REVIEWS = [
    ("A", "u1", 5.0, 100),
    ("B", "u1", 3.0, 101),
    ("C", "u1", 1.0, 102),
    ("A", "u2", 4.0, 103),
    ("B", "u2", 5.0, 104),
    ("C", "u3", 2.0, 105),
    ("E", "u4", 4.0, 106),
    ("D", "u4", 1.0, 107),
]
BASIC_REPORT = ["(A,2.0)", "(E,1.5)", "(B,0.5)", "(C,0.0)", "(D,-1.5)"]
REPEATED_PAIR_REVIEWS = [("A", "u1", 5.0, 1), ("A", "u1", 3.0, 2), ("B", "u1", 1.0, 3)]
TIED_REVIEWS = [
    ("B", "u1", 5.0, 1),
    ("Y", "u1", 3.0, 2),
    ("A", "u2", 4.0, 3),
    ("X", "u2", 2.0, 4),
]
FRACTIONAL_MEAN_REVIEWS = [
    ("A", "u1", 5.0, 1),
    ("B", "u1", 4.0, 2),
    ("C", "u1", 4.0, 3),
]
REVIEWS_WITH_NAN = [
    ("A", "u1", math.nan, 1),
    ("B", "u1", 5.0, 2),
    ("B", "u2", 1.0, 3),
    ("C", "u2", 5.0, 4),
]
WHOLE_RATINGS = st.integers(-1, 6).map(float)


@pytest.fixture
def basic_file(tmp_path):
    path = tmp_path / "reviews.csv"
    path.write_text(
        "".join(",".join(map(str, review)) + "\n" for review in BASIC_REVIEWS)
    )
    return str(path)


@pytest.mark.parametrize(
    ("reviews", "float32", "lines"),
    [
        (BASIC_REVIEWS, False, BASIC_REPORT),
        (REPEATED_PAIR_REVIEWS, False, ["(A,2.0)", "(B,-2.0)"]),
        (TIED_REVIEWS, False, ["(A,1.0)", "(B,1.0)", "(X,-1.0)", "(Y,-1.0)"]),
        (
            FRACTIONAL_MEAN_REVIEWS,
            False,
            [
                "(A,0.666666666666667)",
                "(B,-0.33333333333333304)",
                "(C,-0.33333333333333304)",
            ],
        ),
        (
            FRACTIONAL_MEAN_REVIEWS,
            True,
            ["(A,0.6666665)", "(B,-0.3333335)", "(C,-0.3333335)"],
        ),
        (REVIEWS_WITH_NAN, False, ["(A,NaN)", "(B,NaN)", "(C,2.0)"]),
    ],
)
def test_publish_report_writes_expected_lines(spark, tmp_path, reviews, float32, lines):
    publish_report(
        top_products(product_scores(make_df(spark, reviews), float32)),
        str(tmp_path / "report"),
    )
    [report] = (tmp_path / "report").glob("part-*")
    assert report.read_text().splitlines() == lines


def test_report_uses_shortest_decimal_representation(spark):
    formatted = {
        5e-4: "5.0E-4",
        0.001: "0.001",
        1e7: "1.0E7",
        -2e23: "-2.0E23",
        2.0**-44: "5.684341886080802E-14",
    }
    top = make_df(
        spark,
        [(1, "A", score) for score in [*formatted, math.inf]],
        "position int, product_id string, mnr double",
    )
    assert_rows(
        ranking_report(top),
        [(1, f"(A,{text})") for text in [*formatted.values(), "Infinity"]],
    )


@pytest.mark.parametrize(
    ("k", "t"), [(1, 100), (3, 2), (16, 5), (2, 0), (None, 2**31 - 1)]
)
def test_text_job_prints_partitions_users_and_ranking(spark, basic_file, capsys, k, t):
    top = top_products_from_text(spark, basic_file, t, k)
    assert capsys.readouterr().out.splitlines() == [
        f"Partitions: {k or 1}",
        "Users: 4",
        *BASIC_REPORT[:t],
    ]
    assert top.dtypes == [
        ("position", "int"),
        ("product_id", "string"),
        ("mnr", "float"),
    ]
    assert [row.product_id for row in top.collect()] == list("AEBCD")[:t]


@pytest.mark.parametrize(("k", "t"), [(0, 1), (1, -1)])
def test_text_job_rejects_invalid_parameters(spark, basic_file, k, t):
    with pytest.raises(ValueError):
        top_products_from_text(spark, basic_file, t, k)


def test_text_job_fails_on_malformed_timestamp_even_if_unused(spark, tmp_path):
    (tmp_path / "reviews.csv").write_text("A,u1,5.0,1\nB,u1,3.0,1.5\n")
    with pytest.raises(Exception, match="B,u1,3.0,1.5"):
        top_products_from_text(spark, str(tmp_path), t=0, k=2)


def test_text_job_handles_empty_file(spark, tmp_path, capsys):
    (tmp_path / "reviews.csv").touch()
    assert top_products_from_text(spark, str(tmp_path), t=3, k=2).isEmpty()
    assert "Users: 0" in capsys.readouterr().out


def test_cli_commands_produce_expected_output(
    spark, basic_file, awkward_dir, tmp_path, capsys
):
    cli.main(["rank", "4", "2", basic_file])
    cli.main(["rank-uploads", "1", basic_file, str(tmp_path / "run")])
    assert capsys.readouterr().out.splitlines() == [
        "Partitions: 4",
        "Users: 4",
        "(A,2.0)",
        "(E,1.5)",
        "(A,2.0)",
    ]

    cli.main(["query", "top_products", awkward_dir, "--output", str(tmp_path / "top")])
    assert spark.read.parquet(str(tmp_path / "top")).count() == 10
    cli.main(["list"])
    assert "top_products: The ten products" in capsys.readouterr().out


def test_duplicate_user_product_pair_fans_out_in_join_but_not_in_normalization(spark):
    reviews = make_df(spark, REPEATED_PAIR_REVIEWS)
    means = reviewers.user_product_means(reviews)
    assert collect_rows(reviewers.user_product_lists(reviews)) == [
        ("u1", ["A", "A", "B"], 3.0)
    ]
    assert normalize_ratings(reviews).count() == 3
    assert reviewers.attach_user_mean(reviews, means).count() == 5
    assert_rows(
        reviewers.attach_user_mean(reviewers.favourable_reviews(reviews), means),
        [
            ("u1", "A", 5.0, 1, 3.0),
            ("u1", "A", 5.0, 1, 3.0),
            ("u1", "B", None, None, 3.0),
        ],
    )


def test_exploded_product_lists_match_user_product_means(spark, awkward_dir):
    reviews = read_reviews(spark, awkward_dir)
    exploded = reviewers.explode_user_products(reviewers.user_product_lists(reviews))
    assert_rows(exploded, collect_rows(reviewers.user_product_means(reviews)))


def test_only_min_support_ranking_includes_ties_at_cutoff(spark):
    reviews = make_df(spark, TIED_REVIEWS)
    assert collect_rows(top_products(product_scores(reviews), 1)) == [(1, "A", 1.0)]
    assert_rows(
        top_products_min_support(reviews, t=3, min_reviews=2, min_users=1),
        [("A", 1, 1.0, 1), ("B", 1, 1.0, 1), ("X", 1, -1.0, 3), ("Y", 1, -1.0, 3)],
    )


def test_equal_ratings_have_zero_deviation_despite_rounding_error_in_mean(spark):
    reviews = make_df(spark, [(product, "u1", 0.7, 1) for product in "ABC"])
    assert top_products_per_user(reviews).isEmpty()
    assert {row.z_score for row in standardize_ratings(reviews).collect()} == {0.0}


def test_ranks_any_table_mapped_to_review_schema(spark):
    items, orders = [
        spark.read.parquet(f"{data_dir('sf0.001')}/{name}.parquet")
        for name in ("lineitem", "orders")
    ]
    sales = items.join(orders, col("l_orderkey") == col("o_orderkey"))
    reviews = as_reviews(
        sales,
        product="l_partkey",
        user="o_custkey",
        rating=ceil(col("l_quantity") / 10),
    )
    top = collect_rows(top_products(product_scores(reviews)))
    assert (top[0], top[-1]) == (
        (1, "66", 2.8333333333333335),
        (10, "164", 2.5365853658536586),
    )


@settings(max_examples=10, deadline=None, derandomize=True)
@given(
    st.lists(
        st.tuples(
            st.text("ab ", max_size=2),
            st.text("uv", max_size=2),
            WHOLE_RATINGS,
            st.none(),
        )
    ),
    st.integers(1, 4),
)
def test_ranking_matches_python_reference_for_any_partition_count(
    strained, reviews, partitions
):
    ratings = defaultdict(list)
    max_scores = defaultdict(lambda: -math.inf)
    for _, user, rating, _ in reviews:
        ratings[user].append(rating)
    for product, user, rating, _ in reviews:
        max_scores[product] = max(
            max_scores[product], rating - sum(ratings[user]) / len(ratings[user])
        )
    ranked_products = sorted(
        max_scores, key=lambda product: (-max_scores[product], product)
    )
    expected = [
        (position, product, max_scores[product])
        for position, product in enumerate(ranked_products, start=1)
    ]

    scores = product_scores(make_df(strained, reviews).repartition(partitions))
    assert collect_rows(sort_products(scores)) == expected
    assert collect_rows(top_products(scores, partitions)) == expected[:partitions]
