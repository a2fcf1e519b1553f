"""Test the physical plans of the core queries when no table is small enough to broadcast."""

import re

import pytest
from fairstars.plans import ranking, scoring
from fairstars.sources.text import parse_reviews, scan_review_lines
from tests.support import configured, data_dir, measured


@pytest.fixture
def plan_of(strained, capsys):
    def get_final_plan(df) -> str:
        df.collect()
        df.explain()
        return capsys.readouterr().out.split("== Initial Plan ==")[0]

    with configured(strained, {"spark.sql.maxMetadataStringLength": 1_000}):
        yield get_final_plan


def test_top_products_prunes_columns_reuses_exchange_and_avoids_global_sort(
    strained, plan_of
):
    plan = plan_of(ranking.top_products(strained, data_dir("sf0.001")))
    scans = re.findall(r"FileScan .*", plan)
    assert len(scans) == 2 and "ReusedExchange" in plan
    assert all(
        "ts:bigint" not in scan and "IsNotNull(user_id)" in scan for scan in scans
    )
    assert "TakeOrderedAndProject(limit=10" in plan and "partial_max" in plan
    assert not re.search("rangepartitioning|Python|Cartesian|NestedLoop", plan)


@pytest.mark.parametrize(
    "query",
    [
        ranking.top_products_per_category,
        ranking.top_products_per_month,
        ranking.top_products_per_user,
    ],
)
def test_per_group_rankings_apply_limit_before_shuffle(strained, plan_of, query):
    assert re.search(
        r"WindowGroupLimit .*Partial", plan_of(query(strained, data_dir("sf0.001")))
    )


def test_attach_user_mean_is_lazy(strained):
    with measured(strained) as metrics:
        scoring.attach_user_mean(strained, data_dir("sf0.001"))
    assert metrics["jobs"] == 0


def test_parse_reviews_splits_each_line_once(strained, plan_of, tmp_path):
    (tmp_path / "reviews.csv").write_text("A,u1,5,1\n")
    assert (
        plan_of(
            parse_reviews(scan_review_lines(strained, str(tmp_path))).filter(
                "rating > 3"
            )
        ).count("split(")
        == 1
    )
