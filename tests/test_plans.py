"""Physical plans of the wide jobs: JVM-only, hash joins, pushed-down scans."""

import contextlib
import io

import pytest

from emporia.plans import carts, clicks, goods, order_detail, orders, reviews


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


WIDE_JOBS = [orders.orders_wide, order_detail.order_detail_wide, goods.goods_wide, carts.cart_wide,
             reviews.comments_wide, clicks.click_log_wide]


@pytest.mark.parametrize("job", WIDE_JOBS, ids=[j.__name__ for j in WIDE_JOBS])
def test_wide_jobs_stay_in_the_jvm_and_avoid_nested_loops(spark, data_root, job):
    plan = plan_text(job(spark, f"{data_root}/sf0.001"))
    for bad in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas",
                "BroadcastNestedLoopJoin", "CartesianProduct"):
        assert bad not in plan, bad


def test_fact_scan_is_filtered_and_pruned(spark, data_root):
    plan = plan_text(order_detail.order_detail_wide(spark, f"{data_root}/sf0.001"))
    change_scan = [block for block in plan.split("\n\n") if "change_rows.parquet" in block][0]
    assert "PushedFilters: [IsNotNull(tableName), EqualTo(tableName,order_goods)]" in change_scan
    assert "ReadSchema: struct<tableName:string,columns:map<string,string>>" in change_scan


def test_flagship_joins_each_line_once(spark, data_root):
    plan = plan_text(order_detail.order_detail_wide(spark, f"{data_root}/sf0.001"))
    top = plan.split("\n\n")[0]
    # The line scan sits under exactly one join; the other joins build the goods profile.
    lines = top.splitlines()
    first_scan = next(i for i, ln in enumerate(lines) if "Scan parquet" in ln)
    assert sum("Join" in ln for ln in lines[:first_scan]) == 1
