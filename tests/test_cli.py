"""The command-line backfill writes the same rows as the job."""

from emporia import cli
from emporia.plans import order_detail
from tests.helpers import spark_rows


def test_backfill_writes_the_job_result(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    out = str(tmp_path / "order_detail")
    cli.main(["backfill", "--job", "order_detail_wide", "--input", base, "--output", out])
    assert spark_rows(spark.read.parquet(out)) == spark_rows(order_detail.order_detail_wide(spark, base))
