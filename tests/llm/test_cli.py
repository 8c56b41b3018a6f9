from stridewatch.llm import __main__ as cli
from stridewatch.llm import queries
from tests.compare import assert_same_rows


def test_writes_report_as_parquet(spark, small_dir, tmp_path, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda name: spark)
    cli.main(["balanced_shards", "--data", small_dir, "--output", f"{tmp_path}/report"])
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/report"),
        queries.balanced_shards(spark, small_dir),
    )
