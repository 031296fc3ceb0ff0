"""The command-line runner lists jobs and writes a job's whole result."""

from __future__ import annotations

from shoplens.__main__ import jobs, main
from tests.conftest import DATA_ROOT


def test_every_job_is_listed(capsys):
    assert main(["--list"]) == 0
    listed = {line.split()[0] for line in capsys.readouterr().out.splitlines() if line.strip()}
    assert {"city_spend", "top_hot_pot_shops", "stream_payment_counters"} <= listed
    assert listed == set(jobs())


def test_a_job_writes_its_result(spark, scratch):
    out = f"{scratch}/city_spend"
    assert main(["city_spend", str(DATA_ROOT / "odd"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.columns == ["city_name", "spend"]
    assert written.count() == spark.read.parquet(str(DATA_ROOT / "odd" / "shop_info.parquet")).where(
        "shop_id IN (SELECT shop_id FROM parquet.`" + str(DATA_ROOT / "odd" / "user_pay.parquet") + "`)"
    ).select("city_name").distinct().count()
