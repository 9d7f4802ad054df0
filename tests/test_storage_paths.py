"""Write paths of the outbox, ledger, request tables and stored SQL scripts."""

import datetime as dt

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cargolens import jobs
from cargolens.plans import subscriptions as SUB
from cargolens.plans import tracking as TR
from cargolens.sources import fixed_width
from cargolens.tables import read_table, write_table
from tests.conftest import data_dir


def test_ledger_versions_read_back_latest(spark, tmp_path):
    d = data_dir("sf0.001")
    ledger = jobs.tracking_events(spark, d)
    path = str(tmp_path / "ledger")
    t0 = F.lit(dt.datetime(2026, 7, 1, 12, 0)).cast("timestamp")
    TR.write_ledger(ledger.withColumn("delivery_status", F.lit("Pending")), path, t0, F.lit(1))
    TR.write_ledger(ledger, path, t0, F.lit(2))
    back = TR.read_ledger(spark, path)
    assert sorted((r.id, r.delivery_status) for r in back.collect()) == sorted(
        (r.id, r.delivery_status) for r in ledger.collect())
    assert back.select("inserted_at").first()[0] == "2026:07:01 07:00:00"


def test_request_tables_follow_outcomes(spark):
    d = data_dir("sf0.01")

    def t(n):
        return read_table(spark, d, n)
    out, subs = SUB.apply_subscribe_requests(t("api_requests"), t("api_keys"), t("subscriptions"), t("event_types"))
    assert subs.count() == t("subscriptions").count() + out.where("http_status = 200").count()
    out, subs = SUB.apply_unsubscribe_requests(t("api_requests"), t("api_keys"), t("subscriptions"))
    assert subs.count() == t("subscriptions").count() - out.where("http_status = 200").count()
    out, reg = SUB.apply_event_type_requests(t("api_requests"), t("api_keys"), t("event_types"))
    assert reg.count() == t("event_types").count() + out.where("http_status = 200").count()


def test_fixed_width_files(spark, tmp_path):
    # Made-up header lines for the test.
    lines = ["%20d%-20s%-23s" % (7, "HB7", "2026-03-01 00:00:00.000"), "%20d%-20s%-23s" % (8, "", "")]
    spark.createDataFrame([(x,) for x in lines], "value string").write.text(str(tmp_path / "fw"))
    got = sorted(tuple(r) for r in fixed_width.read_fixed_width(spark, str(tmp_path / "fw"),
                                                                 fixed_width.ORDER_HEADER_SPECS).collect())
    assert got == [(7, "HB7", "2026-03-01 00:00:00.000"), (8, None, None)]


def test_request_jobs_store_the_new_tables(spark, tmp_path):
    d = data_dir("sf0.01")
    before = read_table(spark, d, "subscriptions").count()
    for job, sign in [(jobs.subscription_requests, 1), (jobs.unsubscribe_requests, -1)]:
        folder = str(tmp_path / job.__name__)
        done = job(spark, d, folder).where("http_status = 200").count()
        assert done and read_table(spark, folder, "subscriptions").count() == before + sign * done


def test_event_type_job_stores_the_new_type(spark, tmp_path):
    # A made-up administrator key and request.
    tables = {"api_keys": spark.createDataFrame([("key-1", "admin")], "api_key string, customer_id string"),
              "api_requests": spark.createDataFrame(
                  [(1, dt.datetime(2026, 7, 1), "key-1", "POST", "/events", '{"EventType": "Returns"}')],
                  "request_id long, received_at timestamp, api_key string, http_method string, resource_path string, "
                  "body string"),
              "event_types": read_table(spark, data_dir("sf0.001"), "event_types")}
    for name, table in tables.items():
        write_table(table, str(tmp_path / "in"), name)
    (outcome,) = jobs.register_event_types(spark, str(tmp_path / "in"), str(tmp_path / "out")).collect()
    stored = read_table(spark, str(tmp_path / "out"), "event_types")
    assert outcome.http_status == 200 and stored.count() == tables["event_types"].count() + 1
    assert stored.where("event_type = 'Returns'").first().event_topic_name == "Returns_change"


def test_tracking_job_stores_ledger_and_errors(spark, tmp_path):
    got = jobs.tracking_events(spark, data_dir("sf0.001"), str(tmp_path))
    reasons = sorted((r.id, e) for r in got.where("delivery_status = 'Error'").collect() for e in r.errors)
    stored = spark.read.parquet(str(tmp_path / "errors"))
    assert reasons and sorted((r.id, r.reason) for r in stored.collect()) == reasons
    assert TR.read_ledger(spark, str(tmp_path / "ledger")).where("inserted_at is null").count() == 0


def test_state_log_keeps_every_step(spark, tmp_path):
    final = jobs.process_state_log(spark, data_dir("sf0.001"), str(tmp_path))
    log = read_table(spark, str(tmp_path), "states")
    assert log.where("step = 0").count() == final.count()
    assert log.where("state = 'Processed' and step = 2").count() == final.where(
        "final_state = 'Processed' and ledger_id is not null").count() > 0


def test_sorted_rows_lie_in_order(spark, tmp_path):
    n = jobs.sorted_feed_rows(spark, data_dir("sf0.01"), str(tmp_path)).count()
    parts = sorted((tmp_path / "sorted_feed_rows.parquet").glob("part-*"))
    positions = [p for part in parts for p in pq.read_table(part)["position"].to_pylist()]
    assert positions == list(range(1, n + 1))
