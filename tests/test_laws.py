"""Round trips and laws of the storage, reshaping and sampling jobs."""

import math
import unicodedata

import pytest
from pyspark.sql import functions as F

from cargolens import jobs
from cargolens.plans import feed_reports as R
from cargolens.plans import parties as P
from cargolens.plans import storage as ST
from cargolens.functions.feed import FEED_COLUMNS
from cargolens.tables import read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def odd(spark):
    return data_dir("odd")


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


def test_delimited_round_trip_is_exact(spark, odd, tmp_path):
    feed = read_table(spark, odd, "feed_rows")
    back = ST.delimited_export(spark, feed, str(tmp_path / "csv"))
    cols = back.columns
    assert _rows(back, cols) == _rows(feed, cols)


def test_delimited_round_trip_keeps_awkward_text(spark, tmp_path):
    # Made-up values for the test: quotes, separators, line breaks, padding, empty and null.
    vals = ['a,"b"', "line\nbreak", "  padded  ", "", None, "tab\there", "ünïcödé 中文", '""', "\r\n"]
    rows = [tuple(["f/prod-shipment-info-20260101T0000-p0-1-diff.csv000", i + 1] + [v] * 20) for i, v in enumerate(vals)]
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in FEED_COLUMNS)
    feed = spark.createDataFrame(rows, schema)
    back = ST.delimited_export(spark, feed, str(tmp_path / "csv"))
    assert _rows(back, back.columns) == _rows(feed, back.columns)


def test_partitioned_write_reads_back_everything(spark, odd, tmp_path):
    from cargolens.sources import columnar
    feed = read_table(spark, odd, "feed_rows")
    path = str(tmp_path / "pq")
    columnar.write_partitioned_feed(feed, path)
    whole = columnar.read_partitioned_feed(spark, path)
    want = columnar.with_partition_columns(feed)
    assert _rows(whole, want.columns) == _rows(want, want.columns)
    pruned = ST.partitioned_feed_write(spark, feed, str(tmp_path / "pq2"), "shipment-info", "2026-04-01", "2026-04-30")
    expect = want.where((F.col("kind") == "shipment-info") & F.col("file_date").between("2026-04-01", "2026-04-30"))
    assert pruned.count() == expect.count()


def test_long_form_pivots_back(spark, odd):
    feed = read_table(spark, odd, "feed_rows").dropDuplicates(["file_path", "line_no"])
    back = R.feed_wide_form(R.feed_long_form(feed))
    assert _rows(back, FEED_COLUMNS) == _rows(feed.where(
        F.greatest(*[F.col(c).isNotNull() for c in FEED_COLUMNS[2:]])), FEED_COLUMNS)


def test_sample_sizes_near_expectation_and_stable(spark):
    feed = read_table(spark, data_dir("sf0.01"), "feed_rows")
    a = R.sample_files(feed, 0.1, 7)
    b = R.sample_files(feed.repartition(5), 0.1, 7)
    assert _rows(a, a.columns) == _rows(b, b.columns)
    sizes = {r.kind: r.n for r in R.with_kind(feed).groupBy("kind").agg(F.count("*").alias("n")).collect()}
    got = {r.kind: r.n for r in a.groupBy("kind").agg(F.count("*").alias("n")).collect()}
    for k, n in sizes.items():
        assert abs(got.get(k, 0) - 0.1 * n) <= 4 * math.sqrt(0.09 * n) + 1


def test_order_parties_keeps_every_row(spark, odd):
    s, c = read_table(spark, odd, "shippers"), read_table(spark, odd, "consignees")
    assert P.order_parties(s, c).count() == s.count() + c.count()


def test_name_cleanup_rules(spark):
    # Made-up party names for the test.
    s = spark.createDataFrame([(1, "  straße\t\tcargo  ", "x", "ST", "123", "US"), (2, None, None, None, "", None),
                               (3, "a", "b", "c", "123456", "d")],
                              "order_no bigint, ship_name string, ship_city string, ship_state string, "
                              "ship_zip string, ship_country string")
    c = spark.createDataFrame([], "order_no bigint, con_name string, con_city string, con_state string, "
                                  "con_zip string, con_country string")
    out = {r.order_no: r for r in P.name_cleanup(s, c).collect()}
    assert out[1].name_clean == "STRASSE CARGO" and out[1].zip5 == "00123" and out[1].name_len == 13
    assert out[2].name_clean is None and out[2].zip5 == ""
    assert out[3].zip5 == "123456"


def test_unicode_fold_groups_compatible_names(spark):
    # Made-up shipper names for the test.
    s = spark.createDataFrame([(1, "STRASSE"), (2, "straße"), (3, "Ｓｔｒａｓｓｅ "), (4, "other")],
                              "order_no bigint, ship_name string")
    out = {r.folded: (r.variants, r.rows) for r in P.name_unicode_fold(s).collect()}
    assert out["strasse"] == (3, 3)
    assert P.fold_text("ＡＢＣ") == unicodedata.normalize("NFKC", "abc")


def test_remark_tokens_empty_remark_gives_one_null_row(spark):
    # Made-up remarks for the test.
    schema = ", ".join(f"{c} {'bigint' if c == 'line_no' else 'string'}" for c in FEED_COLUMNS)
    base = {c: None for c in FEED_COLUMNS}
    rows = []
    for i, rem in enumerate(["", "  hold  the\tline ", None]):
        r = dict(base, file_path="f", line_no=i, remarks=rem)
        rows.append(tuple(r[c] for c in FEED_COLUMNS))
    out = sorted((r.line_no, r.position, r.word) for r in R.remark_tokens(spark.createDataFrame(rows, schema)).collect())
    assert out == [(0, None, None), (1, 1, "hold"), (1, 2, "the"), (1, 3, "line")]


def test_customer_sets(spark, odd):
    out = jobs.customer_set_compare(spark, odd).collect()
    ids = {r.id for r in read_table(spark, odd, "customer_map").collect() if r.id is not None}
    assert {r.customer_id for r in out if r.in_map} == ids


def test_json_bodies(spark):
    # Made-up request bodies for the test, including malformed ones.
    req = spark.createDataFrame([
        (1, '{"EventType": "Milestone", "Endpoint": "https://h.example/x", "SharedSecret": "s", "Preference": "Change"}'),
        (2, '{"EventType": 17, "SharedSecret": 5}'), (3, '{"EventType": "Milest'), (4, '[1, 2]'),
        (5, '{"EventType": "Caf\\u00e9"}'), (6, None)], "request_id bigint, body string")
    out = {r.request_id: r for r in ST.json_records_io(spark, req).collect()}
    assert set(out) == {1, 2, 3, 4, 5}
    assert (out[1].event_type, out[1].shared_secret_present, out[1].malformed) == ("Milestone", True, False)
    assert (out[2].event_type, out[2].shared_secret_present, out[2].malformed) == (None, False, False)
    assert out[3].malformed and out[4].malformed and out[3].event_type is None
    assert out[5].event_type == "Café"


def test_ewm_daily_volume_matches_direct_formula(spark):
    d = data_dir("sf0.01")
    out = {(r.kind, r.day): (r.rows, r.ewm) for r in jobs.ewm_daily_volume(spark, d).collect()}
    series = {}
    for (k, day), (n, _) in sorted(out.items()):
        series.setdefault(k, []).append((day, n))
    for k, s in series.items():
        counts = [n for _, n in s]
        for t, (day, n) in enumerate(s):
            w = [(0.7 ** i) for i in range(t + 1)]
            want = sum(wi * counts[t - i] for i, wi in enumerate(w)) / sum(w)
            assert out[(k, day)][1] == pytest.approx(want)


def test_dedup_flags_one_kept_row_per_event(spark):
    d = data_dir("odd")
    rows = jobs.dedup_change_records(spark, d).collect()
    ch = read_table(spark, d, "milestone_changes")
    assert len(rows) == ch.count()
    kept = [r for r in rows if r.keep]
    assert len(kept) == ch.select("event_id").distinct().count()
    counts = {r.event_id: r.c for r in ch.groupBy("event_id").agg(F.count("*").alias("c")).collect()}
    assert all(r.copies == counts[r.event_id] for r in rows)
    first_uuid = {}
    for r in sorted(kept, key=lambda r: (r.seq_nbr, r.event_id)):
        if r.uuid is not None:
            assert r.uuid_repeat == (r.uuid in first_uuid)
            first_uuid.setdefault(r.uuid, r.event_id)


def test_orc_and_sorted_writes_round_trip(spark, tmp_path):
    from cargolens.sources import columnar
    feed = read_table(spark, data_dir("sf0.001"), "feed_rows")
    feed.write.orc(str(tmp_path / "orc"))
    assert columnar.read_orc(spark, str(tmp_path / "orc")).count() == feed.count()
    R.write_sorted_feed(feed, str(tmp_path / "sorted"))
    back = spark.read.parquet(str(tmp_path / "sorted"))
    assert _rows(back, FEED_COLUMNS) == _rows(feed, FEED_COLUMNS)
