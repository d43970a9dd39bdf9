"""Record validation and decoding against a plain-Python statement of the
rules, on the stored topic and on hand-made records."""

import json
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from cartwheel.operators import points
from cartwheel.plans import wire
from cartwheel.sources import topic
from tests import wire_model

# Hand-made wire records (made up for the test), covering each rule.
VIEW = {"user_id": "u000001", "session_id": "session_000001_4821", "campaign_code": None,
        "action_type": "view", "product_id": "p004", "category": "Home & Kitchen",
        "timestamp": "2024-10-29T09:03:00Z"}
BUY = {"user_id": "u000002", "session_id": "session_000002_1077", "campaign_code": "CAM003",
       "action_type": "purchase", "product_id": "p002", "category": "Books", "quantity": 2,
       "total_price": 39.98, "payment_method_id": "pm_visa", "timestamp": "2024-10-29T09:17:00Z"}


def enc(obj):
    return json.dumps(obj).encode("utf-8")


CASES = [
    (enc(VIEW), None),
    (enc(BUY), None),
    (enc({**VIEW, "quantity": 3}), None),
    (enc({**VIEW, "action_type": "wishlist"}), None),
    (enc({**VIEW, "action_type": "Purchase"}), None),
    (b"{oops", "bad_json"),
    (b"", "bad_json"),
    (None, "bad_json"),
    (b"null", "bad_json"),
    (b"[]", "bad_json"),
    (b"<html>502 Bad Gateway</html>", "bad_json"),
    (b"   ", "bad_json"),
    (enc(VIEW) + b" trailing", "bad_json"),
    (enc(VIEW) + enc(VIEW), "bad_json"),
    (b"\xef\xbb\xbf" + enc(VIEW), "bad_json"),
    (enc(VIEW).replace(b"u000001", b"u\xfc00001"), "bad_json"),
    (enc({k: v for k, v in VIEW.items() if k != "campaign_code"}), "missing_key"),
    (enc({k: v for k, v in BUY.items() if k != "quantity"}), "missing_key"),
    (enc({**VIEW, "timestamp": "2024-10-29T09:03:00.123Z"}), "bad_timestamp"),
    (enc({**VIEW, "timestamp": "2024-10-29T09:03:00+02:00"}), "bad_timestamp"),
    (enc({**VIEW, "timestamp": 1729067953}), "bad_timestamp"),
    (enc({**VIEW, "timestamp": "2024-02-30T09:03:00Z"}), "bad_timestamp"),
    (enc({**VIEW, "timestamp": None}), "bad_timestamp"),
    (enc({**BUY, "quantity": "two"}), "bad_type"),
    (enc({**BUY, "quantity": 2.0}), "bad_type"),
    (enc({**BUY, "total_price": "39.98"}), "bad_type"),
    (enc({**VIEW, "user_id": 7}), "bad_type"),
    (enc({**BUY, "quantity": None, "total_price": None}), None),
    (enc({**BUY, "total_price": 10.005}), None),
    (enc({**VIEW, "client": {"agent": "x" * 3000}}), None),
]


def test_hand_made_records(spark):
    df = spark.createDataFrame([(i, 0, v) for i, (v, _) in enumerate(CASES)],
                               "offset long, partition int, value binary")
    got = {r.offset: r.reason for r in points.validate_records(df).collect()}
    for i, (value, want) in enumerate(CASES):
        assert wire_model.reason(value) == want, value
        assert got[i] == want, (value, got[i])


def test_decoding_keeps_purchase_fields_on_purchases_only(spark):
    rows = [(0, 0, enc({**VIEW, "quantity": 3})), (1, 0, enc({**BUY, "total_price": 10.005}))]
    df = spark.createDataFrame(rows, "offset long, partition int, value binary")
    out = {r.offset: r for r in points.decode_events(df).collect()}
    assert out[0].quantity is None and out[0].total_price is None
    assert out[1].quantity == 2 and out[1].total_price == Decimal("10.01")
    assert out[1].payment_method_id == "pm_visa"


def test_stored_topic_matches_model(spark, tables_dir):
    df = wire.topic_records(spark, tables_dir)
    judged = points.judged_records(df).select("partition", "offset", "value", "reason").collect()
    assert judged
    for r in judged:
        assert wire_model.reason(r.value) == r.reason, bytes(r.value or b"")[:200]


def test_decoded_values_match_model(spark, tables_dir):
    df = wire.topic_records(spark, tables_dir)
    decoded = {(r.partition, r.offset): r.asDict() for r in points.decode_events(df).collect()}
    raw = {(r.partition, r.offset): r.value for r in df.collect()}
    assert decoded
    for key, row in decoded.items():
        want = wire_model.decode(raw[key])
        for col, value in want.items():
            assert row[col] == value, (key, col, row[col], value)


def test_odd_tables(spark):
    import os
    root = os.environ["TEST_DATA_DIR"]
    df = spark.read.parquet(os.path.join(root, "odd", "topic_records.parquet"))
    for r in points.judged_records(df).select("value", "reason").collect():
        assert wire_model.reason(r.value) == r.reason


def test_points_round_trip(spark, tables_dir):
    decoded = wire.decode_events(spark, tables_dir)
    flat = wire.points_to_events(spark, tables_dir)
    cols = ["partition", "offset", "user_id", "session_id", "product_id", "event_type",
            "event_timestamp", "payment_method_id", "quantity", "total_price", "category"]
    a = decoded.withColumn("campaign_code", F.nullif("campaign_code", F.lit("")))
    a = a.withColumn("user_id", F.nullif("user_id", F.lit("")))
    a = a.withColumn("category", F.nullif("category", F.lit("")))
    a = a.withColumn("event_type", F.nullif("event_type", F.lit("")))
    a = a.withColumn("payment_method_id", F.nullif("payment_method_id", F.lit("")))
    assert a.select(*cols, "campaign_code").exceptAll(flat.select(*cols, "campaign_code")).count() == 0
    assert flat.count() == decoded.count()


def test_tags_leave_out_empty_values(spark, tables_dir):
    pts = wire.to_points(spark, tables_dir)
    bad = pts.where(F.exists(F.map_values("tags"), lambda v: v.isNull() | (v == "")))
    assert bad.count() == 0
    views = pts.where(F.col("tags")["action_type"] != "purchase")
    assert views.where(F.col("tags")["payment_method_id"].isNotNull()).count() == 0


def test_line_protocol_escaping(spark):
    # Made-up point with characters that need escaping.
    row = [(0, 0, "ecommerce_transactions", {"category": "Home & Kitchen", "user_id": "u=1,x"},
            ("s\"1", "p\\2", 3, Decimal("5.50")), 1_700_000_000)]
    df = spark.createDataFrame(
        row, "partition int, offset long, measurement string, tags map<string,string>, "
             "fields struct<session_id:string,product_id:string,quantity:int,"
             "total_price:decimal(12,2)>, secs long")
    df = df.withColumn("time", F.timestamp_seconds("secs")).drop("secs")
    line = points.line_protocol(df).collect()[0].line
    assert line == ('ecommerce_transactions,category=Home\\ &\\ Kitchen,user_id=u\\=1\\,x '
                    'product_id="p\\\\2",quantity=3i,session_id="s\\"1",total_price=5.50 '
                    '1700000000000000000')


def test_publish_round_trip(spark, tables_dir):
    events = spark.read.parquet(f"{tables_dir}/customer_events.parquet")
    recs = points.encode_records(events).withColumn("partition", F.lit(0)).withColumnRenamed(
        "event_id", "offset")
    assert points.validate_records(recs).where("reason IS NOT NULL").count() == 0
    back = points.decode_events(recs).withColumnRenamed("offset", "event_id")
    purchase = F.coalesce(F.col("event_type") == "purchase", F.lit(False))
    want = events.select(
        "event_id", "user_id", "session_id", "campaign_code", "event_type", "product_id",
        "category", "event_timestamp",
        *[F.when(purchase, F.col(c)).alias(c) for c in ["quantity", "total_price",
                                                        "payment_method_id"]])
    assert back.select(*want.columns).exceptAll(want).count() == 0
    assert back.count() == events.count()


@pytest.mark.parametrize("reason", ["bad_json", "missing_key", "bad_timestamp"])
def test_rejection_summary_counts(spark, tables_dir, reason):
    summary = {r.reason: r for r in wire.rejection_summary(spark, tables_dir).collect()}
    judged = wire.validate_topic_records(spark, tables_dir)
    assert summary[reason].records == judged.where(F.col("reason") == reason).count()


def test_id_formats(spark):
    from cartwheel.functions.derived import format_session_id, format_user_id
    row = spark.range(1).select(format_user_id(F.lit(7)).alias("u"),
                                format_session_id(F.lit(7), F.lit(1234)).alias("s"),
                                format_user_id(F.lit(1234567)).alias("long")).collect()[0]
    assert (row.u, row.s, row.long) == ("u000007", "session_000007_1234", "u1234567")


def test_read_event_lines(spark, scratch):
    import os
    # Made-up landed feed file with a blank separator line.
    path = os.path.join(scratch, "app-00.jsonl")
    with open(path, "w") as fh:
        fh.write('{"a": 1}\n\n{"b": 2}\n')
    from cartwheel.sources.topic import read_event_lines
    from cartwheel.streaming.relay import drop_blank_lines
    lines = read_event_lines(spark, scratch)
    assert drop_blank_lines(lines).count() == 2
    assert lines.where(F.col("feed_file").endswith("app-00.jsonl")).count() == 3


def test_large_feed_files_are_split_over_tasks(spark, tmp_path):
    from cartwheel.sources.topic import read_event_lines
    landing = tmp_path / "landing"
    landing.mkdir()
    # Made-up feed files; the second holds bytes that aren't UTF-8.
    (landing / "small.jsonl").write_bytes(b"\xef\xbb\xbf{}\r\n\n x\xff\rhalf")
    lines = [b'{"n": %d}\xff' % i if i % 5 else b"" for i in range(20_000)]
    (landing / "large file+%20.jsonl").write_bytes(b"".join(line + (b"\n", b"\r\n", b"\n")[i % 3] for i, line in enumerate(lines)))
    expected = sorted([("small.jsonl", x) for x in (b"\xef\xbb\xbf{}", b"", b" x\xff", b"half")] + [("large file+%20.jsonl", x) for x in lines])
    # Spark refuses to read files beyond the second size whole.
    settings = {"spark.sql.files.maxPartitionBytes": "50000", "spark.sql.sources.binaryFile.maxLength": "1000"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        split = read_event_lines(spark, str(landing), whole_file_bytes=1000)
        assert split.where(F.col("feed_file").contains("large")).select(F.spark_partition_id()).distinct().count() > 3
        stream = read_event_lines(spark, str(landing), streaming=True, whole_file_bytes=1000)
        stream.writeStream.option("checkpointLocation", f"{tmp_path}/checkpoint").trigger(availableNow=True).start(f"{tmp_path}/lines").awaitTermination()
        for result in (split, spark.read.parquet(f"{tmp_path}/lines")):
            assert sorted((r.feed_file.rsplit("/", 1)[1], bytes(r.value)) for r in result.collect()) == expected
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)


def test_records_of_one_large_file_are_parsed_by_all_tasks(spark, scratch):
    name = "spark.sql.files.maxPartitionBytes"
    before = spark.conf.get(name)
    spark.range(0, 8000, 1, 1).write.parquet(f"{scratch}/landed")
    try:
        # The file is cut into many partitions, but its only row group is in one of them.
        spark.conf.set(name, "1000")
        landed = spark.read.parquet(f"{scratch}/landed")
        assert landed.rdd.getNumPartitions() >= 4
        spread = topic.spread_for_parsing(landed, 4)
        tasks = spread.groupBy(F.spark_partition_id()).count().collect()
        assert len(tasks) >= 4 and max(row["count"] for row in tasks) <= 2500
        assert sorted(row.id for row in spread.collect()) == list(range(8000))
    finally:
        spark.conf.set(name, before)


def test_last_value_of_a_repeated_key_counts(spark):
    # Made-up records.
    good = ('{"user_id": "u000000001", "session_id": "session_000000001_1001", "campaign_code": null, "action_type": "view", '
            '"product_id": "p00000001", "category": "Toys", "timestamp": "2024-10-05T10:00:00Z"%s}')
    values = [good % "", good % ', "user_id": "u000000002"', good % ', "timestamp": "no time"']
    records = spark.createDataFrame([(0, i, bytearray(v.encode())) for i, v in enumerate(values)], "partition int, offset bigint, value binary")
    judged = points.judged_records(records)
    assert [r.reason for r in judged.orderBy("offset").collect()] == [wire_model.reason(v.encode()) for v in values]
    assert [r.user_id for r in points.decode_valid(judged).orderBy("offset").collect()] == ["u000000001", "u000000002"]


def test_late_arrivals_by_run_brute_force(spark, tables_dir):
    from collections import defaultdict
    from datetime import datetime, timedelta, timezone
    got = {r.run_date: r for r in wire.late_arrivals_by_run(spark, tables_dir).collect()}
    want = defaultdict(lambda: [0, 0, set(), None])
    for r in wire.topic_records(spark, tables_dir).collect():
        if wire_model.reason(r.value) is not None:
            continue
        ev = wire_model.decode(r.value)
        ts = ev["event_timestamp"].replace(tzinfo=timezone.utc)
        day = ts.date() if ts.time() == datetime.min.time() else ts.date() + timedelta(days=1)
        runs_at = datetime(day.year, day.month, day.day, tzinfo=timezone.utc) + timedelta(hours=1)
        arrival = r.timestamp.replace(tzinfo=timezone.utc)
        w = want[day]
        w[0] += 1
        if arrival > runs_at:
            w[1] += 1
            if ev["session_id"] is not None:
                w[2].add(ev["session_id"])
            if ev["event_type"] == "purchase" and ev["total_price"] is not None:
                w[3] = (w[3] or 0) + ev["total_price"]
    assert set(got) == set(want)
    assert sum(w[1] for w in want.values()) > 0
    for day, (records, late, sessions, revenue) in want.items():
        row = got[day]
        assert (row.records, row.late_records, row.late_sessions) == (records, late, len(sessions))
        assert row.late_revenue == revenue


def test_line_total_and_write_all(spark, scratch):
    from cartwheel.functions.derived import line_total
    from cartwheel.sources.sinks import write_all
    row = spark.range(1).select(line_total(F.lit(3), F.lit(Decimal("19.99"))).alias("t")).collect()[0]
    assert row.t == Decimal("59.97")
    seen = []
    df = spark.range(5).withColumnRenamed("id", "n")
    written = write_all(df, f"{scratch}/first", [lambda w: seen.append(w.count())])
    assert seen == [5] and written.count() == 5
