"""Request checks, the backfill calendar and scalar helpers."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from shapetally import schemas
from shapetally.functions import scalar
from shapetally.jobs import parse_request
from shapetally.operators.calendar import step_calendar, step_day_pairs
from shapetally.plans import requests
from shapetally.sources.jdbc import partition_predicates
from shapetally.sources.sql import parameterized_query

T0 = dt.datetime(2021, 11, 14, 4, 0)


def _request(spark, rows):
    return spark.createDataFrame(rows, schemas.PULL_REQUEST)


def test_validation_reasons(spark):
    # Made-up requests, most of them deliberately malformed.
    rows = [
        ("m1", T0, "Date", ("2021-11-13", "1")),
        ("m1", T0, "Date", ("2021-11-13", "1")),  # redelivered copy
        ("m2", T0, "Date", ("2022-5-10", "2")),  # no zero padding: valid
        ("m3", T0, "Date", None),
        ("m4", T0, "Date", (None, None)),
        ("m5", T0, "Date", (None, "1")),
        ("m6", T0, "Date", ("2021-11-13", "3")),
        ("m7", T0, "Date", ("2021-11-13", "x")),
        ("m8", T0, "Date", ("2022-02-30", "1")),
        ("m9", T0, "Date", ("", "1")),
        ("m10", T0, "Date", ("2021-11-13 10:00:00", "1")),
        ("m11", T0, "Date", ("13-11-2021", "2")),
        ("m12", T0, "Date", (" 2021-11-13", "1")),
        ("m13", T0, "Date", ("2021-11-13", "")),
        ("m14", T0, "Date", ("2021-13-01", "2")),
    ]
    out = {r["message_id"]: r for r in requests.request_validation(_request(spark, rows)).collect()}
    assert len(out) == 14
    assert (out["m1"]["request_day"], out["m1"]["step"], out["m1"]["reason"]) == (dt.date(2021, 11, 13), 1, None)
    assert (out["m2"]["request_day"], out["m2"]["step"]) == (dt.date(2022, 5, 10), 2)
    expected = {
        "m3": "no_attributes",
        "m4": "no_attributes",
        "m5": "missing_attribute",
        "m6": "invalid_step",
        "m7": "invalid_step",
        "m8": "invalid_date",
        "m9": "invalid_date",
        "m10": "invalid_date",
        "m11": "invalid_date",
        "m12": "invalid_date",
        "m13": "invalid_step",
        "m14": "invalid_date",
    }
    for message, reason in expected.items():
        assert out[message]["reason"] == reason, message
        assert out[message]["request_day"] is None and out[message]["step"] is None


def test_queue_state_counts_deliveries(spark):
    rows = [
        ("m1", T0, "Date", ("2021-11-13", "1")),
        ("m1", T0, "Date", ("2021-11-13", "1")),
        ("m2", T0 + dt.timedelta(days=3), "Date", ("2021-11-13", "1")),
        ("m3", T0, "Date", ("2021-11-13", "3")),
    ]
    out = requests.request_queue_state(_request(spark, rows)).collect()
    assert len(out) == 1
    row = out[0]
    assert (row["messages"], row["deliveries"]) == (2, 3)
    assert row["last_publish"] - row["first_publish"] == dt.timedelta(days=3)


def test_map_attributes_are_read_too(spark):
    frame = spark.createDataFrame(
        [("m1", T0, "Date", {"_date": "2021-11-13", "step": "2"}), ("m2", T0, "Date", {})],
        "message_id string, publish_time timestamp_ntz, data string, attributes map<string,string>",
    )
    out = {r["message_id"]: r for r in requests.request_validation(frame).collect()}
    assert out["m1"]["step"] == 2 and out["m2"]["reason"] == "no_attributes"


def test_parse_request_raises_on_bad_input():
    assert parse_request("2022-5-10", "2") == (dt.date(2022, 5, 10), 2)
    for day, step in [("2021-11-13", "3"), ("2021-11-13", "x"), ("2022-02-30", "1"), ("2021-11-13T00:00", "1")]:
        with pytest.raises(ValueError):
            parse_request(day, step)


def test_step_calendar(spark):
    ranges = spark.createDataFrame(
        [
            (1, 1, "2021-10-01", "2021-10-03"),
            (2, 2, "2021-10-3", "2021-10-4 "),  # unpadded, trailing blank
            (3, 1, "2021-10-05", "2021-10-04"),  # reversed
            (4, 1, "2021-02-30", "2021-03-01"),  # impossible
            (5, None, "2021-10-01", "2021-10-02"),  # no step
            (6, 3, "2021-10-01", "2021-10-01"),  # other step kept
            (7, 1, "2021-10-02", None),  # open end
            (8, 1, "2021-10-02", "2021-10-02"),  # overlaps range 1
        ],
        schemas.BACKFILL_RANGE,
    )
    cal = step_calendar(ranges)
    got = sorted((r["range_id"], r["step"], r["day"].isoformat()) for r in cal.collect())
    assert got == [
        (1, 1, "2021-10-01"),
        (1, 1, "2021-10-02"),
        (1, 1, "2021-10-03"),
        (2, 2, "2021-10-03"),
        (2, 2, "2021-10-04"),
        (6, 3, "2021-10-01"),
        (8, 1, "2021-10-02"),
    ]
    pairs = sorted((r["day"].isoformat(), r["step"]) for r in step_day_pairs(cal).collect())
    assert pairs == [("2021-10-01", 1), ("2021-10-02", 1), ("2021-10-03", 1), ("2021-10-03", 2), ("2021-10-04", 2)]


def test_scalar_helpers(spark):
    row = spark.createDataFrame(
        [(dt.datetime(2021, 11, 14, 3, 29, 59, 999999), 1.005, 0)],
        "ts timestamp_ntz, v double, z long",
    ).select(
        scalar.reporting_date("ts").alias("day"),
        scalar.format_day(F.lit(dt.date(2022, 5, 1))).alias("text"),
        scalar.zero_to_null("z").alias("z"),
        scalar.fixed_point("v").alias("fp"),
        scalar.composite_key(F.lit(1), F.lit(None), F.lit("box")).alias("key"),
        *[c.alias(n) for c, n in zip(scalar.key_fingerprint(F.lit("abc")), ["hi", "lo"])],
    ).first()
    assert row["day"] == dt.date(2021, 11, 13)
    assert row["text"] == "2022-05-01"
    assert row["z"] is None
    assert row["fp"] == 1004999  # floor of a double, as documented
    assert row["key"] == "1box"
    # md5("abc") = 900150983cd24fb0 d6963f7d28e17f72
    assert row["hi"] == int("900150983cd24fb0", 16) - (1 << 64)
    assert row["lo"] == int("d6963f7d28e17f72", 16) - (1 << 64)


def test_partition_predicates_cover_every_value():
    preds = partition_predicates("id", 0, 100, 4)
    assert len(preds) == 4
    values = [None, -5, 0, 24, 25, 50, 99, 100, 1000]

    def holds(pred, v):
        if v is None:
            return "IS NULL" in pred
        env = pred.replace("id", str(v)).replace(" AND ", " and ").replace(" OR ", " or ")
        env = env.replace(f"{v} IS NULL", "False")
        return eval(env)

    for v in values:
        assert sum(holds(p, v) for p in preds) == 1, v
    assert partition_predicates("id", 5, 5, 4) == ["1=1"]


def test_parameterized_query_binds_values(spark):
    frame = spark.createDataFrame([(1, "a"), (2, "b")], "id long, name string")
    out = parameterized_query(
        spark, "SELECT name FROM things WHERE id = :wanted", {"wanted": 2}, views={"things": frame}
    )
    assert [r["name"] for r in out.collect()] == ["b"]
    assert parameterized_query(spark, "SELECT 1 AS one").first()["one"] == 1


def test_request_lateness(spark):
    rows = [
        ("m1", T0, "Date", ("2021-11-13", "1")),
        ("m1", T0, "Date", ("2021-11-13", "1")),
        ("m2", T0 + dt.timedelta(days=9), "Date", ("2021-11-13", "2")),
        ("m3", T0, "Date", ("2021-11-13", "3")),
    ]
    out = {r["message_id"]: r["days_late"] for r in requests.request_lateness(_request(spark, rows)).collect()}
    assert out == {"m1": 1, "m2": 10}
