"""Key vectors: day hash, salt, label, digests, epoch text and row keys."""

import datetime as dt

from pyspark.sql import functions as F

from fleetlog.functions.keys import SALT_LABELS, date_label, day_hash, digest8, row_key, salt_label, signed_salt, unsigned_salt
from fleetlog.functions.times import day_label, epoch_seconds, epoch_text, hour_label, parse_utc_time


def java_hash(text: str) -> int:
    h = 0
    for ch in text:
        h = (31 * h + ord(ch)) & 0xFFFFFFFF
    return h - (1 << 32) if h >= (1 << 31) else h


def test_day_hash_matches_java_string_hash_for_every_day(spark):
    days = spark.sql("SELECT explode(sequence(DATE'2018-01-01', DATE'2030-12-31')) AS d")
    rows = days.select(F.date_format("d", "yyyy-MM-dd").alias("t"), day_hash(F.col("d")).alias("h")).collect()
    assert len(rows) == 4748
    assert all(r.h == java_hash(r.t) for r in rows)


def test_salt_vectors(spark):
    df = spark.createDataFrame([(dt.date(2020, 4, 1),), (dt.date(2020, 4, 28),), (dt.date(2024, 1, 1),), (dt.date(2024, 1, 3),), (dt.date(2024, 1, 4),)], "d date")
    h = day_hash(F.col("d"))
    got = [tuple(r) for r in df.select(h, signed_salt(h), date_label(F.col("d")), unsigned_salt(h)).collect()]
    assert got == [
        (131700313, 13, "013|", 13),
        (131700382, 22, "022|", 22),
        (-613341632, -2, "0-2|", 28),
        (-613341630, 0, "000|", 0),
        (-613341629, -29, "0error|", 1),
    ]


def test_every_salt_label(spark):
    df = spark.range(-29, 30).select(F.col("id").cast("int").alias("s"))
    got = {r.s: r.l for r in df.select("s", salt_label(F.col("s")).alias("l")).collect()}
    assert got[0] == "000|" and got[9] == "009|" and got[10] == "010|" and got[29] == "029|"
    assert got[-1] == "0-1|" and got[-9] == "0-9|" and got[-10] == "0error|" and got[-29] == "0error|"
    assert len(SALT_LABELS) == 59


def test_digests_and_row_key(spark):
    df = spark.createDataFrame([("33", "collection", "2020-04-01 14:01:23", "sn")], "b string, i string, t string, c string")
    ts = parse_utc_time(F.col("t"))
    r = df.select(
        digest8(F.concat("b", "i")).alias("e"),
        digest8(F.col("c")).alias("c"),
        digest8(F.lit("温度")).alias("w"),
        row_key(F.col("b"), F.col("i"), ts, F.col("c")).alias("k"),
        epoch_seconds(ts).alias("s"),
        day_label(ts).alias("dl"),
        hour_label(ts).alias("hl"),
    ).first()
    assert (r.e, r.c, r.w) == ("6ad48ce3", "afbe94cd", "c9bf0b88")
    assert r.k == "013|6ad48ce31585749683afbe94cd"
    assert r.s == 1585749683 and r.dl == "20200401" and r.hl == "2020-04-01-14"


def test_time_parsing_is_strict_and_zone_free(spark):
    spark.conf.set("spark.sql.session.timeZone", "Asia/Shanghai")
    try:
        df = spark.createDataFrame(
            [("2020-04-01 14:01:23.456",), ("2020-02-30 00:00:00",), ("2020-4-1 14:01:23",), ("null",), ("",), (None,), ("1995-01-01 00:00:00",)],
            "t string",
        )
        got = [r.s for r in df.select(epoch_seconds(parse_utc_time(F.col("t"))).alias("s")).collect()]
        texts = [r.x for r in df.select(epoch_text(epoch_seconds(parse_utc_time(F.col("t")))).alias("x")).collect()]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert got == [1585749683, None, None, None, None, None, 788918400]
    assert texts[-1] == "0788918400"


def test_row_key_parts_read_back(spark):
    from fleetlog.functions.keys import row_key_prefix, row_key_seconds

    df = spark.createDataFrame([("0error|6ad48ce31585749683afbe94cd",), ("013|6ad48ce30788918400afbe94cd",)], "k string")
    got = [tuple(r) for r in df.select(row_key_prefix(F.col("k")), row_key_seconds(F.col("k"))).collect()]
    assert got == [("0error|6ad48ce3", 1585749683), ("013|6ad48ce3", 788918400)]


def test_unsigned_labels_never_show_errors(spark):
    df = spark.sql("SELECT explode(sequence(DATE'2024-01-01', DATE'2024-12-31')) AS d")
    labels = {r.l for r in df.select(date_label(F.col("d"), signed=False).alias("l")).collect()}
    assert labels <= {f"{n:03d}|" for n in range(30)}
    signed = {r.l for r in df.select(date_label(F.col("d")).alias("l")).collect()}
    assert "0error|" in signed
