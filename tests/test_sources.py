import datetime as dt

from sessionflow.plans import ingest
from sessionflow.schemas import END_OF_INPUT
from sessionflow.sources.messages import kafka_to_envelope

KAFKA = ("key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp, "
         "timestampType int, headers array<struct<key:string,value:binary>>")


def test_kafka_records_become_envelopes(spark):
    t = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up records: one with a key and a ts header, one without either.
    body = (b'{"ride_id":"r1","point_idx":1,"latitude":1.0,"longitude":2.0,"timestamp":"2024-01-01T00:00:00Z",'
            b'"meter_reading":0.5,"meter_increment":0.5,"ride_status":"enroute","passenger_count":1}')
    rows = [
        (b"m-1", body, "rides", 3, 7, t, 0, [("ts", b"2024-01-01T00:00:00Z")]),
        (None, b"not json", "rides", 0, 8, t, 0, []),
        (END_OF_INPUT.encode(), None, "rides", 0, 9, t, 0, []),
    ]
    env = kafka_to_envelope(spark.createDataFrame(rows, KAFKA)).collect()
    assert [r["message_id"] for r in env] == ["rides/3/7", "rides/0/8", END_OF_INPUT]
    assert env[0]["arrival_seq"] == (7 << 16) | 3 and env[1]["arrival_seq"] == 8 << 16
    assert env[0]["attr_ts"] == "2024-01-01T00:00:00Z" and env[1]["attr_ts"] is None
    decoded = {r["message_id"]: r["reason"] for r in ingest.decode_messages(
        kafka_to_envelope(spark.createDataFrame(rows[:2], KAFKA))).collect()}
    assert decoded == {"rides/3/7": None, "rides/0/8": "malformed"}
