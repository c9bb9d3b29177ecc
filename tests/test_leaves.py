"""The census of JSON leaves on made-up documents."""

from fleetlog.operators import leaves
from tests.logs import at


def test_leaves_of_every_kind_of_document(spark, monkeypatch):
    monkeypatch.setattr(leaves, "MAX_HELD_PATHS", 3)  # paths are handed on several times
    texts = [
        '{"a": {"b": [1, "x", {}, [true], {"c": null}]}, "A": 1e999}',
        ' {"a": 1, "a": {"b": [2, 3]}, "a.b": []}\n',  # the last value of a repeated key counts
        "{}",
        '{"": {"k": "\\ud800"}, "\\ud800": 1, "\\u00e9": false}',
        '{"long": ' + "9" * 5000 + "}",
        # No complete objects:
        None, "", "[1]", "7", "null", '{"a": 1} x', '{"a": 1}{}', '{"a": NaN}', '{"a": 1', "{'a': 1}", '{"a": ' * 100_000,
    ]
    rows = [("t", at(minute), text) for minute, text in enumerate(texts)]
    documents = spark.createDataFrame(rows, "topic string, timestamp timestamp, document string")
    found = leaves.leaf_census(documents.repartition(2))
    got = {(r.path, r.type): (r.records, r.leaves) for r in found.collect()}
    assert got == {
        ("a.b[]", "number"): (2, 3), ("a.b[]", "string"): (1, 1), ("a.b[]", "object"): (1, 1),
        ("a.b[][]", "boolean"): (1, 1), ("a.b[].c", "null"): (1, 1), ("A", "number"): (1, 1), ("a.b", "array"): (1, 1),
        ("", "object"): (1, 1), (".k", "string"): (1, 1), ("?", "number"): (1, 1), ("é", "boolean"): (1, 1),
        ("long", "number"): (1, 1),
    }
    span = found.where("path = 'a.b[]' AND type = 'number'").selectExpr("unix_seconds(last_seen) - unix_seconds(first_seen)")
    assert span.first()[0] == 60
    assert leaves.leaf_census(documents.limit(0)).count() == 0
