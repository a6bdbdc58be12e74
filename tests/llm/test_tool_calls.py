import json

from lodgestar.llm.tool_calls import canonical, fits_schema, format_chats

# The chats below are made up for the tests.
SCHEMA = ("conv_id bigint, turn int, role string, text string, "
          "calls array<struct<id: string, name: string, arguments: string>>, call_id string, line string")
TOOLS = {"add": {"type": "object", "required": ["a"], "properties": {"a": {"type": "integer"}, "b": {"type": "array", "items": {"type": "number"}}}}}


def lines(spark, rows):
    frame = spark.createDataFrame([(*row, "a column of its own") for row in rows], SCHEMA)
    return sorted(format_chats(frame, TOOLS).collect(), key=lambda r: tuple((x is None, x) for x in r[:4]))


def test_results_join_their_calls_in_order_of_use(spark):
    uses = '{"a": {"$result": "%s"}}'
    rows = [(1, 0, "user", "2+2?", None, None),
            (1, 1, "assistant", None, [("c", "add", uses % "b"), ("b", "add", uses % "a"), ("a", "add", '{ "b" :[1.5], "a": 2}')], None),
            (1, 2, "tool", "third", None, "c"), (1, 3, "tool", "first", None, "a"), (1, 4, "tool", "second", None, "b")]
    found = lines(spark, rows)
    assert [(r.call_id, r.status) for r in found] == [(None, "message"), ("a", "ok"), ("b", "ok"), ("c", "ok")]
    assert found[1].line == '{"arguments":{"a":2,"b":[1.5]},"id":"a","name":"add","result":"first","role":"assistant"}'


def test_faults_are_named(spark):
    rows = [(1, 0, "assistant", "é", [("x", "add", '{"a": "1"}'), ("y", "nope", "{}"), ("z", "add", "{broken"),
                                      ("open", "add", '{"a": 1}'), ("p", "add", '{"a": {"$result": "q"}}'),
                                      ("q", "add", '{"a": {"$result": "p"}}'), ("x", "add", '{"a": 5}')], None),
            (1, 1, "tool", "lost", None, "unasked"), (2, 0, None, None, [], None), (None, None, "user", "no id", None, None),
            (2, 1, "tool", "no call id", None, None), (2, 2, "user", "", None, None), (2, 2, "user", "", None, None)]
    found = lines(spark, rows)
    status = sorted((r.call_id, r.status) for r in found if r.call_id)
    assert status == [("open", "unanswered"), ("p", "circular"), ("q", "circular"), ("unasked", "no_call"),
                      ("x", "bad_arguments"), ("x", "unanswered"), ("y", "unknown_tool"), ("z", "bad_arguments")]
    assert sum(r.status == "message" for r in found) == 5
    assert all(canonical(json.loads(r.line)) == r.line for r in found)
    assert lines(spark, []) == []


def test_ids_used_again_keep_every_call_and_result(spark):
    one, two, of_a = '{"a": 1}', '{"a": 2}', '{"a": {"$result": "a"}}'
    rows = [(1, 0, "assistant", None, [("a", "add", one), ("b", "add", of_a)], None), (1, 1, "tool", "first", None, "a"),
            (1, 2, "assistant", None, [("b", "add", of_a), ("a", "add", two)], None),
            (1, 3, "tool", "second", None, "a"), (1, 4, "tool", "of second", None, "b"), (1, 5, "tool", "spare", None, "a"),
            (2, 0, "tool", "early", None, "a"), (2, 1, "assistant", None, [("a", "add", one)], None),
            (3, 0, "assistant", None, [("a", "add", one), ("a", "add", two)], None),
            (3, 1, "tool", "first", None, "a"), (3, 2, "tool", "second", None, "a"),
            (4, 0, "assistant", None, [(None, "add", one), (None, "add", two)], None),
            (4, 1, "tool", "x", None, None), (4, 2, "tool", "y", None, None)]
    found = [(r.conv_id, r.turn, r.step, r.call_id, r.status, json.loads(r.line).get("result")) for r in lines(spark, rows)]
    assert found == [(1, 0, 1, "a", "ok", "first"), (1, 0, 2, "b", "unanswered", None),
                     (1, 2, 1, "a", "ok", "second"), (1, 2, 2, "b", "ok", "of second"), (1, 5, 1, "a", "no_call", None),
                     (2, 1, 1, "a", "ok", "early"), (3, 0, 1, "a", "ok", "first"), (3, 0, 1, "a", "ok", "second"),
                     (4, 0, 1, None, "no_id", None), (4, 0, 1, None, "no_id", None),
                     (4, 1, 1, None, "no_id", None), (4, 2, 1, None, "no_id", None)]


def test_schema_rules():
    assert fits_schema({"a": 1}, TOOLS["add"]) and not fits_schema({"a": True}, TOOLS["add"])
    assert not fits_schema({"b": []}, TOOLS["add"]) and not fits_schema({"a": 1, "b": ["x"]}, TOOLS["add"])
    assert not fits_schema("red", {"enum": ["blue"]}) and not fits_schema({"z": 1}, {"additionalProperties": False})


def test_odd_arguments_have_a_defined_result(spark):
    deep = '{"a":' + "[" * 100_000 + "]" * 100_000 + "}"
    odd = {"half": '{"a": 1, "b": [], "c": "\\ud83d"}', "deep": deep, "nan": '{"a": NaN}', "infinite": '{"a": 1e999}',
           "brackets": json.dumps({"a": 1, "b": [], "c": "[" * 500 + '"'}), "none": None}
    rows = [(1, 0, "assistant", None, [(name, "add", text) for name, text in odd.items()], None)]
    found = {r.call_id: r for r in lines(spark, rows)}
    assert {name: r.status for name, r in found.items()} == {
        "half": "unanswered", "deep": "bad_arguments", "nan": "bad_arguments", "infinite": "bad_arguments",
        "brackets": "unanswered", "none": "bad_arguments"}
    assert json.loads(found["half"].line)["arguments"]["c"] == "\ud83d" and json.loads(found["deep"].line)["arguments"] == deep
    assert "NaN" not in json.dumps(json.loads(found["infinite"].line)["arguments"])


def test_a_schema_may_list_types():
    assert fits_schema(None, {"type": ["string", "null"]}) and not fits_schema(1, {"type": ["string", "null"]})
    assert fits_schema(True, {"type": ["integer", "boolean"]}) and not fits_schema(True, {"type": ["integer", "number"]})
