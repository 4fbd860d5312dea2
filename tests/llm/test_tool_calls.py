import json

from shopgrid.llm.tool_calls import link_tool_calls, schema_problems

CALL, RESULT, TOOL = "conv_id long, turn long, call_id string, name string, arguments string, step int", "conv_id long, call_id string, content string, turn long", "name string, schema string, step int"
SCHEMA = '{"type":"object","required":["q"],"properties":{"q":{"type":"string"},"n":{"type":"integer","minimum":1}},"additionalProperties":false}'


def test_calls_are_linked_ordered_and_validated(spark):
    # made up for the test: tool calls of two conversations
    calls = [(1, 1, "c", "find", '{"q": {"$call": "b"}}', 0), (1, 1, "b", "find", '{"n": 2, "q": {"$call": "a"}}', 0), (1, 1, "a", "find", '{"q":"é"}', 0), (1, 1, "a", "find", '{"q":"é"}', 0),
             (2, 1, "a", "find", '{"q": {"$call": "b"}}', 0), (2, 1, "b", "find", '{"q": {"$call": "a"}}', 0), (2, 2, "d", "find", '{"q": {"$call": "zz"}}', 0), (2, 3, "e", "other", "{", 0), (2, 3, "f", "find", '{"n": 0, "x": 1}', 0)]
    results = [(1, "a", "found", 9), (1, "b", "more", 9), (1, "c", "", 9), (2, "late", "lost", 9), (2, "d", "one", 9), (2, "d", "two", 9)]
    found = {(r.conv_id, r.call_id): r for r in link_tool_calls(spark.createDataFrame(calls, CALL), spark.createDataFrame(results, RESULT), spark.createDataFrame([("find", SCHEMA, 0)], TOOL)).collect()}
    assert [found[1, c].step for c in "abc"] == [0, 1, 2] and not any(found[1, c].problems for c in "abc")
    assert found[1, "b"].messages == ('[{"role":"assistant","tool_calls":[{"function":{"arguments":"{\\"n\\":2,\\"q\\":{\\"$call\\":\\"a\\"}}","name":"find"},'
                                      '"id":"b","type":"function"}]},{"content":"more","role":"tool","tool_call_id":"b"}]')
    assert found[2, "a"].step is None and "cyclic references" in found[2, "a"].problems
    assert set(found[2, "d"].problems) == {"several results", "unknown reference"}
    assert found[2, "late"].problems == ["no call"] and found[2, "e"].problems == ["arguments are not JSON", "no result"]
    assert found[2, "f"].problems == ["arguments.q is missing", "arguments.n is out of range", "arguments.x is unknown", "no result"]
    assert len(found) == 9


def test_schema_types():
    assert not schema_problems({"q": "a", "n": 3.0}, json.loads(SCHEMA))
    assert schema_problems({"q": True}, json.loads(SCHEMA)) == ["arguments.q is not of type string"]
    assert schema_problems([1, "a"], {"type": "array", "items": {"type": ["integer", "null"]}}) == ["arguments[1] is not of type integer or null"]


def test_no_arguments_end_the_job(spark):
    # made up for the test: arguments and schemas that are cut off, overlong or out of order
    deep = '{"q":' * 3000 + "1" + "}" * 3000
    cases = {
        "deep": ("find", deep, ["arguments are nested too deeply"]), "half": ("any", '{"q":"\\ud83d"}', []), "nan": ("any", '{"q": NaN}', ["arguments are not JSON"]),
        "huge": ("any", '{"q": 1e999}', ["arguments are not JSON"]), "half key": ("find", '{"\\ud83d": 1, "q": "a"}', ["arguments.\ufffd is unknown"]),
        "half id": ("any", '{"q": {"$call": "\\ud83d"}}', ["unknown reference"]), "yes": ("mixed", '{"a": [1]}', []), "no": ("mixed", '{"b": 1}', ["arguments.b is not allowed"]),
        "text": ("broken", "{}", ["the tool's schema is faulty"]), "kind": ("odd kind", '{"q": 1}', ["the tool's schema is faulty"])}
    calls = [(1, 1, key, name, arguments, 0) for key, (name, arguments, _) in cases.items()]
    tools = [("find", SCHEMA, 0), ("any", "true", 0), ("mixed", '{"properties":{"a":true,"b":false}}', 0), ("broken", "{", 0), ("odd kind", '{"type":"text"}', 0)]
    results = spark.createDataFrame([(1, key, "done", 0) for key in cases], RESULT)
    found = {r.call_id: r for r in link_tool_calls(spark.createDataFrame(calls, CALL), results, spark.createDataFrame(tools, TOOL)).collect()}
    assert {key: r.problems for key, r in found.items()} == {key: problems for key, (_, _, problems) in cases.items()}
    no_constant = lambda name: (_ for _ in ()).throw(AssertionError(name))
    arguments = {key: json.loads(r.messages, parse_constant=no_constant)[0]["tool_calls"][0]["function"]["arguments"] for key, r in found.items()}
    assert arguments["deep"] == deep and json.loads(arguments["half"]) == {"q": "\ud83d"}


def test_odd_rows(spark):
    calls = spark.createDataFrame([(None, None, None, None, None, None), (1, None, "a", None, "", None), (1, 2, "b", "find", "[" * 50 + "]" * 50, None)], CALL)
    results = spark.createDataFrame([(None, None, None, None), (1, "a", None, None), (1, "b", "x" * 500_000, None)], RESULT)
    tools = spark.createDataFrame([(None, None, None), ("find", None, None)], TOOL)
    found = link_tool_calls(calls, results, tools).collect()
    assert len(found) == 4 and all(json.loads(r.messages) for r in found)
    none = [spark.createDataFrame([], kind) for kind in (CALL, RESULT, TOOL)]
    assert link_tool_calls(*none).count() == 0
