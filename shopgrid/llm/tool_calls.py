"""Tool calls of conversations, linked with their results and written as chat messages.

Calls and results meet in a join on conversation and call id. A call may use
another call's result by naming it in its arguments as ``{"$call": id}``; these
references put the calls into topological order. Arguments are validated against
the tools' schemas, and everything is written as canonical JSON: sorted keys, no
white space outside strings, and characters as they are.
"""

from __future__ import annotations

import json
import math
import re
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopgrid.llm.tables import prepare, saved

_TYPES = {
    "string": lambda v: isinstance(v, str), "boolean": lambda v: isinstance(v, bool), "null": lambda v: v is None,
    "object": lambda v: isinstance(v, dict), "array": lambda v: isinstance(v, list),
    "integer": lambda v: isinstance(v, int) and not isinstance(v, bool) or isinstance(v, float) and v.is_integer(),
    "number": lambda v: isinstance(v, (int, float)) and not isinstance(v, bool),
}


#: Half of a character beyond the first 65,536, as texts have it that were cut off inside an emoji. It can't be stored as text.
_HALF = re.compile("[\ud800-\udfff]")


def canonical(value: object) -> str:
    """JSON with sorted keys and no white space between tokens; halves of characters stay escaped."""
    text = json.dumps(value, sort_keys=True, separators=(",", ":"), ensure_ascii=False)
    return _HALF.sub(lambda half: f"\\u{ord(half[0]):04x}", text)


def read_json(text: str) -> object:
    """The value of a JSON text. NaN, infinities and numbers too large for a float are no JSON values (ValueError)."""
    def finite(number: str) -> float:
        value = float(number)
        if not math.isfinite(value):
            raise ValueError(number)
        return value

    return json.loads(text, parse_float=finite, parse_constant=finite)


def references(value: object) -> list[str]:
    """Ids of the calls whose results a value uses."""
    if isinstance(value, dict):
        if set(value) == {"$call"} and isinstance(value["$call"], str):
            return [value["$call"]]
        value = list(value.values())
    return sorted({r for v in value for r in references(v)}) if isinstance(value, list) else []


def schema_problems(value: object, schema: dict | bool, at: str = "arguments") -> list[str]:
    """How a value departs from a schema: types, required and unknown properties, items, choices and ranges.

    A reference to another call stands for a value that is not known yet, and is
    right anywhere. The schema ``true`` allows every value and ``false`` none.
    """
    if schema is False:
        return [f"{at} is not allowed"]
    if schema is True or isinstance(value, dict) and set(value) == {"$call"}:
        return []
    kinds = schema.get("type", [])
    kinds = [kinds] if isinstance(kinds, str) else kinds
    if kinds and not any(_TYPES[k](value) for k in kinds):
        return [f"{at} is not of type {' or '.join(kinds)}"]
    found = [f"{at} is not one of the choices"] if "enum" in schema and value not in schema["enum"] else []
    if isinstance(value, dict):
        own = schema.get("properties", {})
        found += [f"{at}.{k} is missing" for k in schema.get("required", []) if k not in value]
        for k, v in sorted(value.items()):
            if k in own:
                found += schema_problems(v, own[k], f"{at}.{k}")
            elif schema.get("additionalProperties", True) is False:
                found.append(f"{at}.{k} is unknown")
    elif isinstance(value, list) and "items" in schema:
        found += [p for i, v in enumerate(value) for p in schema_problems(v, schema["items"], f"{at}[{i}]")]
    elif isinstance(value, (int, float)) and not isinstance(value, bool):
        if value < schema.get("minimum", value) or value > schema.get("maximum", value):
            found.append(f"{at} is out of range")
    return found


def _checked(arguments: str | None, schema: str | None) -> tuple[str, list[str], list[str]]:
    """Arguments as canonical JSON, their problems, and the calls whose results they use.

    Arguments that can't be read stay as they are. Neither they nor a faulty schema end the job.
    """
    try:
        value = read_json(arguments or "{}")
        text, needs = canonical(value), references(value)
    except ValueError:
        return arguments, ["arguments are not JSON"], []
    except RecursionError:
        return arguments, ["arguments are nested too deeply"], []
    if schema is None:
        return text, ["unknown tool"], needs
    try:
        return text, schema_problems(value, read_json(schema)), needs
    except (ValueError, TypeError, AttributeError, KeyError, RecursionError):
        return text, ["the tool's schema is faulty"], needs


def _message(call_id: str | None, name: str | None, arguments: str | None, schema: str | None, called: bool, answers: list[str | None] | None) -> tuple[str, list[str], list[str]]:
    """The call and its results as messages, the problems found, and the calls it needs."""
    problems, needs, messages = [], [], []
    if called:
        text, problems, needs = _checked(arguments, schema)
        messages.append({"role": "assistant", "tool_calls": [{"id": call_id, "type": "function", "function": {"name": name, "arguments": text}}]})
        problems += ["no result"] * (not answers) + ["several results"] * (len(answers or []) > 1)
    else:
        problems.append("no call")
    messages += [{"role": "tool", "tool_call_id": call_id, "content": answer} for answer in answers or []]
    whole = lambda texts: [_HALF.sub("\ufffd", text) for text in texts]
    return canonical(messages), whole(problems), whole(needs)


def _messages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [_message(*row) for row in zip(*(batch.column(c).to_pylist() for c in ("call_id", "name", "arguments", "schema", "called", "answers")))]
        if rows:
            messages, problems, needs = zip(*rows)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in ("conv_id", "turn", "call_id", "name")} | {
                "messages": pa.array(messages, pa.string()), "problems": pa.array(problems, pa.list_(pa.string())), "needs": pa.array(needs, pa.list_(pa.string()))})


def topological_steps(needs: DataFrame) -> DataFrame:
    """(conv_id, call_id, step) for calls that need others; step is one above the highest step needed.

    ``needs`` has conv_id, call_id and needed, distinct. Calls that need none
    have step 0 and are not listed. Calls on a cycle, or that need one of it, are
    left out. There is a round for each step, over the calls that still wait.
    """
    waiting = saved(needs, "waiting")
    done = []
    while True:
        blocked = waiting.select("conv_id", F.col("call_id").alias("needed")).distinct()
        held = waiting.join(blocked, ["conv_id", "needed"], "left_semi").select("conv_id", "call_id").distinct()
        ready = saved(waiting.select("conv_id", "call_id").distinct().join(held, ["conv_id", "call_id"], "left_anti")
                      .withColumn("step", F.lit(len(done) + 1)), "ready")
        if ready.isEmpty():
            break
        done.append(ready)
        waiting = saved(waiting.join(ready, ["conv_id", "call_id"], "left_anti"), "waiting")
    return reduce(DataFrame.union, done, ready)


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """Link calls with results, order them and write them as chat messages.

    ``calls`` has conv_id, turn, call_id, name and arguments (JSON), ``results``
    conv_id, call_id and content, ``tools`` name and schema (JSON). Other columns
    are not read. Returns a row for each call, and for each id that only results
    have: conv_id, turn, call_id, name, step, messages (canonical JSON), problems
    and needs. Sorted by turn, step and call_id, a conversation's calls stand
    after those whose results they use.

    Calls and results without conv_id or call_id link with nothing. Repeated rows
    count once. A call id used twice in a conversation makes a row for each call,
    with the same results. Calls on a cycle of references have no step. References
    to calls that do not exist are a problem of the call, not of the order.
    """
    prepare(calls.sparkSession)
    own = calls.select("conv_id", "turn", "call_id", "name", "arguments").distinct().withColumn("called", F.lit(True))
    answers = results.select("conv_id", "call_id", "content").distinct().groupBy("conv_id", "call_id").agg(
        F.sort_array(F.collect_list(F.struct("content"))).getField("content").alias("answers"))
    schemas = tools.groupBy("name").agg(F.min("schema").alias("schema"))
    linked = own.join(answers, ["conv_id", "call_id"], "full").join(schemas, "name", "left").withColumn("called", F.coalesce("called", F.lit(False)))
    written = saved(linked.mapInArrow(_messages, "conv_id long, turn long, call_id string, name string, messages string, problems array<string>, needs array<string>"), "messages")

    named = written.where("size(needs) > 0").select("conv_id", "call_id", F.explode("needs").alias("needed")).distinct()
    known = written.where("not array_contains(problems, 'no call')").select("conv_id", F.col("call_id").alias("needed")).distinct()
    needs = saved(named.join(known.withColumn("known", F.lit(True)), ["conv_id", "needed"], "left"), "needs")
    steps = topological_steps(needs.where("known").select("conv_id", "call_id", "needed"))
    lost = needs.where("known is null").select("conv_id", "call_id").distinct().withColumn("lost", F.lit(True))
    inner = needs.where("known").select("conv_id", "call_id").distinct().withColumn("needing", F.lit(True))
    order = inner.join(steps, ["conv_id", "call_id"], "left").join(lost, ["conv_id", "call_id"], "full")
    step = F.when(F.col("needing"), F.col("step")).otherwise(F.lit(0))
    more = F.concat(F.when(F.col("lost"), F.array(F.lit("unknown reference"))).otherwise(F.array().cast("array<string>")),
                    F.when(F.col("needing") & F.col("step").isNull(), F.array(F.lit("cyclic references"))).otherwise(F.array().cast("array<string>")))
    return written.join(order, ["conv_id", "call_id"], "left").select(
        "conv_id", "turn", "call_id", "name", step.alias("step"), "messages", F.concat("problems", more).alias("problems"), "needs")
