"""Linking of tool calls and their results in conversations, ready to be written as training text.

Calls and results arrive as separate events. They are joined by conversation
and call identifier, put in an order in which a call comes after the call whose result
it builds on, checked against the tool's JSON schema, and written as canonical
JSON: keys sorted at every depth, no white space, numbers in one spelling.

Everything is a Spark SQL expression. Arguments and results are parsed into
Spark's variant type, which keeps the keys of an object in order.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderlens.session import cut_lineage

KEY = ["conv_id", "call_id"]
# Levels of nested values that are checked; arguments are the first.
DEPTH = 3
# Keywords that restrict nothing.
NOTES = ["$comment", "$id", "$schema", "default", "deprecated", "description", "examples", "format", "readOnly", "title", "writeOnly"]


def _schema_type(depth: int = DEPTH) -> str:
    """The part of a JSON schema that is checked, as a Spark type."""
    inner = f", properties: map<string, {_schema_type(depth - 1)}>, required: array<string>, additionalProperties: boolean" if depth else ""
    items = f", items: {_schema_type(depth - 1)}" if depth else ""
    return f"struct<type: string, enum: array<string>{inner}{items}>"


def _first(events: DataFrame, kind: str, **columns: str) -> DataFrame:
    """The earliest event of a kind per identifier; among events of one turn, the smallest."""
    found = events.where((F.col("kind") == kind) & F.col("conv_id").isNotNull() & F.col("call_id").isNotNull())
    one = found.groupBy(*KEY).agg(F.min(F.struct(*(F.col(c).alias(name) for name, c in columns.items()))).alias("one"))
    return one.select(*KEY, "one.*")


def levels(calls: DataFrame) -> DataFrame:
    """Per call, how many calls it builds on, one after another: 0 for the first, null within a circle.

    Every round doubles the distance that a call looks back, so chains of n
    calls take log2(n) rounds. A call that names an unknown parent is a first one.
    """
    known = calls.select("conv_id", F.col("call_id").alias("parent_id"))
    steps = calls.join(known, ["conv_id", "parent_id"], "left_semi").select(*KEY, F.col("parent_id").alias("up"), F.lit(1).alias("level"))
    firsts = calls.join(steps, KEY, "left_anti").select(*KEY, F.lit(None).cast("string").alias("up"), F.lit(0).alias("level"))
    state = cut_lineage(firsts.union(steps))
    for _ in range(math.ceil(math.log2(max(state.count(), 2))) + 1):
        if state.where("up is not null").limit(1).count() == 0:
            break
        above = state.select("conv_id", F.col("call_id").alias("up"), F.col("up").alias("next"), F.col("level").alias("more"))
        moved = state.where("up is not null").join(above, ["conv_id", "up"])
        moved = moved.select(*KEY, F.col("next").alias("up"), (F.col("level") + F.col("more")).alias("level"))
        state = cut_lineage(state.where("up is null").union(moved))
    return state.select(*KEY, F.when(F.col("up").isNull(), F.col("level")).alias("level"))


def _json_type(value: Column) -> Column:
    """The JSON schema name of a variant's type."""
    kind = F.schema_of_variant(value)
    return (
        F.when(value.isNull() | (kind == "VOID"), "null")
        .when(kind == "STRING", "string")
        .when(kind == "BOOLEAN", "boolean")
        .when(kind.rlike(r"^BIGINT$|,0\)$"), "integer")
        .when(kind.startswith("OBJECT"), "object")
        .when(kind.startswith("ARRAY"), "array")
        .otherwise("number")
    )


def _value_errors(value: Column, rule: Column, place: Column, depth: int) -> Column:
    """What a variant breaks in its schema, down to ``depth`` further levels."""
    kind = _json_type(value)
    # "type" may also be a list of names
    typed = rule["type"].isNull() | rule["type"].contains(kind) | ((kind == "integer") & rule["type"].contains("number"))
    listed = rule["enum"].isNull() | F.array_contains(rule["enum"], F.try_variant_get(value, "$", "string"))
    found = F.when(~typed, F.array(F.concat(F.lit("wrong type: "), place)))
    found = found.when(~F.coalesce(listed, F.lit(False)), F.array(F.concat(F.lit("not allowed: "), place)))
    if depth:

        def item(one: Column, k: Column) -> Column:
            return _value_errors(one, rule["items"], F.concat(place, F.lit("["), k.cast("string"), F.lit("]")), depth - 1)

        ruled = rule["properties"].isNotNull() | rule["required"].isNotNull() | rule["additionalProperties"].isNotNull()
        fields = F.try_variant_get(value, "$", "map<string, variant>")
        found = found.when(ruled & (kind == "object"), _errors(fields, rule, F.concat(place, F.lit(".")), depth))
        items = F.try_variant_get(value, "$", "array<variant>")
        found = found.when(rule["items"].isNotNull() & (kind == "array"), F.flatten(F.transform(items, item)))
    return found.otherwise(F.array().cast("array<string>"))


def _errors(fields: Column, schema: Column, within: Column, depth: int = DEPTH) -> Column:
    """What an object's fields (a map of variants) break in the schema; ``within`` is put before their names."""

    def wrong(entry: Column) -> Column:
        rule, place = F.try_element_at(schema["properties"], entry["key"]), F.concat(within, entry["key"])
        unknown = F.when(schema["additionalProperties"], F.array().cast("array<string>")).otherwise(F.array(F.concat(F.lit("unknown: "), place)))
        free = F.when(schema["additionalProperties"].isNull(), F.array().cast("array<string>")).otherwise(unknown)
        return F.when(rule.isNull(), free).otherwise(_value_errors(entry["value"], rule, place, depth - 1))

    absent = F.array_except(F.coalesce(schema["required"], F.array()), F.map_keys(fields))
    missing = F.transform(absent, lambda name: F.concat(F.lit("missing: "), within, name))
    return F.concat(missing, F.flatten(F.transform(F.map_entries(fields), wrong)))


def _unchecked(schema: Column, depth: int = DEPTH) -> Column:
    """Keywords of a schema (a variant) that restrict values but are not checked, those below ``depth`` levels included."""
    fields = F.try_variant_get(schema, "$", "map<string, variant>")
    known = [*NOTES, "type", "enum", *(["properties", "required", "additionalProperties", "items"] if depth else [])]
    found = F.filter(F.map_keys(fields), lambda name: ~name.isin(known))
    if depth:
        more = F.try_variant_get(schema, "$.additionalProperties", "variant")
        inner = F.map_values(F.try_variant_get(schema, "$.properties", "map<string, variant>"))
        found = F.concat(
            found,
            F.when(more.isNotNull() & (_json_type(more) != "boolean"), F.array(F.lit("additionalProperties"))).otherwise(F.array()),
            F.coalesce(F.flatten(F.transform(inner, lambda one: _unchecked(one, depth - 1))), F.array()),
            _unchecked(F.try_variant_get(schema, "$.items", "variant"), depth - 1),
        )
    return F.coalesce(found, F.array().cast("array<string>"))


def link_tool_calls(events: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per call, and per result that has no call.

    ``events``: conv_id, turn, kind (``call`` or ``result``), call_id, parent_id
    (the call whose result this one builds on, or null), tool, and payload, the
    arguments or the result as text. ``schemas``: tool and schema, a JSON schema.

    Sorting by conv_id, level, turn and call_id gives an order in which no call
    precedes what it builds on. ``status`` is ``answered``, ``unanswered`` or, for a
    result without call, ``no call``. ``errors`` lists what is wrong with the arguments;
    it is empty for valid ones. Types, enums, required and additional properties are
    checked in ``DEPTH`` levels of nested objects and arrays; any other keyword that
    restricts values is listed as ``not checked``. ``record`` holds all of it as canonical JSON. Of events
    with the same identifier the first counts; those without conversation or call
    identifier cannot be linked and are left out.
    """
    calls = cut_lineage(_first(events, "call", turn="turn", tool="tool", arguments="payload", parent_id="parent_id"))
    results = _first(events, "result", result_turn="turn", result="payload")
    rules = schemas.where("tool is not null").groupBy("tool").agg(F.min("schema").alias("schema"))
    unchecked = F.transform(F.array_distinct(_unchecked(F.try_parse_json("schema"))), lambda name: F.concat(F.lit("not checked: "), name))
    rules = rules.select("tool", F.from_json("schema", _schema_type()).alias("rule"), unchecked.alias("unchecked"))
    linked = calls.join(levels(calls), KEY).withColumn("called", F.lit(True)).join(results, KEY, "full").join(rules, "tool", "left")
    parsed = F.try_parse_json("arguments")
    fields = F.try_variant_get(parsed, "$", "map<string, variant>")
    errors = (
        F.when(F.col("called").isNull(), F.array())
        .when(fields.isNull(), F.array(F.lit("arguments are no JSON object")))
        .when(F.col("rule").isNull(), F.array(F.lit("unknown tool")))
        .otherwise(F.array_sort(F.concat(_errors(fields, F.col("rule"), F.lit("")), "unchecked")))
    )
    linked = linked.withColumn("errors", F.when(F.col("called") & F.col("level").isNull(), F.array(F.lit("circular"))).otherwise(errors))
    status = F.when(F.col("called").isNull(), "no call").when(F.col("result_turn").isNull(), "unanswered").otherwise("answered")
    # names in alphabetical order
    record = F.struct(
        F.coalesce(parsed, F.col("arguments").cast("variant")).alias("arguments"),
        "errors",
        F.col("call_id").alias("id"),
        F.col("parent_id").alias("parent"),
        F.coalesce(F.try_parse_json("result"), F.col("result").cast("variant")).alias("result"),
        "tool",
    )
    return linked.select(
        "conv_id", "level", F.coalesce("turn", "result_turn").alias("turn"), "call_id", "result_turn", "tool",
        status.alias("status"), "errors", F.to_json(record).alias("record"),
    )
