"""Linking tool calls and results in chats, and writing them as canonical JSON.

Calls and results meet by a hash join on conversation and call id. Calls may
wait for the results of others; each gets a level, one more than the highest
level it waits for, so that ordering by level puts results before the calls
that need them. Arguments are checked against the tool's parameters. JSON is
canonical: sorted keys, no white space.

All steps are built-in SQL functions; a conversation is never gathered in one
row, so its length has no bound.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wattline.session import work_root

#: What ``schema_of_variant`` calls the JSON types a parameter may have.
JSON_TYPES = {"string": ["STRING"], "integer": ["BIGINT"], "number": ["BIGINT", "DOUBLE", "DECIMAL"], "boolean": ["BOOLEAN"], "array": ["ARRAY"], "object": ["OBJECT"]}


def _levels(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, level) of calls that wait for others; null for those in or behind a circle.

    ``calls`` has conv_id, call_id and after, the ids of calls waited for.
    Ids that no call has are not waited for.
    """
    work_root(calls.sparkSession)
    nodes = calls.groupBy("conv_id", "call_id").agg(F.flatten(F.collect_set("after")).alias("after"))
    known = nodes.select(F.col("conv_id").alias("c"), F.col("call_id").alias("other"))
    waits = nodes.select("conv_id", "call_id", F.explode(F.array_distinct("after")).alias("other"))
    waits = waits.join(known, (waits["conv_id"].eqNullSafe(known["c"])) & (waits["other"] == known["other"]), "left_semi").checkpoint()
    waiting = waits.select("conv_id", "call_id").distinct()
    done = waits.select("conv_id", F.col("other").alias("call_id")).distinct().join(
        waiting.withColumnRenamed("conv_id", "c").withColumnRenamed("call_id", "i"),
        F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("call_id") == F.col("i")), "left_anti").withColumn("level", F.lit(0)).checkpoint()
    count = -1
    while (now := done.count()) > count:
        count = now
        levels = done.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), "level")
        ready = waits.join(levels, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("other") == F.col("i")), "left")
        ready = ready.groupBy("conv_id", "call_id").agg(F.every(F.col("level").isNotNull()).alias("all"), (F.max("level") + 1).alias("level"))
        done = done.filter("level = 0").union(ready.filter("all").select("conv_id", "call_id", "level")).checkpoint()
    levels = done.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), "level")
    stuck = waiting.join(levels, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("call_id") == F.col("i")), "left_anti")
    return done.union(stuck.withColumn("level", F.lit(None).cast("int")))


def _problems(parameters: Column, arguments: Column) -> Column:
    """Names of arguments that are missing, unknown or of the wrong type, sorted."""
    kind = lambda v: F.regexp_extract(F.schema_of_variant(v), "^[A-Z]+", 0)
    allowed = F.create_map(*[x for k, v in JSON_TYPES.items() for x in (F.lit(k), F.array(*map(F.lit, v)))])
    wrong = lambda p: F.when(~F.map_contains_key(arguments, p["name"]), p["required"]).otherwise(
        ~F.coalesce(F.array_contains(F.element_at(allowed, p["type"]), kind(F.element_at(arguments, p["name"]))), F.lit(False)))
    names = F.transform(parameters, lambda p: p["name"])
    return F.array_sort(F.concat(F.transform(F.filter(parameters, wrong), lambda p: p["name"]), F.array_except(F.map_keys(arguments), names)))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or result, linked where ids agree.

    ``calls``: conv_id, turn, call_id, tool, arguments (JSON text) and after
    (ids of calls it waits for). ``results``: conv_id, turn, call_id, content.
    ``tools``: tool and parameters, an array of name, type and required.

    Returns conv_id, level, turn, call_id, status and record. The status is
    ``ok``, ``bad_arguments``, ``unknown_tool``, ``no_result``, ``no_call`` or
    ``circular``. Where an id comes again in a conversation, its first call
    meets its first result, and so on. A null id links with nothing; arguments
    that are no JSON object are bad. ``record`` is the canonical JSON.
    """
    nth = F.row_number().over(Window.partitionBy("conv_id", "call_id").orderBy("turn", "text"))
    left = calls.select("conv_id", "turn", "call_id", "tool", F.col("arguments").alias("text"), F.coalesce("after", F.array().cast("array<string>")).alias("after"))
    right = results.select("conv_id", "turn", "call_id", F.col("content").alias("text"))
    left, right = left.withColumn("n", nth).alias("l"), right.withColumn("n", nth).alias("r")
    same = F.col("l.conv_id").eqNullSafe(F.col("r.conv_id")) & (F.col("l.call_id") == F.col("r.call_id")) & (F.col("l.n") == F.col("r.n"))
    pairs = left.join(right.hint("shuffle_hash"), same, "full_outer").select(
        F.coalesce("l.conv_id", "r.conv_id").alias("conv_id"), F.coalesce("l.call_id", "r.call_id").alias("call_id"),
        F.coalesce("l.turn", "r.turn").alias("turn"), F.col("l.n").isNotNull().alias("called"), F.col("r.n").isNotNull().alias("answered"),
        F.col("l.tool").alias("tool"), F.col("l.text").alias("arguments"), F.col("r.text").alias("result"))
    levels = _levels(calls.select("conv_id", "call_id", F.coalesce("after", F.array().cast("array<string>")).alias("after")).filter("call_id is not null"))
    levels = levels.select(F.col("conv_id").alias("c"), F.col("call_id").alias("i"), "level", F.col("level").isNull().alias("circle"))
    pairs = pairs.join(levels, F.col("conv_id").eqNullSafe(F.col("c")) & (F.col("call_id") == F.col("i")), "left").drop("c", "i")
    pairs = pairs.join(tools.select(F.col("tool").alias("known"), "parameters"), F.col("tool") == F.col("known"), "left")
    parsed = pairs.withColumn("given", F.try_parse_json("arguments")).withColumn("fields", F.try_variant_get("given", "$", "map<string,variant>"))
    status = (
        F.when(~F.col("called"), "no_call").when(F.col("circle"), "circular").when(F.col("known").isNull(), "unknown_tool")
        .when(F.col("fields").isNull() | (F.size(_problems(F.col("parameters"), F.col("fields"))) > 0), "bad_arguments")
        .when(~F.col("answered"), "no_result").otherwise("ok"))
    parsed = parsed.withColumn("status", status)
    record = F.to_json(F.struct(F.col("given").alias("arguments"), F.col("call_id").alias("id"), "result", "status", F.col("tool").alias("tool")))
    return parsed.select("conv_id", F.coalesce("level", F.lit(0)).alias("level"), "turn", "call_id", "status", record.alias("record"))
