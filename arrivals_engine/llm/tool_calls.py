"""Tool calls of conversations, linked to their results and written as JSON.

Calls and results are joined by identifier.  A call may need the results of
others; its step is one more than the highest step among those.  Arguments are
checked against the tool's parameters, and each call becomes one line of
canonical JSON: keys in alphabetical order, no optional spaces.  Everything runs
as built-in Spark expressions, one row per call, so a very long conversation is
spread over many tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from arrivals_engine.operators.broadcast import bounded_broadcast
from arrivals_engine.workspace import checkpointed

KEY = ["conv_id", "call_id"]


def call_steps(calls: DataFrame) -> DataFrame:
    """``conv_id``, ``call_id`` and ``step`` of each call.

    ``needs`` lists the calls whose results a call uses; identifiers that the
    conversation does not have are ignored.  Calls that need each other in a
    circle, and those that wait for them, get no step.
    """
    nodes = checkpointed(calls.select(*KEY).distinct())
    needs = calls.select(*KEY, F.explode("needs").alias("need")).distinct()
    known = nodes.withColumnRenamed("call_id", "need")
    waits = checkpointed(needs.join(known, ["conv_id", "need"]))
    done = checkpointed(nodes.join(waits, KEY, "left_anti").withColumn("step", F.lit(0)))
    ready = done
    while not waits.isEmpty():
        finished = ready.select("conv_id", F.col("call_id").alias("need"))
        left = checkpointed(waits.join(finished, ["conv_id", "need"], "left_anti"))
        step = ready.agg(F.max("step")).first()[0]
        if step is None:
            break
        ready = checkpointed(waits.select(*KEY).distinct().join(left, KEY, "left_anti").withColumn("step", F.lit(step + 1)))
        done, waits = done.unionByName(ready), left
    return done


def type_pattern(declared: Column) -> Column:
    """A regular expression for the types, as ``schema_of_variant`` names them,
    that fit a declared one: any number is a ``DOUBLE``, and an empty list fits
    every list of plain values or of objects without lists."""
    pattern = F.regexp_replace(declared, r"([\\\\^$.|?*+()\[\]{}])", r"\\\\$1")
    for found, put in (
        (r"\bDOUBLE\b", r"(?:DOUBLE|FLOAT|BIGINT|DECIMAL\\([0-9]+,[0-9]+\\))"),
        (r"ARRAY<(\(\?:[^<>]*|[^<>(]*|OBJECT<[^<>]*>)>", r"ARRAY<(?:$1|VOID)>"),
    ):
        pattern = F.regexp_replace(pattern, found, put)
    return F.concat(F.lit("^"), pattern, F.lit("$"))


def arguments_valid(arguments: Column, parameters: Column, limited: bool = False) -> Column:
    """Whether a JSON object has all required parameters in the right types, and
    no others.

    ``parameters`` is an array of ``name``, ``type`` (as a pattern, see
    ``type_pattern``) and ``required``; null for an unknown tool, which makes any
    arguments invalid.  Types are ``STRING``, ``BIGINT``, ``DOUBLE`` (any number),
    ``BOOLEAN``, ``ARRAY<...>`` and ``OBJECT<name: type, ...>`` with names in
    alphabetical order.  If ``limited``, parameters also have ``allowed``: null, or
    the texts of all values allowed.
    An object that names a key twice is invalid.
    """
    given = F.when(F.try_parse_json(arguments).isNotNull(), F.from_json(arguments, "map<string,variant>"))

    def all_fit(given: Column) -> Column:
        def fits(p: Column) -> Column:
            value = F.element_at(given, p["name"])
            right = F.rlike(F.schema_of_variant(value), p["type"])
            if limited:
                right = right & (p["allowed"].isNull() | F.array_contains(p["allowed"], F.try_variant_get(value, "$", "string")))
            return F.coalesce(F.when(F.map_contains_key(given, p["name"]), F.coalesce(right, F.lit(False))), ~p["required"])

        known = F.size(F.array_except(F.map_keys(given), F.transform(parameters, lambda p: p["name"]))) == 0
        return F.forall(parameters, fits) & known

    # Bound as a variable, so that the arguments are parsed once and not per parameter.
    return F.coalesce(F.transform(F.array(given), all_fit)[0], F.lit(False))


def link_tool_calls(calls: DataFrame, results: DataFrame, tools: DataFrame) -> DataFrame:
    """One row per call or result, with its ``status`` and canonical JSON.

    ``calls`` has ``conv_id``, ``call_id``, ``turn``, ``tool``, ``arguments``
    (JSON) and ``needs``; ``results`` has ``conv_id``, ``call_id``, ``turn`` and
    ``content``; ``tools`` has ``tool`` and
    ``parameters`` (``name``, ``type``, ``required`` and maybe ``allowed``).  Of
    repeated calls or results the one with the smallest turn counts.  Order a
    conversation by ``step``, ``turn`` and ``call_id``.

    ``status`` is ``linked``, ``no_result``, ``no_call``, ``invalid`` (the
    arguments do not fit) or ``circular``.  Rows without an identifier are left
    out.
    """
    first = lambda rows, *columns: (
        rows.dropna(subset=KEY).groupBy(*KEY).agg(F.min(F.struct("turn", *columns)).alias("x")).select(*KEY, "x.*")
    )
    calls = checkpointed(first(calls, "tool", "arguments", "needs"))
    results = first(results, "content").withColumnRenamed("turn", "result_turn").withColumn("has_result", F.lit(True))
    limited = "allowed" in tools.schema["parameters"].dataType.elementType.names
    with_pattern = F.transform("parameters", lambda p: p.withField("type", type_pattern(p["type"])))
    tools = tools.select("tool", with_pattern.alias("parameters"))
    valid = arguments_valid(F.col("arguments"), F.col("parameters"), limited)
    checked = calls.join(bounded_broadcast(tools), "tool", "left").withColumn("valid", valid).drop("parameters", "needs")
    linked = checked.join(call_steps(calls), KEY, "left").join(results, KEY, "full")
    status = (
        F.when(F.col("valid").isNull(), "no_call")
        .when(~F.col("valid"), "invalid")
        .when(F.col("step").isNull(), "circular")
        .when(F.col("has_result").isNull(), "no_result")
        .otherwise("linked")
    )
    fields = F.struct(
        F.try_parse_json("arguments").alias("arguments"), "call_id", F.col("content").alias("result"), F.col("tool").alias("tool")
    )
    return linked.select(*KEY, "step", F.coalesce("turn", "result_turn").alias("turn"), status.alias("status"), F.to_json(fields).alias("json"))
