"""Tool calls of conversations, linked to their results and written as JSON.

Calls and results meet by a hash join on their identifier.  A call may use
the result of an earlier one, so calls are ordered topologically: each call
learns its depth and the latest turn among all calls that it depends on by
doubling jumps along the chain, which takes as many joins as the logarithm
of the longest chain.  Arguments are checked against the tools' schemas and
written with sorted keys.  Every message is one row, so a conversation of
any length is never held in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from spendlake.sources.scratch import spill

# A schema's type names, by the type that Spark finds for a JSON value.
JSON_TYPES = {
    "string": "STRING",
    "integer": r"BIGINT|DECIMAL\(\d+,0\)",
    "number": "BIGINT|DOUBLE|FLOAT|DECIMAL.*",
    "boolean": "BOOLEAN",
    "array": "ARRAY<.*",
    "object": "OBJECT<.*",
    "null": "VOID",
}
LINK = ["conv_id", "call_id"]
# What JSON outside of strings holds when reading it would lose something: numbers
# beyond 38 digits, or beyond a double's digits or range, and text behind the value.
LOSSY = r"[0-9]{39}|[0-9.]{40}|[0-9.]{17}[eE]|[eE][+-]?0*[1-9][0-9]{2}|[}\]]\s*[^\s,}\]]"


def _order(calls: DataFrame) -> DataFrame:
    """(conv_id, call_id, ready_turn, depth) per call; depth is null where calls wait for each other.

    ``calls`` has one row per call: conv_id, call_id, turn and after_call_id.
    """
    parents = calls.select("conv_id", F.col("call_id").alias("_next"), F.lit(True).alias("_found"))
    state = spill(
        calls.withColumnRenamed("after_call_id", "_next")
        .join(parents, ["conv_id", "_next"], "left")
        .select(
            *LINK,
            F.when(F.col("_found"), F.col("_next")).alias("_next"),
            F.col("turn").alias("ready_turn"),
            F.when(F.col("_found"), 1).otherwise(0).cast("bigint").alias("depth"),
        ),
        "call-order",
    )
    total = state.count()
    reach = 1
    while reach <= total and state.filter("_next is not null").limit(1).count():
        ahead = state.select(
            "conv_id",
            F.col("call_id").alias("_next"),
            F.col("_next").alias("_after"),
            F.col("ready_turn").alias("_turn"),
            F.col("depth").alias("_more"),
        )
        state = spill(
            state.join(ahead, ["conv_id", "_next"], "left").select(
                *LINK,
                F.col("_after").alias("_next"),
                F.greatest("ready_turn", "_turn").alias("ready_turn"),
                (F.col("depth") + F.coalesce("_more", F.lit(0))).alias("depth"),
            ),
            "call-order",
        )
        reach *= 2
    return state.select(*LINK, "ready_turn", F.when(F.col("_next").isNull(), F.col("depth")).alias("depth"))


def _exact(text: str) -> Column:
    """Whether a column's JSON can be read without losing anything; repeated names can't."""
    bare = F.regexp_replace(F.regexp_replace(text, r"\\.", ""), r'"[^"]*+"', '""')
    return F.try_parse_json(text).isNotNull() & ~bare.rlike(LOSSY)


def _fits(value: Column, type_name: Column) -> Column:
    """Whether a JSON value has the type; whole numbers are integers however they are written."""
    kind = F.schema_of_variant(value)
    number = F.try_variant_get(value, "$", "double")
    whole = (kind == "DOUBLE") & ((F.abs(number) >= 2.0**53) | (number % 1 == 0))
    pattern = F.create_map(*[F.lit(x) for pair in JSON_TYPES.items() for x in pair])
    named = F.regexp(kind, F.concat(F.lit("^(?:"), F.element_at(pattern, type_name), F.lit(")$")))
    return named | ((type_name == "integer") & whole)


def _problems(arguments: str, parameters: str) -> Column:
    """What is wrong with a call's arguments, one entry per parameter; null parameters mean an unknown tool."""
    known = F.transform(
        parameters,
        lambda p: F.when(
            ~F.map_contains_key(arguments, p["name"]),
            F.when(p["required"], F.concat(F.lit("missing "), p["name"])),
        ).when(
            ~_fits(F.element_at(arguments, p["name"]), p["type"]),
            F.concat(F.lit("not "), p["type"], F.lit(": "), p["name"]),
        ),
    )
    names = F.transform(parameters, lambda p: p["name"])
    extra = F.transform(F.array_except(F.map_keys(arguments), names), lambda n: F.concat(F.lit("unexpected "), n))
    return (
        F.when(F.col(parameters).isNull(), F.array(F.lit("unknown tool")))
        .when(F.col(arguments).isNull(), F.array(F.lit("arguments are not a JSON object")))
        .when(~F.col("_exact"), F.array(F.lit("ambiguous arguments")))
        .otherwise(F.sort_array(F.array_compact(F.concat(known, extra))))
    )


def link_tool_calls(messages: DataFrame, schemas: DataFrame) -> DataFrame:
    """One row per message, tool call or unused result, with its canonical JSON and its place in the conversation.

    ``messages`` has conv_id, turn, role, text, call_id, tool, arguments (a
    JSON object) and after_call_id (the call whose result this one uses, or
    null).  Rows with role ``tool_call`` are calls, ``tool_result`` results;
    all others are plain messages.  ``schemas`` has tool, name, type (a JSON
    type) and required, one row per parameter; a tool without parameters has
    one row with a null name.  Other columns are ignored.

    Returns conv_id, ready_turn, depth, turn, role, call_id, problems and
    json.  Ordering a conversation by ready_turn, depth, turn and call_id
    puts every call after the calls it depends on.  Problems lists failed
    checks: missing, mistyped or unexpected arguments, an unknown tool, no
    result, a repeated call id, a result without call, a repeated result, or
    calls that wait for each other (their depth is null).  Of several results
    for one call the earliest counts, and repeated calls share it; each other
    one is a row of its own.  Arguments that aren't JSON, repeat a name, hold
    numbers too long to write out again or go on behind the object are kept
    as text and named as a problem.  Null texts count as empty, and a null conv_id or
    call_id links to nothing.
    """
    calls = messages.filter("role = 'tool_call'").select(
        *LINK, "turn", "tool", "arguments", "after_call_id"
    )
    named = (
        calls.filter("conv_id is not null and call_id is not null")
        .groupBy(*LINK)
        .agg(F.min(F.struct("turn", "after_call_id")).alias("_call"), F.count(F.lit(1)).alias("_copies"))
    )
    order = _order(named.select(*LINK, "_call.turn", "_call.after_call_id"))
    returned = messages.filter("role = 'tool_result'").select(*LINK, "turn", F.coalesce("text", F.lit("")).alias("text"))
    results = (
        returned.filter("conv_id is not null and call_id is not null")
        .groupBy(*LINK)
        .agg(F.min(F.struct("turn", "text")).alias("_result"))
    )
    linked = named.select(*LINK, "_copies").join(order, LINK).join(results.hint("shuffle_hash"), LINK, "left")
    parameters = (
        schemas.groupBy("tool")
        .agg(F.collect_set(F.when(F.col("name").isNotNull(), F.struct("name", "type", "required"))).alias("_parameters"))
    )
    checked = (
        calls.join(linked, LINK, "left")
        .join(parameters, "tool", "left")
        .withColumn("_exact", _exact("arguments"))
        .withColumn("_arguments", F.from_json("arguments", "map<string,variant>", {"mode": "PERMISSIVE"}))
        .select(
            "conv_id",
            F.coalesce("ready_turn", "turn").alias("ready_turn"),
            F.when(F.col("_copies").isNull(), F.lit(0)).otherwise(F.col("depth")).alias("depth"),
            "turn",
            F.lit("tool_call").alias("role"),
            "call_id",
            F.array_compact(
                F.concat(
                    _problems("_arguments", "_parameters"),
                    F.array(
                        F.when(F.col("_result").isNull(), "no result"),
                        F.when(F.col("_copies") > 1, "repeated call id"),
                        F.when(F.col("_copies").isNotNull() & F.col("depth").isNull(), "calls wait for each other"),
                    ),
                )
            ).alias("problems"),
            F.to_json(
                F.struct(
                    F.when(F.col("_exact"), F.try_parse_json("arguments"))
                    .otherwise(F.col("arguments").cast("variant"))
                    .alias("arguments"),
                    F.col("call_id").alias("id"),
                    F.col("_result.text").alias("result"),
                    F.lit("tool_call").alias("role"),
                    F.col("tool").alias("tool"),
                )
            ).alias("json"),
        )
    )
    plain = messages.filter("role is null or role not in ('tool_call', 'tool_result')").select(
        "conv_id",
        F.col("turn").alias("ready_turn"),
        F.lit(0).cast("bigint").alias("depth"),
        "turn",
        "role",
        F.lit(None).cast("string").alias("call_id"),
        F.array().cast("array<string>").alias("problems"),
        F.to_json(F.struct(F.coalesce("text", F.lit("")).alias("content"), F.col("role"))).alias("json"),
    )
    # Equal results of one turn are counted, so that all but the one in use come back.
    copies = returned.groupBy(*LINK, "turn", "text").agg(F.count(F.lit(1)).alias("_rows"))
    used = linked.select(*LINK, F.col("_result").alias("_used"), F.lit(True).alias("_called"))
    in_use = F.col("_used").eqNullSafe(F.struct("turn", "text")).cast("int")
    unused = (
        copies.join(used, LINK, "left")
        .withColumn("_rows", F.col("_rows") - in_use)
        .filter("_rows > 0")
        .withColumn("_row", F.explode(F.sequence(F.lit(1).cast("bigint"), "_rows")))
        .select(
            "conv_id",
            F.col("turn").alias("ready_turn"),
            F.lit(0).cast("bigint").alias("depth"),
            "turn",
            F.lit("tool_result").alias("role"),
            "call_id",
            F.array(F.when(F.col("_called"), "repeated result").otherwise("result without call")).alias("problems"),
            F.to_json(
                F.struct(F.col("text").alias("content"), F.col("call_id").alias("id"), F.lit("tool_result").alias("role"))
            ).alias("json"),
        )
    )
    return plain.unionByName(checked).unionByName(unused)
