"""Normalization of raw feed messages into typed transaction records.

One pass over the feed parses each message once into a VARIANT, checks the
fields a transaction must carry, and builds the nested record with its
totals and fee.  Messages that fail a check keep their text and get a
reason instead; nothing is dropped, so valid plus quarantined messages are
the whole input.  All of it is one narrow projection: no shuffle except the
de-duplication of landed copies (rows equal in ``seq``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from satflow.functions import json_fields as J
from satflow.functions.money import SATOSHI_PER_BTC, ordered_sum_sql

_DOC = "_doc"
_INS = "_ins"
_OUTS = "_outs"
_VIN = "_vin"
_VOUT = "_vout"
_USED_INS = "_used_ins"
_USED_OUTS = "_used_outs"
_TOTAL_IN = "_total_in"
_TOTAL_OUT = "_total_out"

HEADER_LONGS = ["lock_time", "ver", "size", "time", "tx_index", "vin_sz", "vout_sz"]

# The JSON type shape of a well-formed input and output element.  An element
# with exactly this shape passes every field check, so the checks run only
# for elements that differ (digit strings, NaN text, missing or extra fields).
CANONICAL_INPUT = ('{"sequence":1,"script":"s","prev_out":{"spent":true,"tx_index":1,'
                   '"type":0,"addr":"a","value":1,"n":0,"script":"p"}}')
CANONICAL_OUTPUT = '{"spent":false,"tx_index":1,"type":0,"addr":"a","value":1,"n":0,"script":"o"}'

# Typed forms the used elements are cast to in one step each.
INPUT_ARRAY_TYPE = ("array<struct<sequence:bigint,script:string,prev_out:struct<spent:boolean,"
                    "tx_index:bigint,type:bigint,addr:string,value:double,n:bigint,"
                    "script:string>>>")
OUTPUT_ARRAY_TYPE = ("array<struct<spent:boolean,tx_index:bigint,type:bigint,addr:string,"
                     "value:bigint,n:bigint,script:string>>")


_CANON_IN = "_canon_in"
_CANON_OUT = "_canon_out"


def _shape_is(e: str, canonical_col: str) -> str:
    return f"(schema_of_variant({e}) = {canonical_col})"


def _input_ok(e: str) -> str:
    """Every field a used input must carry, with its JSON type."""
    checks = [
        J.is_long(e, "$.sequence"),
        J.is_string(e, "$.script"),
        J.is_boolean(e, "$.prev_out.spent"),
        J.is_long(e, "$.prev_out.tx_index"),
        J.is_long(e, "$.prev_out.type"),
        J.is_double(e, "$.prev_out.value"),
        J.is_long(e, "$.prev_out.n"),
        J.is_string(e, "$.prev_out.script"),
    ]
    return " AND ".join(checks)


def _input_addr_ok(e: str) -> str:
    return J.is_string(e, "$.prev_out.addr")


def _output_ok(e: str) -> str:
    """Every field a used output must carry; its address is optional."""
    checks = [
        J.is_boolean(e, "$.spent"),
        J.is_long(e, "$.tx_index"),
        J.is_long(e, "$.type"),
        J.is_long(e, "$.value"),
        J.is_long(e, "$.n"),
        J.is_string(e, "$.script"),
    ]
    return " AND ".join(checks)


def _reason_sql() -> str:
    """First failed check, in reading order; NULL for a valid message."""
    d = _DOC
    rules = [
        (f"{d} IS NULL", "'not valid JSON'"),
        (f"NOT {J.is_string(d, '$.op')}", "'op missing or not a string'"),
        (f"{J.get(d, '$.x', 'variant')} IS NULL OR is_variant_null({J.get(d, '$.x', 'variant')})",
         "'x missing or null'"),
        (f"NOT {J.is_string(d, '$.x.hash')}", "'hash missing, null or not a string'"),
    ]
    for name in HEADER_LONGS:
        rules.append((f"NOT {J.is_long(d, '$.x.' + name)}",
                      f"'{name} missing or not an integer'"))
    rules += [
        (f"NOT {J.is_string(d, '$.x.relayed_by')}", "'relayed_by missing or not a string'"),
        (f"{_INS} IS NULL", "'inputs missing or not an array'"),
        (f"{_OUTS} IS NULL", "'out missing or not an array'"),
        (f"{_VIN} > size({_INS})", "'vin_sz larger than inputs'"),
        (f"{_VOUT} > size({_OUTS})", "'vout_sz larger than out'"),
        (f"NOT forall({_USED_INS}, e -> {_shape_is('e', _CANON_IN)} "
         f"OR ({_input_ok('e')} AND {_input_addr_ok('e')}))",
         f"CASE WHEN NOT forall({_USED_INS}, e -> {_input_ok('e')}) "
         "THEN 'input field missing or of the wrong type' "
         "ELSE 'input addr null or absent' END"),
        (f"NOT forall({_USED_OUTS}, e -> {_shape_is('e', _CANON_OUT)} "
         f"OR {_output_ok('e')})",
         "'output field missing or of the wrong type'"),
    ]
    whens = " ".join(f"WHEN coalesce({cond}, true) THEN {reason}" for cond, reason in rules)
    return f"CASE {whens} END"


def _integer_amount(e: str, path: str) -> str:
    """The amount as a bigint when it is a JSON integer or a digit string."""
    t = J.json_type(e, path)
    return (f"CASE WHEN {t} IN ('BIGINT', 'INT', 'SMALLINT', 'TINYINT') OR ({t} = 'STRING' "
            f"AND {J.get(e, path, 'string')} RLIKE '^-?[0-9]+$') "
            f"THEN {J.get(e, path, 'bigint')} END")


def _with_amounts(parsed: DataFrame) -> DataFrame:
    """Parsed messages with the inputs and outputs they list, and those of them that they use."""
    d = _DOC
    arrays = parsed.select(
        "*",
        F.expr(J.get(d, "$.x.inputs", "array<variant>")).alias(_INS),
        F.expr(J.get(d, "$.x.out", "array<variant>")).alias(_OUTS),
        F.expr(J.get(d, "$.x.vin_sz", "bigint")).alias(_VIN),
        F.expr(J.get(d, "$.x.vout_sz", "bigint")).alias(_VOUT),
    )
    return arrays.select(
        "*",
        F.expr(f"slice({_INS}, 1, greatest(coalesce({_VIN}, 0), 0))").alias(_USED_INS),
        F.expr(f"slice({_OUTS}, 1, greatest(coalesce({_VOUT}, 0), 0))").alias(_USED_OUTS),
    )


def check_feed(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Each message parsed once, with its fate and its totals but no record yet.

    Returns the input columns plus ``reason`` (NULL when the message is a valid
    transaction), ``ok``, the parsed document and the left-to-right BTC totals.
    """
    parsed = feed.withColumn(_DOC, F.expr(f"try_parse_json({value_col})")).select(
        "*",
        # Folded to constants once, outside the per-element lambdas.
        F.expr(f"schema_of_variant(parse_json('{CANONICAL_INPUT}'))").alias(_CANON_IN),
        F.expr(f"schema_of_variant(parse_json('{CANONICAL_OUTPUT}'))").alias(_CANON_OUT),
    )
    spent = f"{J.get('e', '$.prev_out.value', 'double')} / {SATOSHI_PER_BTC}D"
    received = f"CAST({J.get('e', '$.value', 'bigint')} AS DOUBLE) / {SATOSHI_PER_BTC}D"
    return _with_amounts(parsed).withColumn("reason", F.expr(_reason_sql())).select(
        *feed.columns, "reason", F.col("reason").isNull().alias("ok"), _DOC,
        F.expr(ordered_sum_sql(_USED_INS, spent)).alias(_TOTAL_IN),
        F.expr(ordered_sum_sql(_USED_OUTS, received)).alias(_TOTAL_OUT))


def _record_columns() -> dict[str, Column]:
    """``key``, ``op`` and ``x`` of a valid message that ``check_feed`` and ``_with_amounts`` went over."""
    d = _DOC
    n_in = f"greatest(coalesce({_VIN}, 0), 0)"
    n_out = f"greatest(coalesce({_VOUT}, 0), 0)"
    typed_ins = f"slice({J.get(d, '$.x.inputs', INPUT_ARRAY_TYPE)}, 1, {n_in})"
    typed_outs = f"slice({J.get(d, '$.x.out', OUTPUT_ARRAY_TYPE)}, 1, {n_out})"
    inputs = F.expr(
        f"transform({typed_ins}, e -> named_struct('sequence', e.sequence, 'script', e.script, "
        "'prev_out', named_struct('spent', e.prev_out.spent, 'tx_index', e.prev_out.tx_index, "
        "'type', e.prev_out.type, 'addr', e.prev_out.addr, "
        f"'value', e.prev_out.value / {SATOSHI_PER_BTC}D, 'n', e.prev_out.n, "
        "'script', e.prev_out.script)))")
    out_addr = J.string_or_default(f"{_USED_OUTS}[i]", "$.addr", "null")
    outputs = F.expr(
        f"transform({typed_outs}, (o, i) -> named_struct('spent', o.spent, "
        f"'tx_index', o.tx_index, 'type', o.type, 'addr', {out_addr}, "
        f"'value', CAST(o.value AS DOUBLE) / {SATOSHI_PER_BTC}D, 'n', o.n, 'script', o.script))")
    tx_hash = F.expr(J.get(d, "$.x.hash", "string"))
    return {
        "key": tx_hash,
        "op": F.expr(J.get(d, "$.op", "string")),
        "x": F.struct(
            *[F.expr(J.get(d, f"$.x.{n}", "bigint")).alias(n) for n in HEADER_LONGS],
            tx_hash.alias("hash"),
            F.expr(J.get(d, "$.x.relayed_by", "string")).alias("relayed_by"),
            inputs.alias("inputs"),
            outputs.alias("out"),
            F.col(_TOTAL_IN).alias("total_input"),
            F.col(_TOTAL_OUT).alias("total_output"),
            (F.col(_TOTAL_IN) - F.col(_TOTAL_OUT)).alias("fees"),
        ),
    }


def parse_feed(feed: DataFrame, value_col: str = "value",
               with_satoshi: bool = False) -> DataFrame:
    """Parse each message and decide its fate.

    Returns the input columns plus ``reason`` (NULL when the message is a
    valid transaction) and ``key``, ``op``, ``x`` (the typed record, NULL for
    quarantined messages).  ``with_satoshi`` adds ``_sat_in`` and ``_sat_out``,
    the used amounts as integers (NULL elements where not an integer).
    """
    extra = []
    if with_satoshi:
        extra = [
            F.expr(f"transform({_USED_INS}, e -> {_integer_amount('e', '$.prev_out.value')})")
            .alias("_sat_in"),
            F.expr(f"transform({_USED_OUTS}, e -> {J.get('e', '$.value', 'bigint')})")
            .alias("_sat_out"),
        ]
    return _with_amounts(check_feed(feed, value_col)).select(
        *feed.columns, "reason",
        *[F.when(F.col("ok"), c).alias(name) for name, c in _record_columns().items()],
        *extra,
    )


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per landed ``seq``: landed copies share seq, ts and value."""
    rest = [F.first(c).alias(c) for c in feed.columns if c != "seq"]
    return feed.groupBy("seq").agg(*rest).select(*feed.columns)


def _outcomes(parsed: DataFrame) -> DataFrame:
    """Tag each parsed message valid or quarantined without re-validating it.

    A filter on ``reason`` would be pushed below the projection that computes
    it and evaluate the checks twice; exploding a one-element array keeps the
    checks in a single projection.
    """
    outcome = F.struct(
        F.col("reason").isNull().alias("ok"),
        "seq", "ts", "value", "reason", "key", "op", "x")
    return parsed.select(F.explode(F.array(outcome)).alias("o")).select("o.*")


def normalize_transactions(feed: DataFrame) -> DataFrame:
    """Typed records (seq, ts, key, op, x) of the valid messages, one per seq."""
    good, _ = split_feed(feed)
    return good


def quarantine(feed: DataFrame) -> DataFrame:
    """Messages normalization rejects, one per seq, with the reason."""
    _, bad = split_feed(feed)
    return bad


def split_feed(feed: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both outcomes of one parse: typed records and quarantined messages.

    Copies are dropped after the checks: only what the caller goes on to read
    is then held for it, so for a few measures no message text is sorted.
    """
    checked = distinct_messages(check_feed(feed))
    good = _with_amounts(checked.filter("ok")).select(
        "seq", "ts", *[c.alias(name) for name, c in _record_columns().items()])
    bad = checked.filter("NOT ok").select("seq", "ts", "value", "reason")
    return good, bad


def write_outcomes(feed: DataFrame, path: str) -> tuple[str, str]:
    """Write the typed table and the quarantine table side by side, in one pass.

    Both land under ``path`` as sibling folders ``outcome=typed`` and
    ``outcome=quarantine`` of one partitioned write, so the feed is read and
    parsed once and nothing is cached.  Returns the two folders.
    """
    tagged = _outcomes(parse_feed(distinct_messages(feed)))
    out = tagged.select(
        F.when(F.col("ok"), "typed").otherwise("quarantine").alias("outcome"),
        "seq", "ts", "key", "op", "x",
        F.when(~F.col("ok"), F.col("value")).alias("value"), "reason")
    out.write.mode("overwrite").partitionBy("outcome").parquet(path)
    return f"{path}/outcome=typed", f"{path}/outcome=quarantine"


def read_typed_outcome(spark, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select("seq", "ts", "key", "op", "x")


def read_quarantine_outcome(spark, folder: str) -> DataFrame:
    return spark.read.parquet(folder).select("seq", "ts", "value", "reason")


def flatten_inputs(typed: DataFrame) -> DataFrame:
    """One row per used input of each typed record, numbered from 0."""
    return typed.select(
        "seq", "key", F.col("x.tx_index").alias("tx_index"),
        F.posexplode("x.inputs").alias("pos", "i"),
    ).select(
        "seq", "key", "tx_index", F.col("pos").cast("int").alias("pos"),
        F.col("i.sequence").alias("sequence"),
        F.col("i.script").alias("script"),
        F.col("i.prev_out.tx_index").alias("prev_tx_index"),
        F.col("i.prev_out.n").alias("prev_n"),
        F.col("i.prev_out.type").alias("prev_type"),
        F.col("i.prev_out.spent").alias("prev_spent"),
        F.col("i.prev_out.addr").alias("addr"),
        F.col("i.prev_out.script").alias("prev_script"),
        F.col("i.prev_out.value").alias("value"),
    )


def flatten_outputs(typed: DataFrame) -> DataFrame:
    """One row per used output of each typed record, numbered from 0."""
    return typed.select(
        "seq", "key", F.col("x.tx_index").alias("tx_index"),
        F.posexplode("x.out").alias("pos", "o"),
    ).select(
        "seq", "key", "tx_index", F.col("pos").cast("int").alias("pos"),
        F.col("o.tx_index").alias("out_tx_index"),
        F.col("o.n").alias("n"),
        F.col("o.type").alias("type"),
        F.col("o.spent").alias("spent"),
        F.col("o.script").alias("script"),
        F.col("o.addr").alias("addr"),
        F.col("o.value").alias("value"),
    )


def _satoshi_sum_sql(array_sql: str) -> str:
    """Exact integer sum of satoshi amounts; NULL when any amount is not an integer."""
    return (f"CASE WHEN forall({array_sql}, e -> e IS NOT NULL) THEN "
            f"aggregate({array_sql}, CAST(0 AS BIGINT), (acc, e) -> try_add(acc, e)) END")


def transaction_totals(feed: DataFrame) -> DataFrame:
    """Per valid message: left-to-right BTC totals beside exact satoshi totals.

    The satoshi sums come from the message's own integer amounts, so they are
    exact; the BTC totals are the left-to-right double sums that decide the
    size band.
    """
    parsed = parse_feed(distinct_messages(feed), with_satoshi=True)
    return parsed.filter(F.col("reason").isNull()).select(
        "seq", "key",
        F.col("x.total_input").alias("total_input"),
        F.col("x.total_output").alias("total_output"),
        F.col("x.fees").alias("fees"),
        F.expr(_satoshi_sum_sql("_sat_in")).alias("sat_input"),
        F.expr(_satoshi_sum_sql("_sat_out")).alias("sat_output"),
    ).withColumn("sat_fee", F.col("sat_input") - F.col("sat_output"))
