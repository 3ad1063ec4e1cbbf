"""Fixed record schemas of the transaction, block and membership streams.

Records are read with these schemas rather than inferred ones, so a stream
source can start before any file exists and a drifting writer is caught at
read time.
"""

from __future__ import annotations

from pyspark.sql import types as T

PREV_OUT = T.StructType([
    T.StructField("spent", T.BooleanType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("type", T.LongType()),
    T.StructField("addr", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("script", T.StringType()),
])

TX_INPUT = T.StructType([
    T.StructField("sequence", T.LongType()),
    T.StructField("script", T.StringType()),
    T.StructField("prev_out", PREV_OUT),
])

TX_OUTPUT = T.StructType([
    T.StructField("spent", T.BooleanType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("type", T.LongType()),
    T.StructField("addr", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("n", T.LongType()),
    T.StructField("script", T.StringType()),
])

TX_BODY = T.StructType([
    T.StructField("lock_time", T.LongType()),
    T.StructField("ver", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("tx_index", T.LongType()),
    T.StructField("vin_sz", T.LongType()),
    T.StructField("vout_sz", T.LongType()),
    T.StructField("hash", T.StringType()),
    T.StructField("relayed_by", T.StringType()),
    T.StructField("inputs", T.ArrayType(TX_INPUT)),
    T.StructField("out", T.ArrayType(TX_OUTPUT)),
    T.StructField("total_input", T.DoubleType()),
    T.StructField("total_output", T.DoubleType()),
    T.StructField("fees", T.DoubleType()),
])

# Raw feed: one landed message per row.
TX_FEED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("value", T.StringType()),
])

# Typed transaction records, keyed by transaction hash.
TX_TYPED = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("key", T.StringType()),
    T.StructField("op", T.StringType()),
    T.StructField("x", TX_BODY),
])

BLOCK_BODY = T.StructType([
    T.StructField("height", T.LongType()),
    T.StructField("n_tx", T.LongType()),
    T.StructField("time", T.LongType()),
    T.StructField("size", T.LongType()),
    T.StructField("prev_block", T.StringType()),
    T.StructField("tx_indexes", T.ArrayType(T.LongType())),
])

BLOCKS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("x_block", BLOCK_BODY),
])

BLOCK_MEMBERS = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("ts", T.TimestampType()),
    T.StructField("block_hash", T.StringType()),
    T.StructField("tx_index", T.LongType()),
])

EVENTS = T.StructType([
    T.StructField("event_id", T.LongType()),
    T.StructField("ts", T.TimestampNTZType()),
    T.StructField("user_id", T.LongType()),
    T.StructField("event_type", T.StringType()),
    T.StructField("value", T.DoubleType()),
    T.StructField("props", T.StringType()),
])

TABLE_SCHEMAS = {
    "tx_feed": TX_FEED,
    "tx_typed": TX_TYPED,
    "blocks": BLOCKS,
    "block_members": BLOCK_MEMBERS,
    "events": EVENTS,
}
