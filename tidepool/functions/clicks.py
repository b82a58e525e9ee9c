"""Decoding and encoding of click-event messages.

A click payload is a UTF-8 JSON object ``{"uid", "event_time", "os_type",
"click_count"}``.  Producers are sloppy, so the decoder is type-aware: the
payload is parsed once into a VARIANT and each field is checked for its JSON
type before it is converted.

Field rules:

* ``uid`` and ``os_type`` count only when they are JSON strings (exact text).
* ``click_count`` is a JSON number or a numeric string, truncated toward zero
  to an int (``3.0`` and ``"3"`` give 3, ``2.7`` gives 2); anything else is null.
* ``event_time`` is epoch milliseconds written as a number or a digit string; its
  text is kept if it is any number or string.

A payload that names a field twice is ambiguous and counts as no JSON object.

``decode_clicks`` adds the decoded fields plus check flags to a DataFrame with
a binary ``value`` column; everything stays a native expression so it runs in
whole-stage code generation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidepool.functions.binary import utf8_text

# The declared schema of a click message: each field and the type it is
# decoded to (event_time is epoch milliseconds).
CLICK_SCHEMA = {"uid": "string", "event_time": "bigint", "os_type": "string", "click_count": "int"}
CLICK_FIELDS = list(CLICK_SCHEMA)

# Type names reported by schema_of_variant for JSON numbers.
NUMERIC_TYPE = r"^(TINYINT|SMALLINT|INT|BIGINT|FLOAT|DOUBLE|DECIMAL\(.*\))$"


def is_json_object(text: Column, parsed: Column) -> Column:
    """True when ``text`` parsed as JSON and is an object: valid JSON whose
    first non-blank character is ``{`` (cheaper than describing the value)."""
    return F.coalesce(parsed.isNotNull() & text.rlike(r"^[ \t\n\r]*\{"), F.lit(False))


def _field(v: Column, name: str) -> Column:
    return F.try_variant_get(v, f"$.{name}", "variant")


def _field_type(v: Column, name: str) -> Column:
    return F.schema_of_variant(_field(v, name))


def decode_clicks(df: DataFrame, value_col: str = "value") -> DataFrame:
    """Add decoded click fields and check flags.

    Added columns: ``is_object`` (value is valid UTF-8 holding a JSON object),
    ``uid``, ``os_type``, ``click_count`` (int), ``event_time`` (text as
    written), ``event_time_ms`` (bigint), and flags ``has_uid``, ``has_count``,
    ``has_time``.  Helper columns start with ``_`` and are dropped.
    """
    text = utf8_text(F.col(value_col))
    out = (df
           # In brackets, since the parser ignores what follows the first value.
           .withColumn("_all", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]"))))
           .withColumn("_v", F.when(F.try_variant_get("_all", "$[1]", "variant").isNull(),
                                    F.try_variant_get("_all", "$[0]", "variant")))
           .withColumn("is_object", is_json_object(text, F.col("_v")))
           .withColumn("_tu", _field_type(F.col("_v"), "uid"))
           .withColumn("_to", _field_type(F.col("_v"), "os_type"))
           .withColumn("_tc", _field_type(F.col("_v"), "click_count"))
           .withColumn("_tt", _field_type(F.col("_v"), "event_time")))
    v = F.col("_v")
    is_obj = F.col("is_object")
    count_dec = F.try_variant_get(v, "$.click_count", "decimal(38,18)")
    count_ok = is_obj & (F.col("_tc").rlike(NUMERIC_TYPE)
                         | ((F.col("_tc") == "STRING") & count_dec.isNotNull()))
    time_text = F.try_variant_get(v, "$.event_time", "string")
    time_is_number = F.col("_tt").rlike(NUMERIC_TYPE)
    time_is_digits = (F.col("_tt") == "STRING") & time_text.rlike(r"^[0-9]+\z")
    time_ms = F.when(time_is_number,
                     F.try_variant_get(v, "$.event_time", "decimal(38,18)").try_cast("bigint")
                     ).when(time_is_digits, time_text.try_cast("bigint"))
    out = (out
           .withColumn("has_uid", is_obj & F.coalesce(F.col("_tu") == "STRING", F.lit(False)))
           .withColumn("has_count", F.coalesce(count_ok, F.lit(False)))
           .withColumn("has_time", is_obj & F.coalesce(time_is_number | time_is_digits, F.lit(False)))
           .withColumn("uid", F.when(F.col("has_uid"), F.try_variant_get(
               v, "$.uid", CLICK_SCHEMA["uid"])))
           .withColumn("os_type", F.when(is_obj & (F.col("_to") == "STRING"),
                                         F.try_variant_get(v, "$.os_type", CLICK_SCHEMA["os_type"])))
           .withColumn("click_count", F.when(F.col("has_count"),
                                             count_dec.try_cast(CLICK_SCHEMA["click_count"])))
           .withColumn("event_time", F.when(is_obj & (time_is_number | (F.col("_tt") == "STRING")), time_text))
           .withColumn("event_time_ms", F.when(F.col("has_time"),
                                               time_ms.cast(CLICK_SCHEMA["event_time"]))))
    return out.drop("_all", "_v", "_tu", "_to", "_tc", "_tt")


def click_status(df: DataFrame, value_col: str = "value") -> Column:
    """First failing check of a decoded record, or ``ok``.

    Order: null_value, not_json, missing_uid, missing_count, missing_time.
    """
    return (F.when(F.col(value_col).isNull(), F.lit("null_value"))
            .when(~F.col("is_object"), F.lit("not_json"))
            .when(~F.col("has_uid"), F.lit("missing_uid"))
            .when(~F.col("has_count"), F.lit("missing_count"))
            .when(~F.col("has_time"), F.lit("missing_time"))
            .otherwise(F.lit("ok")))


def encode_click(uid: Column, event_time_ms: Column, os_type: Column,
                 click_count: Column) -> Column:
    """The four-field JSON message; nulls are written as JSON null."""
    return F.to_json(
        F.struct(uid.alias("uid"), event_time_ms.cast("bigint").alias("event_time"),
                 os_type.alias("os_type"), click_count.cast("int").alias("click_count")),
        {"ignoreNullFields": "false"})
