"""Parsing text that must be exactly one JSON value."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_json_value(df: DataFrame, name: str, text: Column) -> DataFrame:
    """``df`` with the VARIANT column ``name``: null unless ``text`` is one JSON
    value.  It is parsed in brackets, since the parser ignores what follows the
    first value."""
    only = F.when(F.try_variant_get("_all", "$[1]", "variant").isNull(), F.try_variant_get("_all", "$[0]", "variant"))
    return df.withColumn("_all", F.try_parse_json(F.concat(F.lit("["), text, F.lit("]")))).withColumn(name, only).drop("_all")
