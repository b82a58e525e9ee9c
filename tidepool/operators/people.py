"""Headerless ``name,age`` CSV lines.

Fields are split at commas; a double-quoted field may hold commas (and
doubled quotes) and loses its quotes.  ``name`` is the first field (null when
empty), ``age`` the second when it is an optional minus sign and digits
within 32-bit range, else null.  A line is malformed when it does not have
exactly two fields or its age is null.  Empty lines give no row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The declared schema of a people record: field and type.
PEOPLE_SCHEMA = {"name": "string", "age": "int"}

# One CSV field: a quoted field (with "" escapes) or a run of non-commas,
# starting at the line start or right after a comma.  The lookbehind (rather
# than consuming the comma) keeps an empty first field from hiding the next.
# Possessive repeats need no stack, however long a field is.
_FIELD = r'(?<=^|,)("(?:[^"]++|"")*+"|[^,]*+)'


def _unquote(field: Column) -> Column:
    quoted = field.startswith('"') & field.endswith('"') & (F.length(field) >= 2)
    inner = F.regexp_replace(F.substring(field, 2, 1 << 30), r'"$', "")
    return F.when(quoted, F.regexp_replace(inner, '""', '"')).otherwise(field)


def parse_people(lines: DataFrame, line_col: str = "line", keep: list[str] | None = None) -> DataFrame:
    """``keep`` columns plus ``name, age, malformed`` for every non-empty line."""
    keep = keep or []
    fields = F.regexp_extract_all(F.col(line_col), F.lit(_FIELD), 1)
    rows = lines.where(F.col(line_col) != "").select(*keep, fields.alias("_f"))
    name = _unquote(F.col("_f")[0])
    age_txt = _unquote(F.get(F.col("_f"), 1))
    age = F.when(age_txt.rlike(r"^-?[0-9]+\z"),
                 age_txt.try_cast("decimal(38,0)").try_cast(PEOPLE_SCHEMA["age"]))
    out = rows.select(*keep, F.when(name != "", name).cast(PEOPLE_SCHEMA["name"]).alias("name"),
                      age.alias("age"), F.size("_f").alias("_n"))
    return out.select(*keep, "name", "age",
                      ((F.col("_n") != 2) | F.col("age").isNull()).alias("malformed"))
