"""Learner profile exports: one JSON object per line.

Each line is parsed into a variant, which infers the record's own fields and
types: keys differ by case, and a field that is an array on one line and text
on another harms neither. A line that is not one complete JSON object is kept
whole as a corrupt record instead of failing the scan. An object that holds a
key twice is read if the session option REPEATED_KEYS is on, else it is
corrupt too.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

REPEATED_KEYS = "spark.sql.variant.allowDuplicateKeys"


def read_profiles(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Profiles from JSON-lines files."""
    return profiles_from_lines(spark.read.text(paths).withColumnRenamed("value", "line"))


def _complete_object(line: Column) -> Column:
    """The line as a variant if it is one JSON object and nothing more, else null.

    The parser stops after the first value. As the only item of an array and
    as the only field of an object, a value can have no text after it.
    """
    in_array = F.try_parse_json(F.concat(F.lit("["), line, F.lit("]")))
    in_object = F.try_parse_json(F.concat(F.lit('{"record":'), line, F.lit("}")))
    record = F.try_variant_get(in_object, "$.record", "variant")
    alone = in_array.isNotNull() & F.try_variant_get(in_array, "$[1]", "variant").isNull()
    return F.when(alone & F.schema_of_variant(record).startswith("OBJECT"), record)


def profiles_from_lines(profile_lines: DataFrame) -> DataFrame:
    """Name, age, city, tags and signup of each line that is not blank.

    `age` is a JSON integer or text made of digits; anything else gives null.
    """
    lines = profile_lines.filter(F.col("line").rlike(r"[^ \t\r\n]"))
    records = lines.select("line", _complete_object(F.col("line")).alias("record"))

    def field(name: str, kind: str = "string") -> Column:
        return F.try_variant_get("record", f"$.{name}", kind)

    age_type = F.schema_of_variant(field("age", "variant"))
    digits = (age_type == "STRING") & field("age").rlike(r"^[0-9]+\z")
    return records.select(
        field("name").alias("name"),
        F.when((age_type == "BIGINT") | digits, field("age").try_cast("long")).alias("age"),
        field("city").alias("city"),
        field("tags", "array<string>").alias("tags"),
        field("signup").alias("signup"),
        F.when(F.col("record").isNull(), F.col("line")).alias("corrupt_record"),
    )
