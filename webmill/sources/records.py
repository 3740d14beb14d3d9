"""Business, review and reviewer records, and award record files.

Records are read with declared schemas, never inferred.  Business
attributes arrive as JSON object text and are parsed to a string map: JSON
booleans become 'true'/'false', numbers their decimal text, strings their
unquoted text and a nested object its compact JSON text.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from webmill.sources.tables import table_path

BUSINESS_SCHEMA = (
    "business_id string, name string, city string, categories array<string>, "
    "attributes string, review_count int"
)
REVIEW_SCHEMA = (
    "review_id string, user_id string, business_id string, stars int, date string, "
    "text string, useful int"
)
REVIEWER_SCHEMA = (
    "user_id string, name string, review_count int, member_since string, friends array<string>"
)
PERSONAL_RATING_SCHEMA = "item_id string, stars int"
AWARD_TEXT_SCHEMA = "file_name string, body string"


def read_records(spark: SparkSession, data_dir: str, name: str, schema: str) -> DataFrame:
    """Read table ``name`` of ``data_dir`` with a declared schema."""
    return spark.read.schema(schema).parquet(table_path(data_dir, name))


def _typed_values(text: Column) -> Column:
    """Values of a JSON object with their types; NULL for other text and for repeated keys."""
    return F.try_variant_get(F.try_parse_json(text), "$", "map<string,variant>")


def parse_attributes(text: Column) -> Column:
    """JSON object text to ``map<string,string>``; NULL when not a JSON object."""
    # Inside brackets, text after the object makes the whole value malformed.
    parsed = F.from_json(F.concat(F.lit("["), text, F.lit("]")), "array<map<string,string>>", {"allowSingleQuotes": "false"})

    def exact(both: Column) -> Column:
        """Decimals that a double cannot hold, or would print with an exponent, in full, in nested objects too."""

        def value(key: Column, found: Column) -> Column:
            typed = both["typed"][key]
            is_long = found.rlike(r"[0-9.]{17}|[0-9]E-?[0-9]") & F.schema_of_variant(typed).rlike("^(DECIMAL|OBJECT)")
            return F.when(is_long, typed.cast("string")).otherwise(found)

        return F.when(F.size(both["parsed"]) == 1, F.transform_values(both["parsed"][0], value))

    return F.transform(F.array(F.struct(parsed.alias("parsed"), _typed_values(text).alias("typed"))), exact)[0]


def object_keys(text: Column) -> Column:
    """Keys of a JSON object whose values are objects themselves, not text that looks like one."""
    return F.map_keys(F.map_filter(_typed_values(text), lambda _, v: F.schema_of_variant(v).startswith("OBJECT")))


def business_records(businesses: DataFrame, category: str = "Restaurants") -> DataFrame:
    """One row per business with parsed attributes and an ``is_restaurant`` flag.

    ``object_keys`` names the attributes whose values are JSON objects.

    Copies of a business row are identical, so any one is kept.
    """
    return (
        businesses.select("business_id", "name", "city", "categories", "attributes")
        .dropDuplicates(["business_id"])
        .select(
            "business_id",
            "name",
            "city",
            "categories",
            parse_attributes(F.col("attributes")).alias("attributes"),
            object_keys(F.col("attributes")).alias("object_keys"),
            F.coalesce(F.array_contains("categories", category), F.lit(False)).alias("is_restaurant"),
        )
    )


def bad_attribute_records(businesses: DataFrame) -> DataFrame:
    """Business rows whose attribute text is present but not a JSON object."""
    return businesses.where(
        F.col("attributes").isNotNull() & parse_attributes(F.col("attributes")).isNull()
    ).select("business_id", "attributes")
