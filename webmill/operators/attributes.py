"""Restaurant attributes: flattening, vocabulary, alignment, coding, imputation.

Attributes are a string map per business (see
:func:`webmill.sources.records.business_records`).  Nested objects are
lifted one level inside each row with higher-order functions, so no shuffle
is needed to resolve name collisions.  Every restaurant then gets one cell
per vocabulary name; cells are coded to numbers, and missing cells are
filled by a low-rank model fitted to the known ones.
"""

from __future__ import annotations

from itertools import chain

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from webmill.operators.ids import dense_ids, sorted_index
from webmill.operators.recommend import als_fit
from webmill.sources.records import parse_attributes

# The attribute left out of the vocabulary.
EXCLUDED_ATTRIBUTES = ("Accepts Insurance",)

# Ordinal codebook: attribute name -> value text -> code.  Two pairs of
# levels deliberately share a code (very_loud with loud, 4 with 3).
ORDINAL_CODES = {
    "Ages Allowed": {"allages": 0, "18plus": 1, "19plus": 2, "21plus": 3},
    "Alcohol": {"none": 0, "beer_and_wine": 1, "full_bar": 2},
    "Attire": {"casual": 0, "dressy": 1, "formal": 2},
    "BYOB/Corkage": {"no": 0, "yes_free": 1, "yes_corkage": 2},
    "Noise Level": {"quiet": 0, "average": 1, "loud": 2, "very_loud": 2},
    "Price Range": {"1": 0, "2": 1, "3": 2, "4": 2},
    "Smoking": {"no": 0, "outdoor": 1, "yes": 2},
    "Wi-Fi": {"no": 0, "free": 1, "paid": 2},
}
# Every other attribute is yes/no, aligned to '1' and '0'.
BINARY_CODES = {"0": 0, "1": 1}

_SEP = "\u0000"


def flatten_attribute_map(attrs: Column, object_keys: Column) -> Column:
    """Lift nested objects of an attribute map one level; returns ``array<struct<name, value>>``.

    A key whose value is a JSON object is replaced by the object's keys;
    ``object_keys`` lists those keys.  Where it is NULL (the record repeats a
    key), a value that reads as an object counts as one.  When names collide, a top-level key wins, then the key under the
    lowest parent name (code-point order).
    """

    def expand(e: Column) -> Column:
        nested = parse_attributes(e["value"])
        is_object = F.coalesce(F.array_contains(object_keys, e["key"]), e["value"].startswith("{") & nested.isNotNull())
        lifted = F.transform(
            F.map_entries(nested),
            lambda c: F.struct(c["key"].alias("name"), F.lit(1).alias("level"), e["key"].alias("parent"),
                               c["value"].alias("value")),
        )
        own = F.array(F.struct(e["key"].alias("name"), F.lit(0).alias("level"), F.lit("").alias("parent"),
                               e["value"].alias("value")))
        return F.when(is_object, lifted).otherwise(own)

    ordered = F.array_sort(F.flatten(F.transform(F.map_entries(attrs), expand)))

    def keep_first(acc: Column, x: Column) -> Column:
        same = (F.size(acc) > 0) & (F.element_at(acc, -1)["name"] == x["name"])
        return F.when(same, acc).otherwise(
            F.concat(acc, F.array(F.struct(x["name"].alias("name"), x["value"].alias("value"))))
        )

    return F.aggregate(ordered, F.array().cast("array<struct<name:string,value:string>>"), keep_first)


def restaurants(records: DataFrame) -> DataFrame:
    """``business_id, attributes, object_keys`` of the distinct restaurants of parsed business records."""
    return records.where("is_restaurant").select("business_id", "attributes", "object_keys")


def flatten_attributes(restaurant_records: DataFrame) -> DataFrame:
    """``business_id, name, value``: one row per restaurant and flattened name."""
    return restaurant_records.select(
        "business_id", F.inline(flatten_attribute_map(F.col("attributes"), F.col("object_keys")))
    )


def attribute_vocabulary(flat: DataFrame, exclude: tuple[str, ...] = EXCLUDED_ATTRIBUTES) -> DataFrame:
    """Sorted distinct names, numbered ``j`` 0..n-1: ``name, j``."""
    names = flat.select("name").where(~F.col("name").isin(*exclude)).distinct()
    return sorted_index(names, ["name"], "j").select("name", F.col("j").cast("int"))


def align_attributes(restaurant_ids: DataFrame, flat: DataFrame, vocab: DataFrame) -> DataFrame:
    """One cell per restaurant and vocabulary name: ``business_id, j, name, value``.

    true becomes '1', false '0', an absent name NULL; other text is kept.
    Each restaurant row is expanded to the vocabulary width by a generated
    index sequence and joined to the vocabulary on it (an equi-join, not a
    cross join); the attribute values come in by a left join.
    """
    width = vocab.count()
    if width == 0:
        return restaurant_ids.sparkSession.createDataFrame([], "business_id string, j int, name string, value string")
    cells = restaurant_ids.select("business_id", F.explode(F.sequence(F.lit(0), F.lit(width - 1))).alias("j"))
    value = F.col("value")
    return (
        cells.join(vocab, "j")
        .join(flat.select("business_id", "name", "value"), ["business_id", "name"], "left")
        .select(
            "business_id",
            "j",
            "name",
            F.when(value == "true", "1").when(value == "false", "0").otherwise(value).alias("value"),
        )
    )


def attribute_domains(cells: DataFrame) -> DataFrame:
    """``name, values``: sorted distinct value texts of each name, missing as 'NA'."""
    return cells.groupBy("name").agg(
        F.sort_array(F.collect_set(F.coalesce(F.col("value"), F.lit("NA")))).alias("values")
    )


def non_binary_attributes(domains: DataFrame) -> DataFrame:
    """Domains that are not exactly ['0', '1', 'NA']."""
    return domains.where(F.col("values") != F.array(F.lit("0"), F.lit("1"), F.lit("NA")))


def _literal_map(d: dict[str, int]) -> Column:
    return F.create_map(*chain.from_iterable((F.lit(k), F.lit(float(v))) for k, v in d.items()))


def attribute_code(name: Column, value: Column) -> Column:
    """The codebook number of a cell, NULL for values outside the codebook."""
    ordinal = _literal_map(
        {f"{n}{_SEP}{v}": c for n, levels in ORDINAL_CODES.items() for v, c in levels.items()}
    )
    binary = _literal_map(BINARY_CODES)
    return F.when(value.isNull(), F.lit(None).cast("double")).when(
        name.isin(*ORDINAL_CODES), F.try_element_at(ordinal, F.concat(name, F.lit(_SEP), value))
    ).otherwise(F.try_element_at(binary, value))


def encode_ordinal(cells: DataFrame) -> DataFrame:
    """``business_id, j, code`` for aligned cells."""
    return cells.select("business_id", "j", attribute_code(F.col("name"), F.col("value")).alias("code"))


def split_observed_missing(coded: DataFrame) -> DataFrame:
    """``business_id, j, observed``: known cells (zeros included) versus cells to predict."""
    return coded.select("business_id", "j", F.col("code").isNotNull().alias("observed"))


def assemble_vectors(cells: DataFrame, width: int, value_col: str = "code") -> DataFrame:
    """Cells to fixed-width rows ``business_id, features``; holes are NULL.

    ``width`` is the vocabulary size; each row is built from at most
    ``width`` cells of one restaurant.
    """
    grouped = cells.groupBy("business_id").agg(
        F.map_from_entries(F.collect_list(F.struct("j", F.col(value_col).cast("double")))).alias("_cells")
    )
    if width == 0:
        return grouped.select("business_id", F.array().cast("array<double>").alias("features"))
    return grouped.select(
        "business_id",
        F.transform(F.sequence(F.lit(0), F.lit(width - 1)), lambda j: F.try_element_at("_cells", j)).alias("features"),
    )


def filter_complete_vectors(vectors: DataFrame) -> DataFrame:
    """Rows whose features contain no NULL."""
    return vectors.where(F.forall("features", lambda x: x.isNotNull()))


def matrix_shape(vectors: DataFrame) -> DataFrame:
    """``n_rows, n_cols`` (0 and 0 for no rows)."""
    return vectors.agg(
        F.count("*").alias("n_rows"), F.coalesce(F.max(F.size("features")), F.lit(0)).cast("bigint").alias("n_cols")
    )


def impute_attributes(coded: DataFrame, rank: int = 10, iterations: int = 10, reg: float = 0.01,
                      seed: int = 42) -> DataFrame:
    """Fill missing cells with a low-rank model of the known ones.

    Returns ``business_id, j, value, imputed``: known cells keep their code;
    missing cells of a restaurant and attribute that each have a known cell
    get the model's prediction; the others (cold rows) are left out.
    """
    ids = dense_ids(coded, "business_id").select(F.col("label").alias("business_id"), F.col("id").alias("user"))
    cells = coded.join(ids, "business_id").withColumn("item", F.col("j"))
    known = cells.where(F.col("code").isNotNull())
    train = known.select("user", "item", F.col("code").alias("rating"))
    model = als_fit(train, rank, iterations, reg, seed)
    predicted = model.transform(cells.where(F.col("code").isNull()).select("business_id", "j", "user", "item"))
    return known.select(
        "business_id", "j", F.col("code").alias("value"), F.lit(False).alias("imputed")
    ).unionByName(
        predicted.select("business_id", "j", F.col("prediction").cast("double").alias("value"),
                         F.lit(True).alias("imputed"))
    )
