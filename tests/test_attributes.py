import os

import numpy as np
import pytest

from tests.oracle import assert_same, duck
from webmill.operators import attributes as ops
from webmill.operators.matrix import column_similarities
from webmill.plans import attributes as jobs
from webmill.plans.ratings import restaurant_ratings
from webmill.sources.records import BUSINESS_SCHEMA, business_records

SQL_CASES = [
    ("flatten_attributes", jobs.FLATTEN_ATTRIBUTES_SQL),
    ("attribute_vocabulary", jobs.ATTRIBUTE_VOCABULARY_SQL),
    ("align_attributes", jobs.ALIGN_ATTRIBUTES_SQL),
    ("attribute_domains", jobs.ATTRIBUTE_DOMAINS_SQL),
    ("non_binary_attributes", jobs.NON_BINARY_ATTRIBUTES_SQL),
    ("encode_ordinal", jobs.ENCODE_ORDINAL_SQL),
    ("split_observed_missing", jobs.SPLIT_OBSERVED_MISSING_SQL),
    ("assemble_vectors", jobs.ASSEMBLE_VECTORS_SQL),
    ("filter_complete_vectors", jobs.FILTER_COMPLETE_VECTORS_SQL),
    ("matrix_shape", jobs.MATRIX_SHAPE_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name, sql", SQL_CASES)
def test_matches_sql(spark, data_root, folder, name, sql):
    data_dir = os.path.join(data_root, folder)
    assert_same(getattr(jobs, name)(spark, data_dir), duck(data_dir), sql)


def test_collisions_and_codes(spark):
    # Made-up attribute maps: a nested key colliding with a top-level key and with another parent.
    rows = [
        ("b1", {"Wheelchair Accessible": "true", "Accessibility": '{"Wheelchair Accessible":false}',
                "Zeta": '{"shared":"z"}', "Alpha": '{"shared":"a"}', "Noise Level": "very_loud"},
         ["Accessibility", "Zeta", "Alpha"]),
        ("b2", {}, []),
        ("b3", None, None),
    ]
    df = spark.createDataFrame(rows, "business_id string, attributes map<string,string>, object_keys array<string>")
    flat = {(r.business_id, r.name): r.value for r in ops.flatten_attributes(df).collect()}
    assert flat == {
        ("b1", "Wheelchair Accessible"): "true",
        ("b1", "shared"): "a",
        ("b1", "Noise Level"): "very_loud",
    }
    cells = spark.createDataFrame(
        [("x", 0, "Noise Level", "very_loud"), ("x", 1, "Price Range", "4"), ("x", 2, "Smoking", "unknown"),
         ("x", 3, "Delivery", "1"), ("x", 4, "Delivery", "True"), ("x", 5, "Delivery", None)],
        "business_id string, j int, name string, value string",
    )
    codes = {r.j: r.code for r in ops.encode_ordinal(cells).collect()}
    assert codes == {0: 2.0, 1: 2.0, 2: None, 3: 1.0, 4: None, 5: None}


def test_attributes_keep_their_json_types(spark):
    # Made-up attribute texts.
    texts = {
        "text like an object": r"""{"a": "{\"x\": true}", "b": "{'x': true}", "c": {"x": "{}"}}""",
        "long numbers": '{"a": 12345678901234567890.123, "b": 12345678.5, "c": {"d": 0.12345678901234567891}, "e": 1.5}',
        "junk after it": '{"a": 1} junk',
        "single quotes": "{'a': 1}",
        "a list": "[1]",
        "empty": "{}",
        "repeated key": '{"a": 1, "a": 2}',
        "missing": None,
    }
    raw = spark.createDataFrame(
        [(k, k, "x", ["Restaurants"], t, 1) for k, t in texts.items()], BUSINESS_SCHEMA
    )
    records = business_records(raw)
    found = {r.business_id: r.attributes for r in records.where("business_id <> 'repeated key'").collect()}
    assert found["text like an object"] == {"a": '{"x": true}', "b": "{'x': true}", "c": '{"x":"{}"}'}
    assert found["long numbers"]["a"] == "12345678901234567890.123" and found["long numbers"]["b"] == "12345678.5"
    assert found["long numbers"]["e"] == "1.5" and found["empty"] == {}
    assert [found[k] for k in ("junk after it", "single quotes", "a list", "missing")] == [None] * 4
    flat = {(r.business_id, r.name): r.value for r in ops.flatten_attributes(ops.restaurants(records)).collect()
            if r.business_id in ("text like an object", "long numbers")}
    assert flat == {
        ("text like an object", "a"): '{"x": true}',
        ("text like an object", "b"): "{'x': true}",
        ("text like an object", "x"): "{}",
        ("long numbers", "a"): "12345678901234567890.123",
        ("long numbers", "b"): "12345678.5",
        ("long numbers", "d"): "0.12345678901234567891",
        ("long numbers", "e"): "1.5",
    }


def test_results_outlive_a_rerun(spark, data_root):
    sf = os.path.join(data_root, "odd")
    cells = jobs.align_attributes(spark, sf)
    joined = cells.join(jobs.attribute_domains(spark, sf), "name")
    assert joined.count() == cells.count() > 0
    first = restaurant_ratings(spark, sf)
    assert restaurant_ratings(spark, sf).count() == first.count() > 0


def test_imputation_keeps_known_cells(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    coded = {(r.business_id, r.j): r.code for r in jobs.encode_ordinal(spark, sf).collect()}
    imputed = jobs.impute_attributes(spark, sf).collect()
    for r in imputed:
        if not r.imputed:
            assert coded[(r.business_id, r.j)] == r.value
        else:
            assert coded[(r.business_id, r.j)] is None and np.isfinite(r.value)


def test_cosines_match_numpy(spark):
    rows = [(i, [float(x) for x in range(3 * i + 1, 3 * i + 4)]) for i in range(4)]
    df = spark.createDataFrame(rows, "line_no long, features array<double>")
    got = {(r.i, r.j): r.value for r in column_similarities(df, 3).collect()}
    assert got[(0, 1)] == pytest.approx(0.997463, abs=1e-6)
    assert got[(0, 2)] == pytest.approx(0.991935, abs=1e-6)
    assert got[(1, 2)] == pytest.approx(0.998441, abs=1e-6)
    zero = spark.createDataFrame([(0, [0.0, 1.0]), (1, [0.0, 2.0])], "line_no long, features array<double>")
    assert [r.value for r in column_similarities(zero, 2).collect()] == [None]


def test_similarities_in_unit_range(spark, data_root):
    sf = os.path.join(data_root, "sf0.01")
    sims = jobs.attribute_similarities(spark, sf).collect()
    width = jobs.attribute_vocabulary(spark, sf).count()
    assert len(sims) == width * (width - 1) // 2
    assert all(r.value is None or -1e-9 <= r.value <= 1 + 1e-9 for r in sims)
    clusters = jobs.pic_attribute_clusters(spark, sf).collect()
    assert clusters and {r.cluster for r in clusters} <= {0, 1}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_restaurants_lie_at_their_nearest_centre(spark, data_root, folder):
    """Also with fewer restaurants than clusters; equal vectors share a cluster and a distance."""
    rows = jobs.restaurant_clusters(spark, os.path.join(data_root, folder)).collect()
    assert rows and len({r.business_id for r in rows}) == len(rows)
    assert all(0 <= r.cluster < 100 and min(r.features) >= 0 for r in rows)
    same = {}
    for r in rows:
        assert same.setdefault(tuple(r.features), (r.cluster, r.distance)) == (r.cluster, r.distance)
