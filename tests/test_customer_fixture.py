"""Golden values on a small customer table built in the test (made-up people).

Eight rows with two id columns, one exact repeat apart from the ids, a near
copy, malformed contacts and missing cells; expected values are worked out
from the scoring rules by hand.
"""

from __future__ import annotations

import pytest

from cleanlens.operators import checks, clean, duplicates, profile, score

ROWS = [
    (0, 1, 1, "Jonathan Smith", "jon@example.com", "5550100001", "Oslo", 30, 100.0),
    (1, 2, 2, "Jonathan Smith", "jon@example.com", "5550100001", "Oslo", 30, 100.0),
    (2, 3, 3, "Jonathan Smyth", "jon@example.com", "5550100001", "Oslo", 31, 0.0),
    (3, 4, 4, "Mia Chen", "mia.example.com", "555-010-0004", "Lima", None, -20.0),
    (4, 5, 5, "Omar Ali", None, "5550100005", "Lima", 45, 250.0),
    (5, 6, 6, "Eva Novak", "eva@example.org", None, None, 28, 0.0),
    (6, 7, 7, "Li Wei", "li@example.com", "+15550100007", "Pune", None, 75.5),
    (7, 8, 8, "Ana Souza", "ana@example.net", "5550100008", "Pune", 55, 900.0),
]
SCHEMA = ("row_id bigint, CustomerID bigint, CustomerIdentifier bigint, name string, email string, phone string, "
          "city string, age bigint, balance double")


@pytest.fixture(scope="module")
def f1(spark):
    return spark.createDataFrame(ROWS, SCHEMA)


def test_missing_and_completeness(f1):
    miss = {r["column"]: r["missing_count"] for r in checks.missing_by_column(f1).collect()}
    assert miss == {"email": 1, "phone": 1, "city": 1, "age": 2}
    assert checks.completeness_score(f1).collect()[0]["overall_missing_score"] == 92.19


def test_validity(f1):
    issues = {(r["column"], r["check"]): r["invalid_count"] for r in checks.format_issues(f1).collect()}
    assert issues == {("email", "email_format"): 2, ("phone", "phone_format"): 2}
    lax = {(r["column"], r["check"]): r["invalid_count"] for r in checks.format_issues(f1, nulls_invalid=False).collect()}
    assert lax == {("email", "email_format"): 1, ("phone", "phone_format"): 1}
    assert checks.validity_score(f1).collect()[0]["avg_validity_percent"] == 93.75


def test_uniqueness(f1):
    u = {r["column"]: r["distinct_count"] for r in checks.uniqueness_by_column(f1).collect()}
    assert list(u.values()) == [8, 8, 7, 5, 5, 3, 5, 6]
    keys = {r["column"] for r in checks.candidate_keys(f1).collect()}
    assert keys == {"CustomerID", "CustomerIdentifier"}
    assert checks.uniqueness_score(f1).collect()[0]["agg_uniqueness_percent"] == 100.0


def test_duplicates_and_cleaning(f1):
    d = duplicates.duplicates_exact(f1).collect()[0]
    assert (d["duplicate_rows_count"], d["duplicate_rows_percent"]) == (2, 25.0)
    cleaned = clean.prepare_data(f1)
    assert cleaned.count() == 7 and "CustomerIdentifier" not in cleaned.columns
    assert {r["row_id"] for r in cleaned.collect()} == set(range(8)) - {1}
    pairs = {(r["column_a"], r["column_b"]) for r in duplicates.duplicate_column_values(f1).collect()}
    assert pairs == {("CustomerID", "CustomerIdentifier")}


def test_quality_dimensions(f1):
    q = score.quality_dimensions(f1).collect()[0]
    assert (q["completeness_score"], q["validity_score"], q["duplicate_score"], q["uniqueness_score"],
            q["consistency_score"], q["overall_quality_score"]) == (92.19, 93.75, 75.0, 100.0, 90.0, 90.88)


def test_signature_and_fuzzy(f1):
    sig = {r["row_id"]: r["signature"] for r in duplicates.row_signature(f1).collect()}
    assert sig[0] == "jonathansmith_jonexamplecom_5550100001"
    pairs = {(r["left_row_id"], r["right_row_id"]): r["similarity"]
             for r in duplicates.fuzzy_pairs(duplicates.row_signature(f1, columns=("name", "email", "phone", "city")))
             .collect()}
    assert pairs == {(0, 1): 1.0, (0, 2): 0.977, (1, 2): 0.977}


def test_numeric_profile(f1):
    p = {r["column"]: r for r in profile.profile_numeric(f1).collect()}
    age, bal = p["age"], p["balance"]
    assert (age["min"], age["max"], age["mean"], age["median"]) == (28.0, 55.0, 36.5, 30.5)
    assert abs(age["std"] - 10.968136) < 1e-6
    assert (bal["mean"], bal["median"]) == (175.6875, 87.75)
    assert abs(bal["std"] - 305.116247) < 1e-6
    assert (bal["zero_count"], bal["negative_count"], bal["positive_count"]) == (2, 1, 5)


def test_text_profile(f1):
    t = {r["column"]: r for r in profile.profile_text(f1).collect()}
    assert (t["name"]["avg_length"], t["name"]["min_length"], t["name"]["max_length"]) == (10.25, 6, 14)


def test_shape_correlation_density(f1):
    corr = {(r["column_a"], r["column_b"]): r["correlation"] for r in profile.correlation_matrix(f1).collect()}
    assert abs(corr[("age", "balance")] - 0.928611) < 1e-6
    assert corr[("age", "balance")] == corr[("balance", "age")]
    shape = {r["column"]: r["skewness"] for r in profile.distribution_shape(f1).collect()}
    assert (shape["age"], shape["balance"]) == (1.28, 2.42)
    dens = profile.density_curve(f1).filter("column = 'age'").collect()
    assert len(dens) == 200 and abs(dens[0]["bandwidth"] - 7.664831) < 1e-6


def test_imputation(f1):
    for strategy, fill in (("mean", 36.5), ("median", 30.5)):
        out = {r["row_id"]: r["age"] for r in clean.impute_missing(f1, "age", strategy).collect()}
        assert out[3] == fill and out[6] == fill
    mode = {r["row_id"]: r["age"] for r in clean.impute_missing(f1, "age", "mode").collect()}
    assert mode[3] == 30 and mode[6] == 30
    with pytest.raises(TypeError):
        clean.impute_missing(f1, "name", "mean")
    with pytest.raises(ValueError):
        clean.impute_missing(f1, "age", "constant")
    with pytest.raises(KeyError):
        clean.impute_missing(f1, "nope", "mode")


def test_empty_table(spark):
    empty = spark.createDataFrame([], "a int, b string")
    q = score.quality_dimensions(empty, exclude=()).collect()[0]
    assert (q["uniqueness_score"], q["completeness_score"], q["overall_quality_score"]) == (0.0, 100.0, 85.0)


def test_keep_variants(spark):
    df = spark.createDataFrame([(0, "a"), (1, "a"), (2, "a"), (3, "b")], "row_id bigint, s string")
    def ids(d):
        return sorted(r["row_id"] for r in d.collect())

    assert ids(clean.drop_duplicates(df, keep="first")) == [0, 3]
    assert ids(clean.drop_duplicates(df, keep="last")) == [2, 3]
    assert ids(clean.drop_duplicates(df, keep=False)) == [3]


def test_dedup_independent_of_partitioning(f1):
    a = sorted(r["row_id"] for r in clean.drop_duplicates(f1).collect())
    b = sorted(r["row_id"] for r in clean.drop_duplicates(f1.repartition(5, "name")).collect())
    assert a == b


def test_distinct_values_are_counted_without_a_copy_of_each_row_per_column(spark, capsys):
    df = spark.createDataFrame([(1, "a", 0.0, None), (2, "b", -0.0, None), (3, "a", float("nan"), None)], "row_id long, s string, x double, t timestamp")
    counts = checks.distinct_counts(df)
    counts.explain(True)
    assert "Expand" not in capsys.readouterr().out
    assert counts.collect()[0].asDict() == {"d1": 2, "d2": 1, "d3": 0}
