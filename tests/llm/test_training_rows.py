"""Which rows models learn from."""

from cleanlens.llm import common, language, toxicity


def test_rare_languages_are_learned(spark):
    rows = [(i, f"{i} common words of a frequent language " * 8, "en") for i in range(3000)]
    rows += [(3000 + i, f"{i} seldom gehoorde woorden " * 8, f"x{i}") for i in range(12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit(docs, max_rows=100, least_rows=5)
    assert model.languages == sorted({r[2] for r in rows})


def test_sample_is_shared_evenly_and_whole_if_small(spark):
    rows = [(i, "text", "a" if i < 9000 else "b" if i < 9900 else "c") for i in range(10_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    sizes = {r[0]: r[1] for r in common.even_sample(docs, "doc_id", "text", "lang", 1100, 10).groupBy("lang").count().collect()}
    assert sizes["c"] == 100 and all(400 < sizes[k] < 600 for k in "ab")
    assert common.even_sample(docs, "doc_id", "text", "lang", 10_000, 10).count() == 10_000


def test_toxicity_learns_from_twelve_thousand_labels(spark, monkeypatch):
    seen = []
    monkeypatch.setattr(toxicity, "train_ftrl", lambda rows, y: seen.append(len(y)))
    toxicity.fit(spark.range(12_000).selectExpr("id as doc_id", "concat('some words ', id) as text", "id % 2 as y"))
    assert seen == [12_000]
