"""A scan that fails says why in full, and one in performance mode computes no more than it shows."""

from cleanlens.plans import customer


def test_full_scan_keeps_the_whole_error(spark, sf001, monkeypatch):
    reason = "column missing " * 100

    def fail(df, *options):
        raise ValueError(reason)

    monkeypatch.setattr(customer, "version_reports", fail)
    got = customer.full_scan(spark, sf001).filter("section = 'error'").collect()
    assert [r.metric for r in got] == [reason, reason]


def test_performance_mode_computes_no_profiles_or_pairs(spark, sf001, monkeypatch):
    complete = customer.full_scan_modes(spark, sf001).collect()
    for module, name in ((customer.profile, "profile_numeric"), (customer.profile, "profile_text"), (customer.duplicates, "fuzzy_pairs")):
        monkeypatch.setattr(module, name, None)
    fast = {tuple(r) for r in customer.full_scan(spark, sf001, performance=True, fuzzy_threshold=0.9).collect()}
    by_mode = {m: {tuple(r)[1:] for r in complete if r.mode == m} for m in ("performance", "complete")}
    assert by_mode["performance"] == fast and fast < by_mode["complete"]
    assert {r[1] for r in by_mode["complete"] - fast} == {"numeric_profile", "text_profile", "duplicates_fuzzy"}
    counts = {r[0]: r[4] for r in by_mode["complete"] if r[1] == "duplicates_fuzzy"}
    assert set(counts) == {"customer_records", "customer_snapshot"} and counts["customer_records"] > 0


def test_reports_of_a_version_share_their_aggregates(spark, sf001, monkeypatch):
    calls = []
    for module, name in ((customer.checks, "counters"), (customer.checks, "distinct_counts"), (customer.duplicates, "duplicates_exact")):
        monkeypatch.setattr(module, name, lambda *args, name=name, build=getattr(module, name), **options: calls.append(name) or build(*args, **options))
    customer.full_scan(spark, sf001)
    assert sorted(calls) == sorted(2 * ["counters", "distinct_counts", "duplicates_exact"])
