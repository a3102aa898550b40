"""Reference SQL for jobs whose result plain SQL can state exactly.

Each ``.sql`` file in ``sql/`` is DuckDB-dialect SQL over the tables
registered as views under their names, named for what it computes.  Tests
compare the Spark jobs with it.
"""

from __future__ import annotations

from pathlib import Path

SQL_DIR = Path(__file__).with_name("sql")

# Job name -> the SQL file that states its result.
BY_JOB = {
    "missing_by_column": "missing_cells_by_column",
    "completeness_score": "completeness",
    "uniqueness_by_column": "uniqueness_per_column",
    "contact_format_nulls_valid": "contact_format_failures_nulls_valid",
    "duplicates_exact": "exact_duplicate_share",
    "drop_duplicates": "first_of_each_repeat",
    "prepare_data": "cleaned_customer_records",
    "duplicate_rows": "repeated_row_members",
    "impute_mean": "ages_filled_with_mean",
    "impute_median": "balances_filled_with_median",
    "impute_mode": "cities_filled_with_mode",
    "impute_constant": "segments_filled_with_label",
    "row_count_change": "export_row_change",
    "drop_duplicates_by_email_keep_last": "last_row_per_email",
    "drop_duplicates_keep_none": "rows_without_repeat",
    "add_computed_column": "balance_minus_mean",
    "add_running_columns": "running_orders_and_balances",
    "customer_changes": "customers_changed_between_exports",
    "merge_customer_exports": "latest_known_customer_values",
}


def load(stem: str) -> str:
    return (SQL_DIR / f"{stem}.sql").read_text()


def by_job() -> dict[str, str]:
    return {job: load(stem) for job, stem in BY_JOB.items() if stem}
