"""SQL pieces (DuckDB dialect) shared by the expected-result queries of several jobs."""

from __future__ import annotations

from churnlab.schema import (ID_COLUMNS, LABEL, SUBSCRIBER_SCHEMA, categorical_columns,
                             feature_columns, is_float)


def usable_predicate() -> str:
    """Label and every feature present, non-NaN and finite."""
    numeric, cats = feature_columns(SUBSCRIBER_SCHEMA, LABEL, ID_COLUMNS)
    parts = [f'"{LABEL}" IS NOT NULL']
    for name in numeric:
        field = SUBSCRIBER_SCHEMA[name]
        parts.append(f'isfinite("{name}")' if is_float(field) else f'"{name}" IS NOT NULL')
    parts += [f'"{c}" IS NOT NULL' for c in cats]
    return " AND ".join(parts)


# Each customer's record with the greatest extracted_at.
LATEST = """
SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY extracted_at DESC) AS rn
               FROM subscriber_extract) WHERE rn = 1
"""

# Keyed split: first 8 hex digits of MD5('42:' || key), mod 10000, below 7000 trains.
BUCKET = "CAST(CAST('0x' || substr(md5('42:' || CAST(customer_id AS VARCHAR)), 1, 8) AS BIGINT) % 10000 AS INTEGER)"
SPLIT = f"CASE WHEN {BUCKET} < 7000 THEN 'train' ELSE 'test' END"

USABLE = f"SELECT *, {SPLIT} AS split FROM ({LATEST}) WHERE {usable_predicate()}"


def category_pairs(source: str) -> str:
    """(column_name, value) of every categorical code of ``source``, null values left out."""
    return " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, \"{c}\" AS value FROM ({source}) WHERE \"{c}\" IS NOT NULL"
        for c in categorical_columns(SUBSCRIBER_SCHEMA))
