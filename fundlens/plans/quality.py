"""A check of each delivery of the fund's extracts, before reports are run on it."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from fundlens.functions.dates import stay_date
from fundlens.functions.rules import fee_is_malformed
from fundlens.operators.dedup import tasks_for
from fundlens.plans import sql_common as S
from fundlens.sources.tables import SCHEMAS

TABLES = ("members", "contributions", "inpatient", "stay_lines", "outpatient", "chronic")
_MONTH = "^[0-9]{4}(0[1-9]|1[0-2])"


def _impossible(name: str) -> Column:
    return F.col(name).isNotNull() & stay_date(name).isNull()


def _own_checks(table: str) -> dict[str, Column]:
    """Rows of a table that are wrong by themselves."""
    unlike = lambda name, pattern: F.col(name).isNotNull() & ~F.col(name).rlike(pattern)
    return {"members": {"bad_date": unlike("birth_date", "^[0-9]{4}")},
            "contributions": {"bad_date": unlike("period", _MONTH)}, "outpatient": {"bad_date": unlike("period", _MONTH)},
            "inpatient": {"bad_date": _impossible("admit_date") | _impossible("discharge_date")},
            "chronic": {"bad_date": _impossible("start_date") | _impossible("end_date")},
            "stay_lines": {"bad_fee": fee_is_malformed("fee")}}[table]


def _without_partner(rows: DataFrame, key: str, others: DataFrame, table: str, check: str) -> DataFrame:
    """Count the rows whose key is missing from another table. Rows are summed by key first."""
    keys = rows.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    alone = keys.join(others.select(key).distinct(), key, "left_anti")
    return alone.agg(F.lit(table).alias("table_name"), F.lit(check).alias("check_name"), F.lit(None).cast("string").alias("column_name"),
                     F.coalesce(F.sum("n"), F.lit(0)).alias("failures"))


def extract_quality_report(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per table and check with all rows and those that fail.

    Equal rows are brought together once, which shows repeated ones, and all checks of single rows read
    the sums. Ids without a partner are rows whose person or stay another table does not have.
    """
    parts, totals = [], []
    for name in TABLES:
        rows = tables[name]
        # Few rows repeat, so they are dealt out before they are summed, and no task holds a whole input split.
        together = rows.repartition(tasks_for(rows), *rows.columns).groupBy(*rows.columns).agg(F.count(F.lit(1)).alias("_n"))
        failures = {("repeated", None): F.col("_n") - 1}
        failures |= {("missing", c): F.when(F.col(c).isNull(), F.col("_n")) for c in rows.columns}
        failures |= {(check, None): F.when(failed, F.col("_n")) for check, failed in _own_checks(name).items()}
        counted = together.agg(F.array(*[
            F.struct(F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
                     F.coalesce(F.sum(n), F.lit(0)).alias("failures")) for (check, column), n in failures.items()]).alias("checks"))
        parts.append(counted.select(F.lit(name).alias("table_name"), F.inline("checks")))
        totals.append(rows.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("total_rows")))
    for name in ("contributions", "inpatient", "outpatient", "chronic"):
        parts.append(_without_partner(tables[name], "person_id", tables["members"], name, "unknown_person"))
    parts.append(_without_partner(tables["stay_lines"], "visit_id", tables["inpatient"], "stay_lines", "no_stay"))
    parts.append(_without_partner(tables["inpatient"], "visit_id", tables["stay_lines"], "inpatient", "no_lines"))
    return reduce(DataFrame.unionByName, parts).join(reduce(DataFrame.unionByName, totals), "table_name").select(
        "table_name", "check_name", "column_name", "total_rows", F.col("failures").cast("bigint").alias("failures"))


def _checks_sql() -> str:
    bad_stay = lambda *dates: " OR ".join(f"({d} IS NOT NULL AND {S.stay_date(d)} IS NULL)" for d in dates)
    not_month = "NOT regexp_matches(period, '^[0-9]{4}(0[1-9]|1[0-2])')"
    own = {"members": "NOT regexp_matches(birth_date, '^[0-9]{4}')", "contributions": not_month, "outpatient": not_month,
           "inpatient": bad_stay("admit_date", "discharge_date"), "chronic": bad_stay("start_date", "end_date")}
    counts = [(t, "missing", f"'{c}'", f"FROM {t} WHERE {c} IS NULL") for t in TABLES for c in SCHEMAS[t].fieldNames()]
    counts += [(t, "bad_date", "NULL", f"FROM {t} WHERE {bad}") for t, bad in own.items()]
    counts += [(t, "unknown_person", "NULL", f"FROM {t} WHERE person_id IS NULL OR person_id NOT IN (SELECT person_id FROM members)")
               for t in ("contributions", "inpatient", "outpatient", "chronic")]
    counts += [("stay_lines", "bad_fee", "NULL", f"FROM {S.LINES} WHERE bad"),
               ("stay_lines", "no_stay", "NULL", "FROM stay_lines WHERE visit_id NOT IN (SELECT visit_id FROM inpatient)"),
               ("inpatient", "no_lines", "NULL", "FROM inpatient WHERE visit_id NOT IN (SELECT visit_id FROM stay_lines)")]
    parts = [f"SELECT '{t}' AS table_name, '{check}' AS check_name, {column} AS column_name, (SELECT count(*) FROM {t}) AS total_rows, "
             f"count(*) AS failures {rows}" for t, check, column, rows in counts]
    parts += [f"SELECT '{t}', 'repeated', NULL, (SELECT count(*) FROM {t}), (SELECT count(*) FROM {t}) - count(*) "
              f"FROM (SELECT DISTINCT * FROM {t})" for t in TABLES]
    return "\nUNION ALL ".join(parts)


EXTRACT_QUALITY_REPORT_SQL = _checks_sql()
