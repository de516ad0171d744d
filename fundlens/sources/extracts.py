"""Raw text extracts: headerless, comma-separated UTF-8 with no quoting, fields by position.

The fund's legacy systems deliver these files; the positions below are where
each system puts the fields the analyses use (zero-based). Positions not listed
are never interpreted. A blank field is NULL; a row with another number of
fields than the layout, or with a field that does not parse, is rejected.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from fundlens.functions.rules import fee_amount, fee_is_malformed

Layout = Sequence[tuple[int, str, str]]

# Field positions of each extract: (position, column, Spark type). A `period` is text that starts with a
# year, and a `fee` a billed amount, 0 when blank.
LAYOUTS: dict[str, tuple[int, Layout]] = {
    "contributions": (12, [(0, "person_id", "string"), (2, "period", "period"), (3, "insurance_type", "string"),
                           (4, "payment_type", "string"), (5, "wage", "decimal(18,2)"),
                           (6, "contribution_base", "decimal(18,2)"), (7, "amount", "decimal(18,2)"),
                           (10, "pooled_in", "decimal(18,2)"), (11, "personal_in", "decimal(18,2)")]),
    "members": (6, [(1, "person_id", "string"), (2, "identity_code", "string"), (3, "employer_type", "string"),
                    (4, "birth_date", "string"), (5, "sex", "string")]),
    "inpatient": (28, [(1, "person_id", "string"), (2, "visit_id", "string"), (3, "hospital_id", "string"),
                       (5, "hospital_grade", "string"), (6, "total_fee", "decimal(18,2)"),
                       (10, "drug_fee", "decimal(18,2)"), (14, "deductible", "decimal(18,2)"),
                       (15, "reimburse_ratio", "decimal(9,4)"), (17, "pooled_paid", "decimal(18,2)"),
                       (21, "admit_date", "string"), (22, "discharge_date", "string"),
                       (26, "disease_code", "string"), (27, "disease_name", "string")]),
    "outpatient": (16, [(1, "person_id", "string"), (5, "total_fee", "decimal(18,2)"),
                        (12, "pooled_paid", "decimal(18,2)"), (15, "period", "string")]),
    "stay_lines": (8, [(0, "visit_id", "string"), (1, "item_id", "string"), (2, "item_name", "string"),
                       (4, "quantity", "string"), (7, "fee", "fee")]),
    "chronic": (5, [(1, "person_id", "string"), (3, "start_date", "string"), (4, "end_date", "string")]),
}


def parse_lines(lines: DataFrame, layout: Layout, width: int | None = None,
                seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Split text rows (column ``value``) into typed rows and rejects (``line``, ``reason``).

    With ``width``, a row needs exactly that many fields; otherwise only short rows are rejected.
    With ``seen``, the first action on either result counts the ``rejects``. Each line is then parsed
    before it is counted and filtered, instead of again for every part of the filter.
    """
    least = width or max(p for p, _, _ in layout) + 1
    fields = F.split(F.col("value"), ",", -1)
    cols, bad = [], F.lit(False)
    for pos, name, kind in layout:
        text = F.get(fields, pos)
        value, unreadable = _read(F.when(text != "", text), kind)
        bad = bad | unreadable
        cols.append(value.alias(name))
    count = F.size(fields)
    too_long = (count > least) if width else F.lit(False)
    reason = F.when(count < least, "short_row").when(too_long, "long_row").when(bad, "bad_value")
    parsed = lines.select(F.col("value").alias("line"), reason.alias("reason"), *cols)
    if seen is not None:
        parsed = parsed.observe(seen, F.count("reason").alias("rejects"))
    return (parsed.filter(F.col("reason").isNull()).drop("line", "reason"),
            parsed.filter(F.col("reason").isNotNull()).select("line", "reason"))


def _read(text: Column, kind: str) -> tuple[Column, Column]:
    """A field's value, and whether it cannot be read. ``text`` is NULL when blank."""
    if kind == "string":
        return text, F.lit(False)
    if kind == "period":
        return text, ~F.coalesce(text.rlike("^[0-9]{4}"), F.lit(False))
    if kind == "fee":
        return fee_amount(text), F.coalesce(fee_is_malformed(text), F.lit(False))
    value = text.try_cast(kind)
    return value, text.isNotNull() & value.isNull()


def read_extract(spark: SparkSession, path: str, layout: Layout | str, width: int | None = None,
                 seen: Observation | None = None) -> tuple[DataFrame, DataFrame]:
    """Read a headerless extract by position; returns (rows, rejects), see ``parse_lines``."""
    if isinstance(layout, str):
        width, layout = LAYOUTS[layout]
    return parse_lines(spark.read.text(path), layout, width, seen)


def read_code_set(spark: SparkSession, path: str, name: str = "item_id") -> DataFrame:
    """Distinct ids from a catalog or cohort file: what stands before the first comma of each line, exactly."""
    ids = spark.read.text(path).select(F.substring_index("value", ",", 1).alias(name))
    return ids.filter(F.col(name) != "").distinct()


def read_year_lookup(spark: SparkSession, path: str, value: str = "annual_wage") -> DataFrame:
    """``year, value`` pairs such as the average wage per year."""
    schema = T.StructType([T.StructField("year", T.IntegerType()), T.StructField(value, T.DecimalType(18, 2))])
    return spark.read.csv(path, schema=schema)


def read_report(spark: SparkSession, path: str, schema: T.StructType | str, header: bool = False,
                sep: str = ",") -> DataFrame:
    """Read an earlier report back as an input, with a declared schema."""
    return spark.read.csv(path, schema=schema, header=header, sep=sep)
