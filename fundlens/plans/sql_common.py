"""SQL fragments shared by the check queries of the analyses (DuckDB dialect)."""

from __future__ import annotations


def stay_year(t: str) -> str:
    return (f"(2000 + TRY_CAST(NULLIF(regexp_extract(string_split({t}, '-')[-1], '([0-9]{{2}})', 1), '')"
            f" AS INTEGER))")


def stay_month(t: str) -> str:
    return f"regexp_replace(split_part({t}, '-', 2), '[^0-9]', '', 'g')"


def stay_date(t: str) -> str:
    return (f"try(make_date({stay_year(t)}, TRY_CAST({stay_month(t)} AS INTEGER),"
            f" TRY_CAST(regexp_extract({t}, '^\\s*([0-9]+)-', 1) AS INTEGER)))")


def stay_period(t: str) -> str:
    return f"(CAST({stay_year(t)} AS VARCHAR) || lpad({stay_month(t)}, 2, '0'))"


def birth_year(b: str) -> str:
    return f"CASE WHEN regexp_full_match(substr({b}, 1, 4), '[0-9]{{4}}') THEN CAST(substr({b}, 1, 4) AS INTEGER) END"


def round2(num: str, den: str) -> str:
    """num / den rounded half away from zero to 2 places, with integer arithmetic."""
    cents = f"CAST({num} * 100 AS HUGEINT)"
    return (f"CAST(CAST(sign({cents}) * ((abs({cents}) * 2 + ({den})) // (2 * ({den}))) AS DECIMAL(38,0))"
            f" * 0.01 AS DECIMAL(28,2))")


def age_band(a: str) -> str:
    a = f"({a})"
    return (f"CASE WHEN {a} BETWEEN 0 AND 19 THEN 0 WHEN {a} BETWEEN 20 AND 99 THEN CAST(floor({a} / 10) AS INTEGER) - 1"
            f" WHEN {a} BETWEEN 100 AND 149 THEN 9 END")


def grade_label(g: str) -> str:
    return (f"CASE {g} WHEN '无等级' THEN 'None' WHEN '一级' THEN 'One' WHEN '二级' THEN 'Two'"
            f" WHEN '三级' THEN 'Three' WHEN '社区' THEN 'Four' ELSE 'Five' END")


def grade_code(g: str) -> str:
    return (f"CASE {g} WHEN '无等级' THEN 0 WHEN '一级' THEN 1 WHEN '二级' THEN 2"
            f" WHEN '三级' THEN 3 WHEN '社区' THEN 4 ELSE 5 END")


def dx_group(code: str) -> str:
    c, t = f"substr({code}, 1, 1)", f"substr({code}, 1, 3)"
    return (f"CASE WHEN {c} IN ('A','B') THEN 0 WHEN {c} = 'C' OR ({c} = 'D' AND {t} < 'D48') THEN 1"
            f" WHEN {c} = 'D' THEN 2 WHEN {c} = 'F' THEN 3 WHEN {c} = 'G' THEN 4"
            f" WHEN {c} = 'H' AND {t} <= 'H59' THEN 5 WHEN {c} = 'H' THEN 6 WHEN {c} = 'I' THEN 7"
            f" WHEN {c} = 'J' THEN 8 WHEN {c} = 'K' THEN 9 WHEN {c} = 'L' THEN 10 WHEN {c} = 'M' THEN 11"
            f" WHEN {c} = 'N' THEN 12 WHEN {c} = 'O' THEN 13 WHEN {c} = 'P' THEN 14 WHEN {c} = 'Q' THEN 15"
            f" WHEN {c} = 'R' THEN 16 WHEN {c} IN ('S','T') THEN 17 END")


# Basic-cover ledger rows, each payment once.
LEDGER = "(SELECT DISTINCT * FROM contributions WHERE insurance_type = '310')"

# Each person's latest member version with a parsed birth year.
MEMBERS = (f"(SELECT *, {birth_year('birth_date')} AS birth_year FROM members"
           " QUALIFY row_number() OVER (PARTITION BY person_id ORDER BY updated_at DESC) = 1)")

# Outpatient visits, each once.
OUTPATIENT = "(SELECT DISTINCT * FROM outpatient)"

# Billed lines with parsed fee and category; malformed fee text flagged.
LINES = f"""(SELECT l.*,
    l.fee IS NOT NULL AND trim(l.fee) <> '' AND NOT regexp_full_match(trim(l.fee), '-?[0-9]+(\\.[0-9]{{1,2}})?') AS bad,
    CASE WHEN l.fee IS NULL OR trim(l.fee) = '' THEN CAST(0 AS DECIMAL(18,2))
         ELSE TRY_CAST(trim(l.fee) AS DECIMAL(18,2)) END AS amount,
    CASE WHEN l.item_id IN (SELECT item_id FROM drug_catalog) THEN 'drug'
         WHEN contains(l.item_name, '床位') THEN 'bed' WHEN contains(l.item_name, '手术') THEN 'surgery'
         WHEN contains(l.item_name, '护理') THEN 'nursing' WHEN contains(l.item_name, '材料') THEN 'material'
         ELSE 'treatment' END AS category
  FROM stay_lines l)"""

FEES = f"""(SELECT visit_id,
    CAST(sum(amount) AS DECIMAL(28,2)) AS total,
    CAST(sum(CASE WHEN category = 'drug' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS drug,
    CAST(sum(CASE WHEN category = 'treatment' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS treatment,
    CAST(sum(CASE WHEN category = 'bed' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS bed,
    CAST(sum(CASE WHEN category = 'surgery' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS surgery,
    CAST(sum(CASE WHEN category = 'nursing' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS nursing,
    CAST(sum(CASE WHEN category = 'material' THEN amount ELSE 0 END) AS DECIMAL(28,2)) AS material
  FROM {LINES} WHERE NOT bad GROUP BY visit_id)"""
