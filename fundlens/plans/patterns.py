"""Pattern mining: drugs and treatments billed together, and shared patient-stay profiles."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fundlens.operators.itemsets import association_rules, frequent_itemsets
from fundlens.session import ensure_checkpoint_dir
from fundlens.operators.joins import code_set
from fundlens.plans.claims import COHORT_DISEASES
from fundlens.plans.stays import STAY_PROFILES_FOR_YEAR_SQL, stay_profiles, stay_profiles_for_year

# Default cohort for drug and treatment mining: cerebral infarction.
CEREBRAL_INFARCTION = "脑梗死"

PROFILE_ITEMS_FOR_YEAR = ["age_group", "sex", "wage_level", "grade", "icd3"]
PROFILE_ITEMS = ["status", "employer", "age_group", "sex", "wage_level", "grade", "stay_band", "month", "icd3",
                 "risk"]


def cohort_baskets(inpatient: DataFrame, stay_lines: DataFrame, catalog: DataFrame,
                   diseases: Sequence[str]) -> DataFrame:
    """One basket per cohort stay: the distinct names of its lines whose item is in the catalog.

    Returns ``disease_name, visit_id, items``; stays without such a line have no basket.
    """
    cohort = inpatient.filter(F.col("disease_name").isin(*diseases)).select("visit_id", "disease_name")
    lines = (stay_lines.filter(F.col("item_name").isNotNull())
             .join(code_set(catalog), "item_id", "left_semi")
             .select("visit_id", "item_name"))
    baskets = lines.join(cohort, "visit_id").groupBy("disease_name", "visit_id") \
        .agg(F.collect_set("item_name").alias("items"))
    return baskets


def _cohort_sets(inpatient, stay_lines, catalog, disease, min_support) -> DataFrame:
    return frequent_itemsets(cohort_baskets(inpatient, stay_lines, catalog, [disease]), min_support)


def frequent_drug_sets(inpatient: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame,
                       disease: str = CEREBRAL_INFARCTION, min_support: float = 0.1) -> DataFrame:
    """Drug name sets billed together in at least ``min_support`` of the disease's stays with drugs."""
    return _cohort_sets(inpatient, stay_lines, drug_catalog, disease, min_support)


def frequent_treatment_sets(inpatient: DataFrame, stay_lines: DataFrame, treatment_catalog: DataFrame,
                            disease: str = CEREBRAL_INFARCTION, min_support: float = 0.01) -> DataFrame:
    """Treatment name sets given together in at least ``min_support`` of the disease's stays."""
    return _cohort_sets(inpatient, stay_lines, treatment_catalog, disease, min_support)


def frequent_drug_sets_by_disease(inpatient: DataFrame, stay_lines: DataFrame, drug_catalog: DataFrame,
                                  diseases: Sequence[str] = COHORT_DISEASES,
                                  min_support: float = 0.1) -> DataFrame:
    """``frequent_drug_sets`` mined separately for each disease, each with its own threshold.

    The baskets of all cohorts are built in one pass over the billed lines and
    checkpointed, so each disease's mining reads them instead of the lines.
    """
    baskets = cohort_baskets(inpatient, stay_lines, drug_catalog, diseases)
    ensure_checkpoint_dir(baskets.sparkSession)
    baskets = baskets.checkpoint(eager=True)
    out = None
    for disease in diseases:
        sets = frequent_itemsets(baskets.filter(F.col("disease_name") == disease), min_support) \
            .select(F.lit(disease).alias("disease_name"), "items", "freq")
        out = sets if out is None else out.unionByName(sets)
    return out


def profile_baskets(profiles: DataFrame, columns: Sequence[str]) -> DataFrame:
    """One basket per profile row: its distinct non-NULL category values."""
    return profiles.select(F.array_distinct(F.array_compact(F.array(*columns))).alias("items"))


def frequent_profile_sets(inpatient: DataFrame, contributions: DataFrame, members: DataFrame,
                          min_support: float = 0.3, year: int = 2015) -> DataFrame:
    """Category combinations shared by at least ``min_support`` of one year's stays."""
    profiles = stay_profiles_for_year(inpatient, contributions, members, year)
    return frequent_itemsets(profile_baskets(profiles, PROFILE_ITEMS_FOR_YEAR), min_support)


def frequent_profile_sets_all_years(inpatient: DataFrame, contributions: DataFrame, members: DataFrame,
                                    wage_benchmark: DataFrame, min_support: float = 0.3) -> DataFrame:
    """Frequent combinations of the multi-year stay profile categories."""
    profiles = stay_profiles(inpatient, contributions, members, wage_benchmark)
    return frequent_itemsets(profile_baskets(profiles, PROFILE_ITEMS), min_support)


def stay_profile_rules(inpatient: DataFrame, contributions: DataFrame, members: DataFrame, min_support: float = 0.3,
                       min_confidence: float = 0.1, year: int = 2015) -> DataFrame:
    """Which categories make another one likely among one year's stays, from the frequent profile sets.

    The baskets are mined and counted, so they are written to the checkpoint folder once.
    """
    baskets = profile_baskets(stay_profiles_for_year(inpatient, contributions, members, year), PROFILE_ITEMS_FOR_YEAR)
    ensure_checkpoint_dir(baskets.sparkSession)
    baskets = baskets.checkpoint()
    return association_rules(frequent_itemsets(baskets, min_support).checkpoint(), baskets.count(), min_confidence)


def item_usage_by_cohort(stay_lines: DataFrame, cohorts: DataFrame, items: DataFrame) -> DataFrame:
    """How much more often each cohort's stays have an item than all stays.

    ``cohorts`` lists (disease_name, visit_id) and ``items`` (catalog, item_id). A stay has an item when any
    of its lines names it. ``share`` is the part of the cohort's billed stays with the item, ``share_all``
    the same over all billed stays, and ``lift`` the first over the second.
    """
    billed = stay_lines.select("visit_id", "item_id").distinct()
    visits = stay_lines.select("visit_id").distinct()
    cohorts, items = cohorts.distinct(), items.distinct()
    in_cohort = billed.join(cohorts, "visit_id").groupBy("disease_name", "item_id").agg(F.count(F.lit(1)).alias("stays"))
    everywhere = billed.groupBy("item_id").agg(F.count(F.lit(1)).alias("stays_all"))
    sizes = visits.join(cohorts, "visit_id").groupBy("disease_name").agg(F.count(F.lit(1)).alias("size"))
    used = in_cohort.join(items, "item_id").join(everywhere, "item_id").join(sizes, "disease_name")
    share, share_all = F.col("stays") / F.col("size"), F.col("stays_all") / F.lit(visits.count())
    return used.select("disease_name", "catalog", "item_id", "stays", share.alias("share"), share_all.alias("share_all"),
                       (share / share_all).alias("lift"))


ITEM_USAGE_BY_COHORT_SQL = """
WITH c AS (SELECT disease_name, visit_id FROM inpatient WHERE disease_name IN ('脑梗死', '高血压', '腰椎间盘突出')
             AND NOT regexp_matches(visit_id, '[\n\r,]')),
i AS (SELECT DISTINCT 'drug' AS catalog, item_id FROM drug_catalog WHERE NOT regexp_matches(item_id, ',') AND NOT regexp_matches(item_id || item_name, '[\n\r]')
      UNION ALL
      SELECT DISTINCT 'treatment', item_id FROM treatment_catalog WHERE NOT regexp_matches(item_id, ',') AND NOT regexp_matches(item_id || item_name, '[\n\r]')),
b AS (SELECT DISTINCT visit_id, item_id FROM stay_lines), v AS (SELECT DISTINCT visit_id FROM b),
n AS (SELECT disease_name, count(*) AS size FROM v JOIN c USING (visit_id) GROUP BY 1),
a AS (SELECT item_id, count(*) / (SELECT count(*) FROM v) AS share_all FROM b GROUP BY 1)
SELECT disease_name, catalog, item_id, count(*) AS stays, count(*) / any_value(size) AS share, any_value(share_all) AS share_all,
       count(*) / any_value(size) / any_value(share_all) AS lift
FROM b JOIN c USING (visit_id) JOIN i USING (item_id) JOIN n USING (disease_name) JOIN a USING (item_id) GROUP BY 1, 2, 3
"""


# Every combination of the five categories is one bit pattern.
STAY_PROFILE_RULES_SQL = f"""
WITH b AS (SELECT row_number() OVER () AS basket, list_distinct(list_filter([age_group, sex, wage_level, grade, icd3], lambda x: x IS NOT NULL)) AS items
           FROM ({STAY_PROFILES_FOR_YEAR_SQL})),
s AS (SELECT basket, list_sort(list_filter(items, lambda x, i: (m.m >> (i - 1)) & 1 = 1)) AS items
      FROM b, (SELECT unnest(range(1, 32)) AS m) m WHERE m.m < 1 << len(items)),
f AS (SELECT items, count(*) AS freq FROM s GROUP BY 1 HAVING count(*) >= ceil(0.3 * (SELECT count(*) FROM b))),
r AS (SELECT items, freq, unnest(items) AS consequent FROM f WHERE len(items) > 1)
SELECT a.items AS antecedent, r.consequent, r.freq, r.freq / a.freq AS confidence,
       (r.freq / a.freq) / (c.freq / (SELECT count(*) FROM b)) AS lift
FROM r JOIN f a ON a.items = list_filter(r.items, lambda x: x <> r.consequent) JOIN f c ON c.items = [r.consequent]
WHERE r.freq / a.freq >= 0.1
"""
