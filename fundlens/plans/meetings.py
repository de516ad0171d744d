"""People who keep turning up at the same hospital on the same days, a sign of insurance cards used together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from fundlens.llm.storage import stored
from fundlens.operators.groups import linked_groups
from fundlens.plans import sql_common as S

#: People at one hospital on one day from which on not all of its pairs are formed.
LARGE_CROWD = 10_000
#: Meetings that one task counts, about.
TASK_MEETINGS = 1_000_000


def people_visiting_together(outpatient: DataFrame, min_days: int = 3, large_crowd: int = LARGE_CROWD) -> DataFrame:
    """Everyone who met another person on at least ``min_days`` days, with their group, links and days."""
    day = F.substring("period", 1, 8)
    # Copies of a visit have the same person, hospital and day.
    visits = stored(outpatient.select("person_id", "hospital_id", day.alias("day")).filter(F.col("day").rlike("^[0-9]{8}$"))
                    .select("person_id", "hospital_id", F.col("day").cast("int")).distinct(), "visits")
    # Short numbers stand for people until the links are found, since meetings are many and links few.
    people = stored(visits.groupBy("person_id").agg(F.countDistinct("day").alias("visit_days"))
                    .filter(F.col("visit_days") >= min_days).withColumn("id", F.monotonically_increasing_id()), "people")
    numbered = visits.join(people, "person_id").select("id", "hospital_id", "day")
    links = stored(_links(numbered, min_days, large_crowd), "links")

    name = lambda number, as_name: people.select(F.col("id").alias(number), F.col("person_id").alias(as_name))
    named = links.join(name("a", "id"), "a").join(name("b", "other"), "b").select("id", "other", "days")
    links = stored(named.unionByName(named.select(F.col("other").alias("id"), F.col("id").alias("other"), "days")), "links")
    groups = linked_groups(links)
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    counts = links.groupBy("id").agg(F.count(F.lit(1)).alias("links"))
    together = links.select("id", F.explode("days").alias("day")).distinct().groupBy("id").agg(F.count(F.lit(1)).alias("days_together"))
    seen = people.select(F.col("person_id").alias("id"), "visit_days")
    return groups.join(counts, "id").join(together, "id").join(seen, "id").join(sizes, "group_id").select(
        F.col("id").alias("person_id"), "group_id", "group_size", "links", "days_together", "visit_days")


def _links(visits: DataFrame, min_days: int, large_crowd: int) -> DataFrame:
    """Pairs (a, b), a below b, who met on at least ``min_days`` days, with these days.

    Each visit carries the others who were there as one list to the task that counts its person's meetings.
    Of each person, up to ``min_days - 1`` visits to large crowds are set apart. Two people who met often
    enough also met elsewhere, or where only one of them has the visit set apart, so no pairs are formed
    of two such visits; their days are added to the pairs found.
    """
    place = ["hospital_id", "day"]
    crowds = visits.groupBy(*place).agg(F.count(F.lit(1)).alias("crowd")).filter(F.col("crowd") > large_crowd)
    largest = Window.partitionBy("id").orderBy(F.desc("crowd"), *place)
    apart = stored(visits.join(crowds, place).withColumn("at", F.row_number().over(largest))
                   .filter(F.col("at") < min_days).select("id", *place), "large-crowds")
    visits = visits.join(apart.withColumn("apart", F.lit(True)), ["id", *place], "left")
    there = stored(visits.groupBy(*place).agg(F.collect_list("id").alias("everyone"), F.collect_list(F.when(F.col("apart").isNull(), F.col("id")))
                                              .alias("others")).filter(F.size("everyone") > 1), "places")
    most = there.agg(F.sum(F.size("everyone").cast("long") * F.size("others"))).first()[0] or 0
    met = visits.join(there, place).select("id", "day", F.filter(
        F.when(F.col("apart"), F.col("others")).otherwise(F.col("everyone")), lambda x: x > F.col("id")).alias("others"))
    met = met.filter(F.size("others") > 0).repartition(most // 2 // TASK_MEETINGS + 1, "id")
    pairs = met.select(F.col("id").alias("a"), "day", F.explode("others").alias("b")).groupBy("a", "b").agg(F.collect_set("day").alias("days"))
    if not apart.isEmpty():
        pairs = stored(pairs, "pairs")
        of = lambda name: apart.withColumnRenamed("id", name)
        more = pairs.select("a", "b").join(of("a"), "a").join(of("b"), ["b", *place]).groupBy("a", "b").agg(F.collect_set("day").alias("more"))
        pairs = pairs.join(more, ["a", "b"], "left").select("a", "b", F.array_union("days", F.coalesce("more", F.array().cast("array<int>"))).alias("days"))
    return pairs.filter(F.size("days") >= min_days)


PEOPLE_VISITING_TOGETHER_SQL = f"""
WITH RECURSIVE v AS (SELECT DISTINCT person_id, hospital_id, substr(period, 1, 8) AS day FROM {S.OUTPATIENT}
           WHERE regexp_matches(period, '^[0-9]{{8}}')),
d AS (SELECT DISTINCT a.person_id AS id, b.person_id AS other, day FROM v a JOIN v b USING (hospital_id, day) WHERE a.person_id <> b.person_id),
l AS (SELECT id, other FROM d GROUP BY 1, 2 HAVING count(*) >= 3),
r AS (SELECT id, other FROM l UNION SELECT r.id, l.other FROM r JOIN l ON l.id = r.other),
g AS (SELECT id, least(id, min(other)) AS group_id, count(*) AS group_size FROM (SELECT * FROM r UNION SELECT id, id FROM l) GROUP BY 1)
SELECT g.id AS person_id, group_id, group_size, (SELECT count(*) FROM l WHERE l.id = g.id) AS links,
       (SELECT count(DISTINCT day) FROM d JOIN l USING (id, other) WHERE id = g.id) AS days_together,
       (SELECT count(DISTINCT day) FROM v WHERE person_id = g.id) AS visit_days
FROM g
"""
