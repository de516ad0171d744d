"""Streams over several batches, with a stop and restart, end equal to the batch analyses."""

from __future__ import annotations

import datetime
import os
import tempfile
from decimal import Decimal

from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import spark_rows
from fundlens.streaming import common
from fundlens.plans import fees, finance
from fundlens.sources.tables import SCHEMAS, read_table
from fundlens.streaming import fees as fee_stream
from fundlens.streaming import alerts, income, spending


def _split(df, order, parts, folder, start=0):
    """Write ``df`` as ``parts`` files in ``order``, numbered from ``start``."""
    ranked = df.withColumn("_n", F.ntile(parts).over(Window.orderBy(order)))
    for i in range(1, parts + 1):
        ranked.filter(F.col("_n") == i).drop("_n").coalesce(1).write.parquet(
            os.path.join(folder, f"part-{start + i:03d}"))


def _stream(spark, folder, name):
    return (spark.readStream.schema(SCHEMAS[name]).option("maxFilesPerTrigger", 1)
            .option("recursiveFileLookup", "true").parquet(folder))


def test_income_stream_survives_restart_and_late_copies(spark, sf_dir):
    ledger = read_table(spark, sf_dir, "contributions")
    work = tempfile.mkdtemp(prefix="income-stream-")
    src, table, ck = (os.path.join(work, d) for d in ("src", "table", "ck"))
    first = ledger.filter(F.col("posted_at") < "2008-01-01")
    rest = ledger.filter(F.col("posted_at") >= "2008-01-01")
    _split(first, "posted_at", 3, src)
    income.maintain_monthly_income(_stream(spark, src, "contributions"), table, ck)
    # After the restart: the remaining rows, plus copies of early payments arriving again much later.
    _split(rest.unionByName(first.limit(500)), "posted_at", 3, src, start=10)
    income.maintain_monthly_income(_stream(spark, src, "contributions"), table, ck)
    got = income.current_monthly_income(spark, table)
    assert spark_rows(got) == spark_rows(finance.income_by_month(ledger))


def test_spending_stream_matches_batch(spark, sf_dir):
    ins, outs = read_table(spark, sf_dir, "inpatient"), read_table(spark, sf_dir, "outpatient")
    work = tempfile.mkdtemp(prefix="spending-stream-")
    _split(ins, "received_at", 3, os.path.join(work, "in"))
    _split(outs, "received_at", 2, os.path.join(work, "out"))
    _split(outs.limit(200), "received_at", 1, os.path.join(work, "out"), start=10)
    table, ck = os.path.join(work, "table"), os.path.join(work, "ck")
    spending.maintain_monthly_spending(_stream(spark, os.path.join(work, "in"), "inpatient"),
                                       _stream(spark, os.path.join(work, "out"), "outpatient"), table, ck)
    got = spending.current_monthly_spending(spark, table)
    assert spark_rows(got) == spark_rows(finance.spending_by_month(ins, outs))


def test_fee_breakdown_stream_matches_batch_and_quarantines(spark, sf_dir):
    lines, catalog = read_table(spark, sf_dir, "stay_lines"), read_table(spark, sf_dir, "drug_catalog")
    work = tempfile.mkdtemp(prefix="fee-stream-")
    src = os.path.join(work, "src")
    _split(lines.withColumn("_o", F.monotonically_increasing_id()), "_o", 2, src)
    table, quarantine, ck = (os.path.join(work, d) for d in ("table", "quarantine", "ck"))

    def stream():
        return _stream(spark, src, "stay_lines")

    fee_stream.maintain_fee_breakdown(stream(), catalog, table, quarantine, ck)
    _split(lines.limit(0), "visit_id", 1, src, start=10)
    fee_stream.maintain_fee_breakdown(stream(), catalog, table, quarantine, ck)
    got = fee_stream.current_fee_breakdown(spark, table)
    assert spark_rows(got) == spark_rows(fees.fee_breakdown(lines, catalog))
    assert spark_rows(spark.read.parquet(quarantine)) == spark_rows(fees.stay_line_rejects(lines))


def test_stream_job_reads_a_table_folder_of_part_files(spark, sf_dir):
    from fundlens import jobs

    root = tempfile.mkdtemp(prefix="folder-tables-")
    ledger = read_table(spark, sf_dir, "contributions")
    ledger.repartition(4).write.parquet(os.path.join(root, "contributions.parquet"))
    got = jobs.income_by_month_stream(spark, root)
    assert spark_rows(got) == spark_rows(finance.income_by_month(ledger))


def test_compaction_keeps_the_table_and_prunes_old_batches(spark, sf_dir):
    ledger = read_table(spark, sf_dir, "contributions")
    work = tempfile.mkdtemp(prefix="compact-")
    src, table, ck = (os.path.join(work, d) for d in ("src", "table", "ck"))
    _split(ledger.filter(F.col("posted_at") < "2009-01-01"), "posted_at", 3, src)
    income.maintain_monthly_income(_stream(spark, src, "contributions"), table, ck)
    before = spark_rows(income.current_monthly_income(spark, table))
    assert income.compact_monthly_income(spark, table) is not None
    assert spark_rows(income.current_monthly_income(spark, table)) == before
    _split(ledger.filter(F.col("posted_at") >= "2009-01-01"), "posted_at", 2, src, start=10)
    income.maintain_monthly_income(_stream(spark, src, "contributions"), table, ck)
    income.compact_monthly_income(spark, table)
    _split(ledger.limit(300), "posted_at", 1, src, start=20)
    income.maintain_monthly_income(_stream(spark, src, "contributions"), table, ck)
    current = income.current_monthly_income(spark, table)
    assert spark_rows(current) == spark_rows(finance.income_by_month(ledger))
    plan = current._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(batch" in plan and "(batch#" in plan


def test_snapshot_waits_for_enough_batches(spark):
    table = os.path.join(tempfile.mkdtemp(prefix="snapshots-"), "table")
    schema = common.schema_of([("period", "string"), ("members", "bigint")])
    write = common.batch_log_writer(table)
    for batch in range(3):
        write(spark.createDataFrame([("201501", batch)], schema), batch)
    assert common.compact(spark, table, "period", schema, least_batches=4) is None
    assert common.compact(spark, table, "period", schema, least_batches=3)
    assert common.compact(spark, table, "period", schema) is None
    assert [tuple(r) for r in common.current_rows(spark, table, "period", schema).collect()] == [("201501", 2)]


def test_alerts_are_corrected_by_late_claims(spark):
    # Made-up claims of two people with a monthly wage of 10, so the limit is 90.
    def stay(visit, person, received, paid):
        return (visit, person, None, None, None, None, None, None, paid, "5-3月 -15", None, None, None, received)

    day = lambda n: datetime.datetime(2015, 5, n)
    batches = [[stay("b", "p", day(10), 60), stay("c", "p", day(11), 40), stay("x", "q", day(1), 89)],
               [stay("a", "p", day(2), 50)], [stay("z", "q", day(3), None), stay("y", "r", day(3), 900)]]
    batches = [[tuple(None if v is None else Decimal(v) if k == 8 else v for k, v in enumerate(r)) for r in b] for b in batches]
    visits = [("v", "q", None, None, Decimal(1), "20150301", day(2))]
    wages = spark.createDataFrame([(2015, "p", Decimal(10)), (2015, "q", Decimal(10)), (2015, "r", Decimal(0))],
                                  "year int, person_id string, wage decimal(18,2)")
    work = tempfile.mkdtemp(prefix="alert-stream-")
    found = []
    for k, rows in enumerate(batches):
        spark.createDataFrame(rows, SCHEMAS["inpatient"]).coalesce(1).write.parquet(os.path.join(work, "in", f"part-{k}"))
        # The same visit arrives each time and counts once.
        spark.createDataFrame(visits, SCHEMAS["outpatient"]).coalesce(1).write.parquet(os.path.join(work, "out", f"part-{k}"))
        alerts.maintain_alerts(_stream(spark, os.path.join(work, "in"), "inpatient"),
                               _stream(spark, os.path.join(work, "out"), "outpatient"), wages, work)
        found.append(sorted((r["person_id"], r["visit_id"], int(r["spent"])) for r in alerts.current_alerts(spark, work).collect()))
    assert found == [[("p", "c", 100), ("q", "v", 90)], [("p", "b", 110), ("q", "v", 90)], [("p", "b", 110), ("q", "v", 90)]]


def test_a_stream_started_with_counted_keys_goes_on_without(spark):
    # Made-up payments: the second part repeats a payment of the first and adds a late one to its month.
    def paid(record, person, amount):
        return {"record_id": record, "person_id": person, "period": "201501", "insurance_type": "310",
                "pooled_in": Decimal(amount), "posted_at": datetime.datetime(2015, 2, record)}

    work = tempfile.mkdtemp(prefix="state-stream-")
    src, table, ck = (os.path.join(work, d) for d in ("src", "table", "ck"))
    count = "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows"
    used, write = [], common.batch_log_writer(table)

    def noted(batch, batch_id):
        used.append(batch.sparkSession.conf.get(count, None))
        write(batch, batch_id)

    def add(part, rows):
        spark.createDataFrame([tuple(r.get(f) for f in SCHEMAS["contributions"].names) for r in rows],
                              SCHEMAS["contributions"]).coalesce(1).write.parquet(os.path.join(src, part))
        return income.monthly_income_updates(_stream(spark, src, "contributions"))

    before = spark.conf.get(common._STATE_STORE)
    spark.conf.set(common._STATE_STORE, common._ROCKSDB)
    try:
        add("part-1", [paid(1, "p", 5), paid(2, "q", 7)]).writeStream.outputMode("update").foreachBatch(noted) \
            .option("checkpointLocation", ck).trigger(availableNow=True).start().awaitTermination()
    finally:
        spark.conf.set(common._STATE_STORE, before)
    common.run_to_end(add("part-2", [paid(1, "p", 5), paid(3, "p", 11)]), table, ck, write=noted)
    row = income.current_monthly_income(spark, table).first()
    assert (row.total_in, row.members) == (23, 2)
    assert used[0] is None and set(used[1:]) == {"false"}
    assert spark.conf.get(count, None) is None and spark.conf.get(common._STATE_STORE) == before
