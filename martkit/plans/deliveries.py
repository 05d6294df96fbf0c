"""Deliveries into a loaded warehouse: monthly files, and corrections of the port list.

``load_monthly_files`` keeps a ledger of loaded files in the warehouse (``_files``). A month with a new file has its lake days
replaced by the records of all its files and loaded again, and its files are entered last. A run that stopped anywhere is
thus repeated with the same outcome, and a file that is in the ledger is never read twice.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from martkit.functions import day_to_date
from martkit.plans.lake import batch_rows, clean_arrivals, partition_date, read_lake, write_lake
from martkit.plans.warehouse import FACTS, FILE_LEDGER, Warehouse
from martkit.schema import PORT_CODES, conform
from martkit.sources.sas import read_sas_contents

#: Names such as i94_jan16_sub.sas7bdat hold a file's month.
FILE_MONTH = r"_([A-Za-z]{3}[0-9]{2})_"


class MissingFilesError(ValueError):
    """A month gained a file, but files that it was loaded from before are not there."""


def load_monthly_files(warehouse: Warehouse, lake_path: str, files: DataFrame) -> DataFrame:
    """Load the months that have new files; returns ``monthly_account``.

    ``files`` holds whole binary files: ``file_name``, which names the month, and ``content``. A late file needs all other
    files of its month beside it. Months load in one run, which equals loading them in calendar order.
    """
    spark = warehouse.spark
    day = F.to_date(F.concat(F.lit("01"), F.initcap(F.regexp_extract("file_name", FILE_MONTH, 1))), "ddMMMyy")
    named = files.withColumns({"year": F.year(day), "month": F.month(day)})
    # Fixed before the ledger changes.
    names, ledger = (df.checkpoint(eager=True) for df in (named.select(*FILE_LEDGER.fieldNames()), warehouse.loaded_files()))
    months = names.join(ledger, "file_name", "left_anti").select("year", "month").distinct().checkpoint(eager=True)
    if not months.isEmpty():
        lost = ledger.join(months, ["year", "month"]).join(names, "file_name", "left_anti").select("file_name").first()
        if lost:
            raise MissingFilesError(f"months with new files also need their earlier ones, such as {lost['file_name']}")
        new = named.join(F.broadcast(months), ["year", "month"])
        write_lake(clean_arrivals(read_sas_contents(new)), lake_path)
        days = read_lake(spark, lake_path).join(F.broadcast(months), ["year", "month"]).select(partition_date().alias("day"))
        warehouse.load_days(lake_path, [r["day"] for r in days.where("day is not null").distinct().collect()])
        warehouse.enter_files(names.join(months, ["year", "month"], "left_semi").join(ledger, "file_name", "left_anti"))
    return monthly_account(warehouse, lake_path)


def monthly_account(warehouse: Warehouse, lake_path: str) -> DataFrame:
    """What each month of the lake brought: files, records, facts, records without a fact, and new countries and ports."""
    spark, month = warehouse.spark, ["year", "month"]
    arrived = day_to_date("arrdate")
    facts = warehouse.table(FACTS).groupBy("arrdate").agg(F.count("*").alias("facts"))
    facts = facts.groupBy(F.year(arrived).alias("year"), F.month(arrived).alias("month")).agg(F.sum("facts").alias("facts"))
    added = warehouse.day_log().withColumns({"year": F.floor(F.col("day") / 10000).cast("int"), "month": F.floor(F.col("day") / 100).cast("int") % 100})
    added = added.groupBy(*month).agg(*(F.sum(c).alias(c) for c in ("new_countries", "new_ports")))
    account = warehouse.loaded_files().groupBy(*month).agg(F.count("*").alias("files"))
    account = read_lake(spark, lake_path).groupBy(*month).agg(F.count("*").alias("records")).join(account, month, "left")
    account = account.join(facts, month, "left").join(added, month, "left").na.fill(0)
    rejected = (F.col("records") - F.col("facts")).alias("rejected")
    return account.select(*month, "files", "records", "facts", rejected, "new_countries", "new_ports")


def zero_padded_ports(ports: DataFrame) -> DataFrame:
    """Ports to add to a list whose numeric codes lost their leading zeros: '7' also gives '007', if that isn't listed."""
    short = ports.where(F.col("port_code").rlike("^[0-9]{1,2}$"))
    padded = short.groupBy(F.lpad("port_code", 3, "0").alias("code")).agg(F.min(F.struct("port_code", "city", "state")).alias("port"))
    padded = padded.select(F.col("code").alias("port_code"), "port.city", "port.state")
    return conform(padded.join(ports, "port_code", "left_anti"), PORT_CODES)


def recover_rejected_arrivals(warehouse: Warehouse, lake_path: str) -> DataFrame:
    """Correct the staged port list, and load again the days with arrivals that were rejected for a lost zero.

    Returns per day: ``facts_before``, ``facts_after``, ``new_ports`` and ``still_rejected``, the lake rows that give no fact.
    The list is stored last, so a run that stopped is repeated whole; after it, no code is missing and no day is loaded.
    """
    spark = warehouse.spark
    listed = warehouse.table("staging_ports")
    added = zero_padded_ports(listed).checkpoint(eager=True)
    affected = batch_rows(read_lake(spark, lake_path)).join(F.broadcast(added), "port_code", "left_semi")
    days = [r[0] for r in affected.select("arrival_date").distinct().collect()]
    loaded = warehouse.finished_days()
    days = sorted(d for d in days if d.year * 10000 + d.month * 100 + d.day in loaded)
    result = spark.createDataFrame([], "day date, facts_before bigint, facts_after bigint, new_ports bigint, still_rejected bigint")
    if days:
        before = warehouse.facts_per_day(days).checkpoint(eager=True)
        log = warehouse.load_days(lake_path, days, ports=listed.unionByName(added)).log
        rejected = (F.col("staged_rows") - F.col("facts")).alias("still_rejected")
        day = F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day")
        counts = F.coalesce("fact_rows", F.lit(0)).alias("facts_before"), F.col("facts").alias("facts_after")
        result = log.join(before, "day", "left").select(day, *counts, "new_ports", rejected)
    added.coalesce(1).write.mode("append").parquet(warehouse.path("staging_ports"))
    return result
