"""The stored warehouse: setup, daily and range loads, restart, and SQL access.

Layout under the warehouse root (all Parquet):

- ``dim_*/run=<key>/``      dimension rows added by one load run
- ``fact_immigration/arrdate=<day>/``   one partition per arrival day
- ``staging_*``             staged lookups and temperature snapshots
- ``_runs/run=<key>/``      marker of a run whose dimension rows are complete, and the lake days it staged
- ``_plans/run=<key>/``     facts that a first load is about to write, per day
- ``_files/``               delivered files that are loaded
- ``_days/run=<key>/``      days whose facts a run has written and reconciled, with what each day brought

A load run stages its days, checks that none is empty, computes new dimension rows against the
committed ones, writes them under a run key that no other run ever uses, marks the run committed,
then writes each day's facts (replacing only those days) and reconciles them. Readers see only
committed runs, and committed rows are never written again, so loading a day once more with late
records only adds rows. A run that stopped before its marker leaves rows that nobody reads.

Days without stored facts are written in one pass, and each task's files stay once the task is done. After a stop, the days
that hold as many facts as planned are finished, and the next run loads only the others.

``staging_immigration`` is the lake partition that was staged last; its rows aren't copied.
"""

from __future__ import annotations

import datetime as dt
import uuid
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from martkit.operators.quality import describe_columns
from martkit.operators.relational import bounded_broadcast
from martkit.plans import dimensions as dims
from martkit.plans.facts import DAY_SHIFT, fact_rejects, fact_rows, read_facts, with_fact_ids, write_facts
from martkit.plans.full_load import FULL_LOAD_SQL
from martkit.plans.lake import batch_rows, day_filter, days_filter, partition_date, read_lake
from martkit.plans.temperatures import latest_country_temperatures, latest_us_city_temperatures
from martkit.schema import (
    CONSTRAINTS,
    FOREIGN_KEYS,
    STAGING_SCHEMAS,
    WAREHOUSE_SCHEMAS,
    conform,
    empty,
    struct,
)
from martkit.session import ensure_checkpoint_dir
from martkit.sources.tables import Inputs

DIMENSIONS = ("dim_countries", "dim_ports", "dim_airports", "dim_demographics", "dim_time")
FACTS = "fact_immigration"
STAGED_DAY = "staging_immigration"
_RUN = "run"
_RUNS = "_runs"
_PLANS = "_plans"
_DAYS = "_days"
_FILES = "_files"
_RUN_MARKER = struct("first string, last string, lake string, started string, run string")
FILE_LEDGER = struct("file_name string, year int, month int")
_PLAN = struct("arrdate int, facts bigint, run string")
_DAY_MARKER = struct("day int, staged_rows bigint, facts bigint, new_countries bigint, new_ports bigint, started string, run string")


class EmptyDayError(ValueError):
    """A staged day holds no rows."""


class ReconciliationError(ValueError):
    """Staged rows that match both dimensions differ from the facts written for a day."""


def day_range(first: dt.date, last: dt.date) -> list[dt.date]:
    return [first + dt.timedelta(days=i) for i in range((last - first).days + 1)]


def _day_key(day: dt.date) -> int:
    return day.year * 10000 + day.month * 100 + day.day


def _day_number(day: dt.date) -> int:
    return (day - dt.date(1960, 1, 1)).days


def _arriving(days: list[dt.date]) -> Column:
    """Partition filter for the facts of some days, given in order."""
    first, last = _day_number(days[0]), _day_number(days[-1])
    if last - first + 1 == len(days):
        return F.col("arrdate").between(first, last)
    return F.col("arrdate").isin([_day_number(d) for d in days])


@dataclass
class LoadResult:
    """Outcome of a load run; ``log`` tells per day what it staged, wrote and added to the dimensions."""

    first: dt.date
    last: dt.date
    facts: DataFrame
    rejects: DataFrame
    reconciliation: DataFrame
    not_empty: DataFrame
    log: DataFrame


class Warehouse:
    """A warehouse stored as Parquet tables under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._runs: list[str] | None = None

    # ----- layout ---------------------------------------------------------------------------
    def path(self, name: str) -> str:
        return f"{self.root}/{name}"

    def _committed_runs(self) -> list[str]:
        if self._runs is None:
            markers = self.spark.read.schema(_RUN_MARKER).parquet(self.path(_RUNS))
            self._runs = sorted(r[0] for r in markers.select(_RUN).distinct().collect())
        return list(self._runs)

    def _dimension(self, name: str, runs: list[str] | None = None) -> DataFrame:
        schema = WAREHOUSE_SCHEMAS[name]
        full = T.StructType(schema.fields + [T.StructField(_RUN, T.StringType())])
        df = self.spark.read.schema(full).parquet(self.path(name))
        runs = self._committed_runs() if runs is None else runs
        return df.where(F.col(_RUN).isin(runs)).select(*schema.fieldNames())

    def table(self, name: str) -> DataFrame:
        """A warehouse or staging table by name (dimensions: committed runs only)."""
        if name in DIMENSIONS:
            return self._dimension(name)
        if name == FACTS:
            return read_facts(self.spark, self.path(FACTS))
        if name == STAGED_DAY:
            return self._staged_day()
        return self.spark.read.schema(STAGING_SCHEMAS[name]).parquet(self.path(name))

    def tables(self) -> dict[str, DataFrame]:
        names = list(DIMENSIONS) + [FACTS]
        return {n: self.table(n) for n in names}

    def register_views(self, include_staging: bool = True) -> list[str]:
        """Register every table as a temporary view under its name, for analysts' SQL."""
        names = list(DIMENSIONS) + [FACTS] + (list(STAGING_SCHEMAS) if include_staging else [])
        for n in names:
            self.table(n).createOrReplaceTempView(n)
        return names

    def _staged_day(self) -> DataFrame:
        """The lake partition of the last day of the latest run; no rows before the first run."""
        runs = self.spark.read.schema(_RUN_MARKER).parquet(self.path(_RUNS))
        latest = runs.orderBy(F.desc("started"), F.desc("run")).first()
        if latest is None:
            return empty(self.spark, STAGING_SCHEMAS[STAGED_DAY])
        return read_lake(self.spark, latest["lake"]).where(day_filter(dt.date.fromisoformat(latest["last"])))

    def loaded_files(self) -> DataFrame:
        """(file_name, year, month) of the delivered files that are loaded."""
        return self.spark.read.schema(FILE_LEDGER).parquet(self.path(_FILES))

    def enter_files(self, files: DataFrame) -> None:
        """Add files to the ledger; one output file holds all of them or, after a stop, none."""
        files.select(*FILE_LEDGER.fieldNames()).coalesce(1).write.mode("append").parquet(self.path(_FILES))

    def day_log(self) -> DataFrame:
        """What each run found and wrote per day: ``day`` as year * 10000 + month * 100 + day, staged rows, facts, new dimension rows."""
        return self.spark.read.schema(_DAY_MARKER).parquet(self.path(_DAYS))

    def data_dictionary(self) -> DataFrame:
        """Every column of the facts, the dimensions and the last staged day, with its type and counts."""
        parts = [describe_columns(self.table(n)).select(F.lit(n).alias("table_name"), "*") for n in (FACTS, *DIMENSIONS, STAGED_DAY)]
        return reduce(DataFrame.unionByName, parts)

    def finished_days(self) -> set[int]:
        """Days whose facts are stored whole: those marked by their run, and those that a stopped first load had already written."""
        plans = self.spark.read.schema(_PLAN).parquet(self.path(_PLANS))
        stored = self.table(FACTS).groupBy("arrdate").agg(F.count("*").alias("stored"))
        written = plans.join(stored, "arrdate", "left").where(F.col("facts") == F.coalesce("stored", F.lit(0)))
        day = F.date_add(F.lit(dt.date(1960, 1, 1)), F.col("arrdate"))
        written = written.select(F.date_format(day, "yyyyMMdd").cast("int").alias("day"))
        return {r[0] for r in self.day_log().select("day").union(written).distinct().collect()}

    # ----- setup ----------------------------------------------------------------------------
    def initialize(self, inputs: Inputs, report: bool = True) -> DataFrame | None:
        """Recreate all tables empty, then stage the six static inputs (replacing them).

        Returns one row per table with its row count after setup (``report=False`` skips the
        counting jobs and returns None).
        """
        spark = self.spark
        for name in DIMENSIONS:
            schema = WAREHOUSE_SCHEMAS[name]
            full = T.StructType(schema.fields + [T.StructField(_RUN, T.StringType())])
            empty(spark, full).write.mode("overwrite").partitionBy(_RUN).parquet(self.path(name))
        empty(spark, WAREHOUSE_SCHEMAS[FACTS]).write.mode("overwrite").partitionBy("arrdate").parquet(
            self.path(FACTS)
        )
        empty(spark, _RUN_MARKER).write.mode("overwrite").partitionBy(_RUN).parquet(self.path(_RUNS))
        self._runs = None
        empty(spark, FILE_LEDGER).write.mode("overwrite").parquet(self.path(_FILES))
        empty(spark, _PLAN).write.mode("overwrite").partitionBy(_RUN).parquet(self.path(_PLANS))
        empty(spark, _DAY_MARKER).write.mode("overwrite").partitionBy(_RUN).parquet(self.path(_DAYS))
        staged = {
            "staging_countries": inputs.country_codes,
            "staging_ports": inputs.port_codes,
            "staging_airports": inputs.airport_list,
            "staging_demographics": inputs.city_demographics,
            "staging_city_temperatures": latest_us_city_temperatures(inputs.city_temperatures),
            "staging_country_temperatures": latest_country_temperatures(inputs.country_temperatures),
        }
        for name, df in staged.items():
            conform(df, STAGING_SCHEMAS[name]).write.mode("overwrite").parquet(self.path(name))
        return self.row_counts() if report else None

    def row_counts(self) -> DataFrame:
        names = list(DIMENSIONS) + [FACTS] + list(STAGING_SCHEMAS)
        rows = [(n, self.table(n).count()) for n in names]
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint")

    # ----- loads ----------------------------------------------------------------------------
    def _lookups(self):
        return (
            self.table("staging_countries"),
            self.table("staging_ports"),
            self.table("staging_airports"),
            self.table("staging_demographics"),
            self.table("staging_city_temperatures"),
            self.table("staging_country_temperatures"),
        )

    def _write_dimension(self, name: str, rows: DataFrame, run: str) -> None:
        rows.withColumn(_RUN, F.lit(run)).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic"
        ).partitionBy(_RUN).parquet(self.path(name))

    def _stage_checks(self, seen: DataFrame, days: list[dt.date]) -> DataFrame:
        """Rows per run date, including dates with no partition."""
        counts = {
            int(r["code"]): r["rows"] for r in seen.where(F.col("kind") == "partition").collect()
        }
        rows = [(d, int(counts.get(_day_key(d), 0))) for d in days]
        df = self.spark.createDataFrame(rows, "day date, staged_rows bigint")
        return df.withColumn("passed", F.col("staged_rows") > 0)

    def load(
        self,
        lake_path: str,
        first: dt.date,
        last: dt.date | None = None,
        mode: str = "replace",
        allow_empty: bool = False,
    ) -> LoadResult:
        """Load every lake day of ``first``..``last`` (one run; equal to daily loads in order)."""
        return self.load_days(lake_path, day_range(first, last or first), mode=mode, allow_empty=allow_empty)

    def load_days(
        self,
        lake_path: str,
        days: list[dt.date],
        mode: str = "replace",
        allow_empty: bool = False,
        ports: DataFrame | None = None,
    ) -> LoadResult:
        """Load some lake days, given in any order, in one run that equals daily loads in ascending order.

        ``mode='replace'`` replaces each day's facts; ``mode='append'`` adds them again with IDs
        continuing after the day's current maximum. ``ports`` stands in for the staged port list.
        """
        days = sorted(set(days))
        first, last = days[0], days[-1]
        spark = self.spark
        ensure_checkpoint_dir(spark)
        run = f"{first:%Y%m%d}-{last:%Y%m%d}-{uuid.uuid4().hex[:12]}"
        started = dt.datetime.now(dt.UTC).isoformat(timespec="microseconds")
        staged = read_lake(spark, lake_path).where(days_filter(days))
        # One scan of the staged days gives the rows per day and every key the dimensions need;
        # the result is small (days and codes) and reused by every step below.
        seen = dims.load_keys(staged).checkpoint(eager=True)
        not_empty = self._stage_checks(seen, days)
        empty_days = [r[0] for r in not_empty.where(~F.col("passed")).collect()]
        if empty_days and not allow_empty:
            raise EmptyDayError(f"staged days without rows: {', '.join(d.isoformat() for d in empty_days)}")
        batch = batch_rows(staged)
        countries, staged_ports, airports, demographics, city_latest, country_latest = self._lookups()
        ports = staged_ports if ports is None else ports

        committed = self._committed_runs()
        current = {n: self._dimension(n, committed) for n in DIMENSIONS}
        visible = [*committed, run]

        # Only rows that no committed run has are written, under this run's own key.
        self._write_dimension("dim_ports", dims.new_ports(batch, ports, city_latest, current["dim_ports"], seen=seen), run)
        all_ports = self._dimension("dim_ports", visible)
        self._write_dimension(
            "dim_airports", dims.new_airports(all_ports, airports, current["dim_airports"]), run
        )
        self._write_dimension(
            "dim_demographics", dims.new_demographics(all_ports, demographics, current["dim_demographics"]), run
        )
        self._write_dimension(
            "dim_countries", dims.new_countries(batch, countries, country_latest, current["dim_countries"], seen=seen), run
        )
        self._write_dimension("dim_time", dims.new_days(batch, current["dim_time"], seen=seen), run)
        marker = spark.createDataFrame([(first.isoformat(), last.isoformat(), lake_path, started, run)], _RUN_MARKER)
        self._write_marker(marker, _RUNS)
        self._runs = None

        dim_countries = bounded_broadcast(self.table("dim_countries"))
        dim_ports = bounded_broadcast(self.table("dim_ports"))
        facts = fact_rows(batch, dim_countries, dim_ports, broadcast_dims=False)
        stored = self.table(FACTS).where(_arriving(days))
        if mode == "replace":
            numbered, per_day = with_fact_ids(facts, max_days=len(days), with_totals=True)
            if stored.isEmpty():
                plan = spark.createDataFrame([(_day_number(d),) for d in days], "arrdate int").join(F.broadcast(per_day), "arrdate", "left")
                self._write_marker(plan.select("arrdate", F.coalesce("rows", F.lit(0)).alias("facts"), F.lit(run).alias(_RUN)), _PLANS)
                write_facts(numbered, self.path(FACTS), mode="first")
            else:
                write_facts(numbered, self.path(FACTS), mode="replace")
                self._clear_days(per_day, days)
        elif mode == "append":
            bases = [
                (r[0], r[1])
                for r in stored.groupBy("arrdate")
                .agg((F.max("immigration_id") - F.col("arrdate").cast("long") * F.lit(DAY_SHIFT)).alias("base"))
                .collect()
            ]
            base_df = spark.createDataFrame(bases, "arrdate int, base bigint")
            numbered, per_day = with_fact_ids(facts, base_df, max_days=len(days), with_totals=True)
            write_facts(numbered, self.path(FACTS), mode="append")
        else:
            raise ValueError(f"unknown load mode {mode!r}")

        # Staged rows matching both dimensions per day were counted while numbering them;
        # they are compared with the facts read back from the table.
        day_facts = self.table(FACTS).where(_arriving(days))
        reconciliation = reconcile_counts(per_day, day_facts, days).checkpoint(eager=True)
        if mode == "replace":
            failed = reconciliation.where(~F.col("passed")).collect()
            if failed:
                raise ReconciliationError(f"reconciliation failed for {[r['day'].isoformat() for r in failed]}")
        log = self._log_rows(run, started, seen, not_empty, reconciliation)
        self._write_marker(log, _DAYS)

        rejects = fact_rejects(staged, self.table("dim_countries"), self.table("dim_ports"))
        log = self.day_log().where(F.col(_RUN) == run)
        return LoadResult(first, last, day_facts, rejects, reconciliation, not_empty, log)

    def _write_marker(self, rows: DataFrame, name: str) -> None:
        rows.coalesce(1).write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(_RUN).parquet(self.path(name))

    def _log_rows(self, run: str, started: str, seen: DataFrame, not_empty: DataFrame, reconciliation: DataFrame) -> DataFrame:
        """The run's entries of the day log; a new dimension row counts for the day that its code was first seen."""
        log = not_empty.join(F.broadcast(reconciliation), "day")
        for table, key, new in (("dim_countries", "country_code", "new_countries"), ("dim_ports", "port_code", "new_ports")):
            added = dims.first_seen(seen, key, seen).join(self._dimension(table, [run]), key)
            log = log.join(added.groupBy(F.col("first_seen").alias("day")).agg(F.count("*").alias(new)), "day", "left")
        return log.select(
            F.date_format("day", "yyyyMMdd").cast("int").alias("day"), "staged_rows", F.col("fact_rows").alias("facts"),
            *(F.coalesce(c, F.lit(0)).alias(c) for c in ("new_countries", "new_ports")), F.lit(started).alias("started"), F.lit(run).alias(_RUN),
        )

    def _clear_days(self, per_day: DataFrame, days: list[dt.date]) -> None:
        """Empty those of the stored days that have no facts any more."""
        stored = self.table(FACTS).where(_arriving(days)).select("arrdate").distinct()
        columns = [f for f in WAREHOUSE_SCHEMAS[FACTS].fields if f.name != "arrdate"]
        for (day,) in stored.join(per_day, "arrdate", "left_anti").collect():
            empty(self.spark, T.StructType(columns)).write.mode("overwrite").parquet(f"{self.path(FACTS)}/arrdate={day}")

    def load_day(self, lake_path: str, day: dt.date, mode: str = "replace") -> LoadResult:
        """Load one arrival day: stage, check, add dimension rows, write facts, reconcile."""
        return self.load(lake_path, day, day, mode=mode)

    def reload_check(self, lake_path: str, day: dt.date) -> DataFrame:
        """Load an already loaded ``day`` again and report, per table, whether it changed.

        Dimensions are small and compared row for row. For facts only the day's partition is
        copied and compared; every other day must keep exactly the same files, which the file
        listing shows without reading them.
        """
        number = _day_number(day)
        facts = self.table(FACTS)
        files_before = set(facts.inputFiles())
        day_before = facts.where(F.col("arrdate") == number).checkpoint(eager=True)
        dims_before = {n: self.table(n).checkpoint(eager=True) for n in DIMENSIONS}
        self.load_day(lake_path, day)

        def same(a: DataFrame, b: DataFrame) -> bool:
            return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()

        rows = []
        facts = self.table(FACTS)
        touched = set(facts.inputFiles()) ^ files_before
        others_kept = all(f"/arrdate={number}/" in path for path in touched)
        day_same = same(day_before, facts.where(F.col("arrdate") == number))
        rows.append((FACTS, facts.count(), others_kept and day_same))
        for name, before in dims_before.items():
            after = self.table(name)
            rows.append((name, after.count(), same(before, after)))
        return self.spark.createDataFrame(rows, "table_name string, row_count bigint, unchanged boolean")

    def backfill(
        self,
        lake_path: str,
        first: dt.date,
        last: dt.date,
        days_per_run: int | None = None,
        allow_empty: bool = False,
        resume: bool = True,
    ) -> DataFrame:
        """Load every day of an inclusive range, equal to daily loads in ascending order.

        The range is loaded in one run, or in runs of ``days_per_run`` days. With ``resume``, finished days are
        skipped, so a restarted backfill converges to the uninterrupted result. Returns the range's facts.
        """
        done = self.finished_days() if resume else set()
        days = [d for d in day_range(first, last) if _day_key(d) not in done]
        size = days_per_run or max(len(days), 1)
        for i in range(0, len(days), size):
            self.load_days(lake_path, days[i : i + size], allow_empty=allow_empty)
        return self.table(FACTS).where(_arriving(day_range(first, last)))

    def changed_days(self, lake_path: str) -> list[dt.date]:
        """Days whose lake partition holds other than the rows it had when the day was last loaded, new days included.

        Records are only ever added to the lake one by one, so a partition's row count tells whether it changed.
        """
        now = read_lake(self.spark, lake_path).groupBy(partition_date().alias("day")).agg(F.count("*").alias("rows")).where("day is not null")
        then = self.day_log().groupBy(F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"))
        then = then.agg(F.max_by("staged_rows", "started").alias("loaded"))
        changed = now.join(then, "day", "left").where(F.col("rows") != F.coalesce("loaded", F.lit(0)))
        return sorted(r["day"] for r in changed.select("day").collect())

    def refresh(self, lake_path: str) -> DataFrame:
        """Load exactly the days that gained rows since their last load; no other day is touched.

        Returns a row per loaded day: ``rows_added``, ``facts_before``, ``facts_after`` and the dimension rows it added.
        """
        days = self.changed_days(lake_path)
        columns = "day date, rows_added bigint, facts_before bigint, facts_after bigint, new_countries bigint, new_ports bigint"
        if not days:
            return self.spark.createDataFrame([], columns)
        log = self.day_log()
        before = log.groupBy("day").agg(F.max_by("staged_rows", "started").alias("rows_before"))
        before = before.join(self.facts_per_day(days), "day", "full").checkpoint(eager=True)
        after = self.load_days(lake_path, days).log.join(before, "day", "left").na.fill(0, ["rows_before", "fact_rows"])
        return after.select(
            F.to_date(F.col("day").cast("string"), "yyyyMMdd").alias("day"), (F.col("staged_rows") - F.col("rows_before")).alias("rows_added"),
            F.col("fact_rows").alias("facts_before"), F.col("facts").alias("facts_after"), "new_countries", "new_ports",
        )

    def facts_per_day(self, days: list[dt.date]) -> DataFrame:
        """(day, fact_rows) of those of the days that have facts; ``day`` as in the day log."""
        counts = self.table(FACTS).where(_arriving(days)).groupBy("arrdate").agg(F.count("*").alias("fact_rows"))
        day = F.date_add(F.lit(dt.date(1960, 1, 1)), F.col("arrdate"))
        return counts.select(F.date_format(day, "yyyyMMdd").cast("int").alias("day"), "fact_rows")


def reconcile_counts(staged_per_day: DataFrame, facts: DataFrame, run_days: list[dt.date]) -> DataFrame:
    """Per loaded day: matching staged rows (arrdate, rows) against facts of that day."""
    spark = facts.sparkSession
    staged = staged_per_day.select("arrdate", F.col("rows").alias("staged_matching"))
    written = facts.groupBy("arrdate").agg(F.count(F.lit(1)).alias("fact_rows"))
    days = spark.createDataFrame([(d, _day_number(d)) for d in run_days], "day date, arrdate int")
    out = days.join(F.broadcast(staged), "arrdate", "left").join(written, "arrdate", "left")
    s = F.coalesce("staged_matching", F.lit(0)).cast("long")
    f = F.coalesce("fact_rows", F.lit(0)).cast("long")
    return out.select("day", s.alias("staged_matching"), f.alias("fact_rows"), (s - f).alias("difference"),
                      (s == f).alias("passed"))


def reconcile(
    batch: DataFrame,
    dim_countries: DataFrame,
    dim_ports: DataFrame,
    facts: DataFrame,
    first: dt.date,
    last: dt.date,
) -> DataFrame:
    """Per day of the range: staged rows matching both dimensions against facts of that day."""
    spark = batch.sparkSession
    matching = fact_rows(batch, bounded_broadcast(dim_countries), bounded_broadcast(dim_ports), broadcast_dims=False)
    staged = matching.groupBy("arrdate").agg(F.count(F.lit(1)).alias("staged_matching"))
    written = facts.groupBy("arrdate").agg(F.count(F.lit(1)).alias("fact_rows"))
    days = spark.createDataFrame([(d, _day_number(d)) for d in day_range(first, last)], "day date, arrdate int")
    out = days.join(staged, "arrdate", "left").join(written, "arrdate", "left")
    s = F.coalesce("staged_matching", F.lit(0)).cast("long")
    f = F.coalesce("fact_rows", F.lit(0)).cast("long")
    return out.select("day", s.alias("staged_matching"), f.alias("fact_rows"), (s - f).alias("difference"),
                      (s == f).alias("passed"))


# Equivalent SQL of the stored loads, over the full-year derivation of ``FULL_LOAD_SQL``.
# The first day of 2016 is day number 20454.
LOAD_FIRST_DAY_SQL = FULL_LOAD_SQL + "SELECT * FROM fact_immigration WHERE arrdate = 20454"

LOAD_FIRST_DAY_TWICE_SQL = FULL_LOAD_SQL + """
, day_facts AS (SELECT * FROM fact_immigration WHERE arrdate = 20454)
SELECT * FROM day_facts
UNION ALL
SELECT immigration_id + (SELECT count(*) FROM day_facts), country_id, port_id, age, travel_mode, visa_category,
       visa_type, gender, birth_year, arrdate, depdate
FROM day_facts
"""

RELOAD_UNCHANGED_SQL = FULL_LOAD_SQL + """
SELECT 'fact_immigration' AS table_name, count(*) AS row_count, true AS unchanged FROM facts
UNION ALL SELECT 'dim_countries', count(*), true FROM dim_countries
UNION ALL SELECT 'dim_ports', count(*), true FROM dim_ports
UNION ALL SELECT 'dim_airports', count(*), true FROM dim_airports
UNION ALL SELECT 'dim_demographics', count(*), true FROM dim_demographics
UNION ALL SELECT 'dim_time', count(*), true FROM dim_time
"""

INITIALIZE_COUNTS_SQL = FULL_LOAD_SQL + """
SELECT 'dim_countries' AS table_name, CAST(0 AS BIGINT) AS row_count
UNION ALL SELECT 'dim_ports', 0 UNION ALL SELECT 'dim_airports', 0 UNION ALL SELECT 'dim_demographics', 0
UNION ALL SELECT 'dim_time', 0 UNION ALL SELECT 'fact_immigration', 0 UNION ALL SELECT 'staging_immigration', 0
UNION ALL SELECT 'staging_countries', count(*) FROM country_codes
UNION ALL SELECT 'staging_ports', count(*) FROM port_codes
UNION ALL SELECT 'staging_airports', count(*) FROM airport_list
UNION ALL SELECT 'staging_demographics', count(*) FROM city_demographics
UNION ALL SELECT 'staging_city_temperatures', count(*) FROM city_latest
UNION ALL SELECT 'staging_country_temperatures', count(*) FROM country_latest
"""


def _fact_table(name: str) -> str:
    """The SQL relation of a warehouse table in ``FULL_LOAD_SQL`` (facts with their IDs)."""
    return "fact_immigration" if name == FACTS else name


def _unique_keys_sql() -> str:
    parts = []
    for table, spec in CONSTRAINTS.items():
        for key, primary in [(spec.primary_key, True)] + [(k, False) for k in spec.unique_keys]:
            cols = ", ".join(key)
            full = " AND ".join(f"{c} IS NOT NULL" for c in key)
            parts.append(
                f"SELECT '{table}' AS table_name, '{cols}' AS key_columns, "
                f"count(*) FILTER (WHERE full_key AND n > 1) + "
                f"{'max(CASE WHEN NOT full_key THEN 1 ELSE 0 END)' if primary else '0'} AS duplicate_keys "
                f"FROM (SELECT {cols}, {full} AS full_key, count(*) AS n FROM {_fact_table(table)} GROUP BY ALL) g"
            )
    return FULL_LOAD_SQL + ", checks AS (" + " UNION ALL ".join(parts) + (
        ") SELECT table_name, key_columns, coalesce(duplicate_keys, 0) AS duplicate_keys, "
        "coalesce(duplicate_keys, 0) = 0 AS passed FROM checks"
    )


def _foreign_keys_sql() -> str:
    parts = [
        f"SELECT '{child}.{ccol}' AS child, '{parent}.{pcol}' AS parent, count(*) AS orphan_rows "
        f"FROM {_fact_table(child)} c WHERE c.{ccol} IS NOT NULL "
        f"AND c.{ccol} NOT IN (SELECT {pcol} FROM {_fact_table(parent)} WHERE {pcol} IS NOT NULL)"
        for child, ccol, parent, pcol in FOREIGN_KEYS
    ]
    return FULL_LOAD_SQL + ", checks AS (" + " UNION ALL ".join(parts) + (
        ") SELECT child, parent, orphan_rows, orphan_rows = 0 AS passed FROM checks"
    )


def _not_null_sql() -> str:
    parts = [
        f"SELECT '{table}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
        f"FROM {_fact_table(table)}"
        for table, spec in CONSTRAINTS.items()
        for c in spec.not_null
    ]
    return FULL_LOAD_SQL + ", checks AS (" + " UNION ALL ".join(parts) + (
        ") SELECT table_name, column_name, null_rows, null_rows = 0 AS passed FROM checks"
    )


def _value_bounds_sql() -> str:
    parts = []
    for table, spec in CONSTRAINTS.items():
        rel = _fact_table(table)
        for c, n in spec.text_limits.items():
            parts.append(f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                         f"count(*) FILTER (WHERE length({c}) > {n}) AS violations FROM {rel}")
        for c, (p, s) in spec.decimal_limits.items():
            parts.append(f"SELECT '{table}', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL "
                         f"AND TRY_CAST({c} AS DECIMAL({p},{s})) IS NULL) FROM {rel}")
        for c in spec.int_columns:
            parts.append(f"SELECT '{table}', '{c}', count(*) FILTER (WHERE {c} IS NOT NULL "
                         f"AND TRY_CAST({c} AS INTEGER) IS NULL) FROM {rel}")
    return FULL_LOAD_SQL + ", checks AS (" + " UNION ALL ".join(parts) + (
        ") SELECT table_name, column_name, violations, violations = 0 AS passed FROM checks"
    )


# Equivalent SQL of the constraint checks over a full-year load, generated from the same
# declared constraints the checks read.
CHECK_UNIQUE_KEYS_SQL = _unique_keys_sql()
CHECK_FOREIGN_KEYS_SQL = _foreign_keys_sql()
CHECK_REQUIRED_COLUMNS_SQL = _not_null_sql()
CHECK_VALUE_BOUNDS_SQL = _value_bounds_sql()
