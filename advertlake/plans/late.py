"""Loading a listing file that arrives after later days are finished, so that all masters equal a rebuild."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from advertlake.operators import novelty
from advertlake.operators.dedup import first_per_key
from advertlake.operators.keys import keyed_listing
from advertlake.plans import masters
from advertlake.session import work_dir
from advertlake.sources import versions

CHANGE_COLUMNS = ["snapshot_date", "row_key", "short_job_link", "role", "salary", "job_title", "band", "employer_name"]


def _kept(rows: DataFrame) -> DataFrame:
    """Rows written once, as every later step would find them anew."""
    path = work_dir(rows.sparkSession, "late_snapshot")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _swap(spark: SparkSession, path: str, before: DataFrame, after: DataFrame) -> DataFrame:
    """Replace the days on which the two states of a master differ; returns the rows ``added`` and ``removed``."""
    after = after.select(*before.columns)
    both = after.withColumn("_n", F.lit(1)).unionByName(before.withColumn("_n", F.lit(-1)))
    differ = both.groupBy(*before.columns).agg(F.sum("_n").alias("_n")).where("_n <> 0")
    differ = differ.withColumn("change", F.when(F.col("_n") > 0, "added").otherwise("removed"))
    changed = _kept(differ.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.abs("_n")))).drop("_n", "_copy"))
    days = [r[0] for r in changed.select("snapshot_date").distinct().collect()]
    if days:
        versions.replace_days(after, path, "snapshot_date", days)
    return changed


def load_late_snapshot(
    spark: SparkSession, listing_path: str, new_jobs_path: str, merged_path: str, late_rows: DataFrame, detail_rows: DataFrame
) -> DataFrame:
    """Bring the listing, new-advert and merged masters up to date with listing rows of an earlier day.

    An advert that the masters knew from a later day moves to the late one.
    Only days whose rows change are written, so loading the same rows again
    changes nothing. Returns each master row ``added`` or ``removed``.
    """
    late_rows = _kept(late_rows)
    late = keyed_listing(late_rows)
    days = [r[0] for r in late.select("snapshot_date").distinct().collect()]
    listing = versions.read_table(spark, listing_path).where(F.col("snapshot_date").isin(days))
    both = listing.unionByName(masters.listing_master(late_rows).select(*listing.columns))
    listing_changes = _swap(spark, listing_path, listing, first_per_key(both, ["snapshot_date", "job_url_hit"], [F.col("seq")]))

    # Keys whose first row is now a late one, and the days on which they were first known until now.
    known, merged = versions.read_table(spark, new_jobs_path), versions.read_table(spark, merged_path)
    before = known.select("advert_key", F.struct("snapshot_date", "seq").alias("_known"))
    earlier = novelty.first_listing(late).join(before, "advert_key", "left")
    earlier = _kept(earlier.where(F.col("_known").isNull() | (F.struct("snapshot_date", "seq") < F.col("_known"))))
    moves = earlier.select("snapshot_date", F.col("_known.snapshot_date").alias("_from")).distinct().collect()
    moved = {day for move in moves for day in move} - {None}

    def moved_rows(master: DataFrame, fresh: DataFrame) -> tuple[DataFrame, DataFrame]:
        old = master.where(F.col("snapshot_date").isin(list(moved)))
        return old, old.join(earlier.select("advert_key"), "advert_key", "left_anti").select(*old.columns).unionByName(fresh.select(*old.columns))

    new_changes = _swap(spark, new_jobs_path, *moved_rows(known, earlier))
    # Only the days that adverts moved to need details; without a move none are read.
    details = detail_rows.where(F.col("scraped_date").isin(list({to for to, _ in moves} - {None})))
    merged_changes = _swap(spark, merged_path, *moved_rows(merged, _kept(novelty.merged_rows(earlier, details))))

    found = None
    for name, key, rows in (("listing", "job_url_hit", listing_changes), ("new", "advert_key", new_changes), ("merged", "advert_key", merged_changes)):
        columns = [F.col(key).alias("row_key") if c == "row_key" else F.col(c) if c in rows.columns else F.lit(None).cast("string").alias(c) for c in CHANGE_COLUMNS]
        own = rows.select(F.lit(name).alias("master"), "change", *columns)
        found = own if found is None else found.unionByName(own)
    return found
