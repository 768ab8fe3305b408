"""Incremental ingestion of landed order files into quarantine and clean tables.

Each landed order file (Parquet) is appended to a bronze table exactly once
by ``Ingestion``: a checkpointed file-discovery stream plus a commit log, so
stops, crashes and reruns never lose or repeat a file.  A file naming a
column the stored schema lacks halts the run before anything is written;
only with ``evolve`` is the column added (older rows read it as null).

After the append, the five quarantine rules are judged over **all** rows
ingested so far - the duplicate rule needs every copy of an order id, so it
cannot be judged one file at a time.  A run tags its new rows and re-tags
only the earlier rows sharing an order id with them (``retag_touched``);
every other row keeps its reasons, so no run counts duplicates over the
whole table again:

``invalid_date``        order time unreadable in both accepted formats
``invalid_quantity``    quantity not positive
``missing_product_id``  no product id
``unknown_customer``    the unknown-customer sentinel id
``duplicate_order_id``  the id is not on exactly one row (a null id always fails)

A null test fails nothing.  The tagged rows are written once, split into
``quarantined=true|false`` folders of one version; the quarantine table is
the ``true`` side.  The clean table is the ``false`` side plus, per order id,
the newest row among those whose only reason is the duplicated id (they stay
in quarantine too).  Rule failure counts come from the quarantine side's
reason lists in one aggregation.  Each table is a new committed version, so
readers never see a half-written run.  A run that finds no new file and no
new column publishes nothing new.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.operators import quality
from ledgerloom.plans import cleaning
from ledgerloom.session import new_work_dir, pin_settings
from ledgerloom.sources import versions
from ledgerloom.sources.paths import exists as _exists
from ledgerloom.sources.tables import RAW_ORDER_COLUMNS, RAW_ORDERS_SCHEMA
from ledgerloom.streaming.file_ingest import Ingestion

REASONS = "rejection_reasons"


def rule_failures(quarantined: DataFrame) -> DataFrame:
    """(rule, n) per quarantine rule from comma-joined reason lists, in rule order."""
    reasons = F.split(F.col(REASONS), ",")
    names = [name for name, _ in cleaning.QUARANTINE_FLAGS]
    aggs = [F.count_if(F.array_contains(reasons, F.lit(n))).alias(f"_n{i}") for i, n in enumerate(names)]
    pairs = ", ".join(f"'{n}', _n{i}" for i, n in enumerate(names))
    return quarantined.agg(*aggs).selectExpr(f"stack({len(names)}, {pairs}) as (rule, n)")


def retag_touched(old_tagged: DataFrame, new_rows: DataFrame, raw_columns: list[str]) -> DataFrame:
    """Tag ``new_rows`` and re-tag only the earlier rows whose order id they share.

    Four rules look at one row only, and the duplicate rule of an id changes
    only when a new row carries that id, so every other earlier row keeps its
    reasons.  The re-tagged set holds every row of each touched id, so its
    duplicate counts are the counts over all rows.  A null id never matches,
    so earlier null-id rows keep their reasons (a null id always fails).
    """
    touched = new_rows.filter(F.col(cleaning.KEY).isNotNull()).select(cleaning.KEY).distinct()
    unchanged = old_tagged.join(touched, cleaning.KEY, "left_anti")
    affected = old_tagged.join(touched, cleaning.KEY, "left_semi").select(*raw_columns)
    retagged = cleaning.tag_rejection_reasons(affected.unionByName(new_rows.select(*raw_columns)))
    return unchanged.select(*old_tagged.columns).unionByName(retagged.select(*old_tagged.columns))


@dataclass
class FileQuarantine:
    """One folder of landed order files ingested, checked and split under one root."""

    spark: SparkSession
    landing_root: str
    root: str
    evolve: bool = False

    def ingestion(self) -> Ingestion:
        return Ingestion(self.spark, self.landing_root, f"{self.root}/bronze", f"{self.root}/checkpoint",
                         glob="*.parquet", declared_columns=RAW_ORDER_COLUMNS,
                         declared_schema=RAW_ORDERS_SCHEMA, evolve=self.evolve)

    @property
    def tagged_table(self) -> str:
        return f"{self.root}/tagged"

    def _side(self, path: str, schema: T.StructType) -> DataFrame:
        if not _exists(self.spark, path):
            return self.spark.createDataFrame([], schema)
        return self.spark.read.schema(schema).parquet(path)

    def _tagged_rows(self, version: int, schema: T.StructType) -> DataFrame:
        base = f"{self.tagged_table}/v={version}"
        return self._side(f"{base}/quarantined=false", schema).unionByName(
            self._side(f"{base}/quarantined=true", schema))

    def _published(self, name: str) -> int:
        return versions.published(self.spark, self.root)[name]

    def quarantine(self) -> DataFrame:
        """The quarantine table of the last run: every row with at least one reason."""
        schema = self.clean().schema
        return self._side(f"{self.tagged_table}/v={self._published('tagged')}/quarantined=true", schema)

    def clean(self) -> DataFrame:
        return versions.read_version(self.spark, f"{self.root}/clean", self._published("clean"))

    def failures(self) -> DataFrame:
        return versions.read_version(self.spark, f"{self.root}/rule_failures", self._published("rule_failures"))

    def run(self) -> DataFrame:
        """Append newly landed files, re-check all rows, publish the tables; return the clean table."""
        ing = self.ingestion()
        if self.evolve:
            ing.run_until_settled()
        else:
            ing.run()
        # Batches and columns count as new until a run that covers them was published.
        done = versions.published(self.spark, self.root)
        batches, columns = ing.committed_batches(), len(ing.stored_columns() or [])
        new_batches = [b for b in batches if done is None or b > done["last_batch"]]
        same_columns = done is not None and columns == done["columns"]
        if same_columns and not new_batches:
            return self.clean()
        if same_columns:
            schema = self.clean().schema
            old = self._tagged_rows(done["tagged"], schema)
            tagged = retag_touched(old, ing.table_rows(only=new_batches), list(ing.table_rows().columns))
        else:
            tagged = cleaning.tag_rejection_reasons(ing.table_rows())
        tagged = tagged.withColumn("quarantined", F.col(REASONS) != "")
        v = versions.commit_new_version(self.spark, self.tagged_table, tagged, note="tagged",
                                        partition_by=["quarantined"])
        schema = tagged.drop("quarantined").schema
        kept = self._side(f"{self.tagged_table}/v={v}/quarantined=false", schema)
        quarantined = self._side(f"{self.tagged_table}/v={v}/quarantined=true", schema)
        recovered = quality.recover_only(quarantined, cleaning.DUPLICATE_REASON, key=cleaning.KEY,
                                         tie_columns=cleaning.TIE_COLUMNS)
        clean = versions.commit_new_version(self.spark, f"{self.root}/clean",
                                            kept.unionByName(recovered.select(*kept.columns)), note="clean")
        failures = versions.commit_new_version(self.spark, f"{self.root}/rule_failures", rule_failures(quarantined),
                                               note="failures")
        versions.publish(self.spark, self.root, {
            "tagged": v, "clean": clean, "rule_failures": failures, "last_batch": max(batches, default=-1),
            "columns": columns})
        return self.clean()


def incremental_file_quarantine(spark: SparkSession, landing_root: str, out_dir: str | None = None,
                                evolve: bool = False) -> DataFrame:
    """Ingest the order files landed under ``landing_root``; return the final clean table.

    A rerun on the same ``out_dir`` appends only files landed since.
    """
    pin_settings(spark)
    job = FileQuarantine(spark, landing_root, out_dir or new_work_dir(spark, "incremental_file_quarantine"),
                         evolve=evolve)
    return job.run()
