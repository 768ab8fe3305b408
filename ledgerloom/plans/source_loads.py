"""Loading all landed source files into raw tables, each file once, with one commit per run.

A landing root holds CSV exports (orders, customers, products, stores) and JSON
files of order documents.  The folder and ending of a file name its source, and
a source declares the columns and number types of its table.

A run writes the rows of all new files as ``<table>/load=<n>`` and their counts
as ``files/load=<n>``, and only then publishes ``n``.  Readers see published
loads only.  A run that dies between two tables leaves none of them half loaded:
the next run takes the same number and writes everything again.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerloom.session import new_work_dir, pin_settings, run_clock
from ledgerloom.sources import documents, landing, manifest, versions
from ledgerloom.sources.tables import MONEY, with_defaults

FILE_COUNTS = T.StructType([
    T.StructField("tbl", T.StringType()), T.StructField("file_name", T.StringType()),
    T.StructField("row_parsed", T.LongType()), T.StructField("row_count", T.LongType()),
    T.StructField("error_count", T.LongType()), T.StructField("loaded_at", T.TimestampNTZType()),
])


@dataclass(frozen=True)
class CsvSource:
    """A raw table fed by the CSV files below one folder of the landing root."""

    table: str
    folder: str
    columns: Sequence[str]
    #: Per number column: the text it accepts, its type and what error reports call it.
    numbers: dict[str, tuple] = field(default_factory=dict)
    ending = ".csv"

    @property
    def schema(self) -> T.StructType:
        kinds = {"line_no": T.IntegerType()} | {name: kind for name, (_, kind, _) in self.numbers.items()}
        return T.StructType([T.StructField(c, kinds.get(c, T.StringType())) for c in ["file_name", "line_no", *self.columns]])

    def read(self, spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
        """Every data line; ``_error`` says why a line is malformed."""
        bound = landing.with_errors(landing.bind_by_header(landing.read_lines(spark, root, paths), self.columns), self.numbers)
        return landing.typed(bound, self.columns, self.numbers).select(*self.schema.names, "_error").withColumn(
            "_is_row", F.col("_error") == "")


@dataclass(frozen=True)
class JsonSource:
    """A raw table fed by JSON files that each hold an array of documents."""

    table: str
    folder: str = ""
    ending = ".json"
    schema = T.StructType([
        T.StructField("file_name", T.StringType()), T.StructField("element_index", T.IntegerType()),
        T.StructField("payload", T.VariantType()), T.StructField("loaded_at", T.TimestampNTZType())])

    def read(self, spark: SparkSession, root: str, paths: list[str]) -> DataFrame:
        """Every document, and one row without a document for a file that has none."""
        files = spark.read.text(paths, wholetext=True)
        parsed = files.select(manifest.relative(F.col("_metadata.file_path"), root).alias("file_name"),
                              documents.elements(spark, "value").alias("_elements"))
        error = F.when(F.col("_elements").isNull(), "not a JSON array").otherwise("")
        return (parsed.select("file_name", error.alias("_error"), F.posexplode_outer("_elements").alias("element_index", "payload"))
                .withColumn("_is_row", F.col("element_index").isNotNull()))


ORDERS = CsvSource("orders", "landing/", landing.LANDING_COLUMNS, landing.ORDER_NUMBERS)
REFERENCE_SOURCES = [
    CsvSource("customers", "reference/customers/", ["customer_id", "customer_name", "segment", "city", "created_date"]),
    CsvSource("products", "reference/products/", ["product_id", "product_name", "category", "unit_price", "active_flag"],
              {"unit_price": (r"^-?[0-9]+(\.[0-9]{1,2})?$", MONEY, "a decimal(12,2)")}),
    CsvSource("stores", "reference/stores/", ["store_id", "store_name", "region"]),
]
ORDER_EVENTS = JsonSource("order_events")
RETAIL_SOURCES = [ORDERS, *REFERENCE_SOURCES, ORDER_EVENTS]


@dataclass
class SourceLoads:
    """The raw tables below ``root``, fed from the files below ``landing_root``."""

    spark: SparkSession
    landing_root: str
    root: str
    sources: Sequence[CsvSource | JsonSource] = tuple(RETAIL_SOURCES)

    def last(self) -> int:
        """Number of the last finished load; -1 before the first."""
        done = versions.published(self.spark, self.root)
        return -1 if done is None else done["load"]

    def files(self) -> DataFrame:
        """Per loaded file: its table, rows parsed, loaded and skipped, the load time and the number of its load."""
        last = self.last()
        if last < 0:
            return self.spark.createDataFrame([], FILE_COUNTS).withColumn("load", F.lit(0))
        return (self.spark.read.schema(T.StructType([*FILE_COUNTS, T.StructField("load", T.IntegerType())])).parquet(f"{self.root}/files")
                .filter(F.col("load") <= last))

    def table(self, name: str) -> DataFrame:
        """The loaded rows of one raw table."""
        source = next(s for s in self.sources if s.table == name)
        # Only loads with a file of this table count: a run that died may have left others.
        loads = sorted(r["load"] for r in self.files().filter(F.col("tbl") == name).select("load").distinct().collect())
        if not loads:
            return self.spark.createDataFrame([], source.schema)
        rows = self.spark.read.parquet(*[f"{self.root}/{name}/load={n}" for n in loads])
        return rows.filter("_is_row").select(*source.schema.names)

    def row_counts(self) -> DataFrame:
        """(tbl, row_count) of every table with a loaded file."""
        return self.files().groupBy("tbl").agg(F.sum("row_count").alias("row_count"))

    def _source_of(self, path: Column) -> Column:
        """The table that a landed file belongs to; null if no source takes it."""
        return F.coalesce(*[F.when(path.startswith(s.folder) & path.endswith(s.ending), s.table) for s in self.sources])

    def run(self) -> int:
        """Load every file not loaded before; return the number of the load, or -1 if there was none."""
        pin_settings(self.spark)
        listed = manifest.list_files(self.spark, self.landing_root).withColumn("tbl", self._source_of(F.col("path")))
        done = self.files().select("tbl", F.col("file_name").alias("path"))
        # Only names of new files reach Python.
        new = listed.filter("tbl is not null").join(done, ["tbl", "path"], "left_anti").select("tbl", "path", "abs_path").collect()
        if not new:
            return -1
        load, at = self.last() + 1, F.lit(run_clock()).cast("timestamp_ntz")
        counts = []
        for source in self.sources:
            paths = [r["abs_path"] for r in new if r["tbl"] == source.table]
            if not paths:
                continue
            rows = source.read(self.spark, self.landing_root, paths)
            marks = T.StructType([T.StructField("_error", T.StringType()), T.StructField("_is_row", T.BooleanType())])
            path = f"{self.root}/{source.table}/load={load}"
            with_defaults(rows, T.StructType(source.schema.fields + marks.fields), {"loaded_at": at}).write.mode("overwrite").parquet(path)
            failed = F.count_if(F.col("_error") != "")
            data = F.count_if(F.col("_is_row") | (F.col("_error") != ""))
            parsed = data if source.ending == ".csv" else F.count_if("_is_row")
            counts.append(self.spark.read.parquet(path).groupBy(F.lit(source.table).alias("tbl"), "file_name").agg(
                parsed.alias("row_parsed"), F.count_if("_is_row").alias("row_count"), failed.alias("error_count")))
        found = counts[0]
        for more in counts[1:]:
            found = found.unionByName(more)
        # A file with a header only has no rows to count.
        names = self.spark.createDataFrame([(r["tbl"], r["path"]) for r in new], "tbl string, file_name string")
        files = names.join(found, ["tbl", "file_name"], "left").fillna(0, ["row_parsed", "row_count", "error_count"])
        with_defaults(files, FILE_COUNTS, {"loaded_at": at}).write.mode("overwrite").parquet(f"{self.root}/files/load={load}")
        versions.publish(self.spark, self.root, {"load": load})
        return load


def bulk_load_sources(spark: SparkSession, landing_root: str, out_dir: str | None = None) -> DataFrame:
    """Load every landed source file not loaded before; return the counts of all loaded files.

    Malformed CSV lines are skipped and counted, and never fail their file.  A
    JSON file that doesn't parse or holds no array loads nothing and counts as
    one error.
    """
    loads = SourceLoads(spark, landing_root, out_dir or new_work_dir(spark, "source_loads"))
    loads.run()
    return loads.files().select("tbl", "file_name", "row_parsed", "row_count", "error_count")


def load_reference_data(spark: SparkSession, landing_root: str, out_dir: str | None = None) -> DataFrame:
    """Load the landed customer, product and store exports; return the three tables stacked.

    ``tbl`` names a row's table; columns of the other tables are null.
    """
    loads = SourceLoads(spark, landing_root, out_dir or new_work_dir(spark, "reference_loads"), REFERENCE_SOURCES)
    loads.run()
    columns = list(dict.fromkeys(c for s in REFERENCE_SOURCES for c in s.columns))
    kinds = {f.name: f for s in REFERENCE_SOURCES for f in s.schema}
    schema = T.StructType([T.StructField("tbl", T.StringType()), *[kinds[c] for c in ["file_name", "line_no", *columns]]])
    stacked = [with_defaults(loads.table(s.table), schema, {"tbl": F.lit(s.table)}) for s in REFERENCE_SOURCES]
    return stacked[0].unionByName(stacked[1]).unionByName(stacked[2])
