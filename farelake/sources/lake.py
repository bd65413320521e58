"""The Parquet data lake, partitioned by feed and source month as ``<root>/<feed>/<yyyy>/<MM>``."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from farelake.feeds import FEEDS, FILE_MONTH_COLUMNS, Feed, Month, to_ddl_schema
from farelake.operators.frames import rebalance_for_write, union_all
from farelake.sinks import catalog
from farelake.storage import Storage, scratch_folder, unique_name

# String columns that a tagged lake stores in every row, for readers without access to file paths.
TAG_COLUMN_TYPES = {
    "source_taxi": "string",
    "source_year": "string",
    "source_month": "string",
}


def _path_number_sql(offset: int, num_digits: int) -> str:
    """Build SQL that extracts the integer starting ``offset`` bytes before the file name in the input path.

    This is evaluated per row, and a binary substring is several times faster than a string search.
    """
    start = f"-octet_length(_metadata.file_name) - {offset}"
    return f"int(string(substr(binary(_metadata.file_path), {start}, {num_digits})))"


PATH_YEAR_SQL = _path_number_sql(len("yyyy/MM/"), 4)
PATH_MONTH_SQL = _path_number_sql(len("MM/"), 2)

FILE_MONTH_SQL = (
    f"{PATH_YEAR_SQL} AS source_year",
    f"{PATH_MONTH_SQL} AS source_month",
)


def list_source_months(df: DataFrame) -> list[Month]:
    """Return the distinct source months in ``df``, in chronological order."""
    return sorted(
        Month(*row) for row in df.select(*FILE_MONTH_COLUMNS).distinct().collect()
    )


def source_period() -> Column:
    """Return the source month as a yyyyMM integer, such as 201901."""
    return F.col("source_year") * 100 + F.col("source_month")


def filter_months(df: DataFrame, months: Sequence[Month]) -> DataFrame:
    """Filter to the given source months. The separate year predicate enables pruning during the scan."""
    years = sorted({month.year for month in months})
    periods = [month.period for month in months]
    return df.filter(F.col("source_year").isin(years) & source_period().isin(periods))


def filter_month_range(
    df: DataFrame, start_month: Month | None, end_month: Month | None
) -> DataFrame:
    """Filter to source months from ``start_month`` to ``end_month`` inclusive; None means unbounded."""
    if start_month:
        df = df.filter(
            (F.col("source_year") >= start_month.year)
            & (source_period() >= start_month.period)
        )
    if end_month:
        df = df.filter(
            (F.col("source_year") <= end_month.year)
            & (source_period() <= end_month.period)
        )
    return df


class Lake:
    """Reads and overwrites monthly partitions. With ``tagged``, writes also include ``TAG_COLUMN_TYPES``.

    ``extra_columns`` are string columns appended to each feed's schema for both reads and writes.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        tagged: bool = False,
        extra_columns: Sequence[str] = (),
    ):
        self.spark = spark
        self.tagged = tagged
        self.extra_columns = tuple(extra_columns)
        self._storage = Storage(spark)
        self.root = self._storage.qualify(root)

    def types(self, feed: Feed) -> dict[str, str]:
        return feed.types() | dict.fromkeys(self.extra_columns, "string")

    def folder(self, feed: Feed, month: Month | None = None) -> str:
        partition_suffix = f"/{month.year:04}/{month.month:02}" if month else ""
        return f"{self.root}/{feed.name}{partition_suffix}"

    def make_folder(self, feed: Feed) -> str:
        """Create the feed's directory if it does not exist and return its path."""
        self._storage.make_folder(self.folder(feed))
        return self.folder(feed)

    def months(self, feed: Feed) -> list[Month]:
        """List the feed's month partitions in chronological order."""
        folders = self._list(feed, "[0-9]*/[0-9]*")
        return sorted(Month(*map(int, folder.split("/")[-2:])) for folder in folders)

    def years(self) -> list[int]:
        """List the years for which any feed has a partition."""
        return sorted({month.year for feed in FEEDS for month in self.months(feed)})

    def files(self, feed: Feed, years: Sequence[int] = ()) -> DataFrame:
        """List each data file's ``source_year``, ``source_month``, ``path`` and byte ``length`` without opening it."""
        reader = self.spark.read.options(
            recursiveFileLookup=True, pathGlobFilter="*.parquet"
        )
        return reader.load(self._year_folders(feed, years), "binaryFile").selectExpr(
            *FILE_MONTH_SQL, "path", "length"
        )

    def read(
        self, feed: Feed, years: Sequence[int] = (), months: Sequence[int] = ()
    ) -> DataFrame:
        """Read the feed's trips, deriving ``source_year`` and ``source_month`` from the file path.

        Only the selected years' directories are listed, and only the selected months' files are opened.
        """
        reader = self.spark.read.schema(to_ddl_schema(self.types(feed))).option(
            "recursiveFileLookup", True
        )
        trips_df = reader.parquet(*self._year_folders(feed, years)).selectExpr(
            "*", *FILE_MONTH_SQL
        )
        return (
            trips_df.filter(F.col("source_month").isin(*months)) if months else trips_df
        )

    def read_united(
        self,
        feeds: Iterable[Feed] = FEEDS,
        years: Sequence[int] = (),
        months: Sequence[int] = (),
    ) -> DataFrame:
        """Union the feeds using their common column names, with ``source_taxi`` identifying the feed."""
        return union_all(
            _conform_trips(self.read(feed, years, months), feed) for feed in feeds
        )

    def stream_united(self, feeds: Iterable[Feed] = FEEDS) -> DataFrame:
        """Stream the output of ``read_united`` with a ``file_path`` column, processing each new file once.

        A file that a reload replaces before it is processed is skipped.
        """
        streams = []
        for feed in feeds:
            reader = self.spark.readStream.options(
                maxFileAge="36500d", ignoreMissingFiles=True
            )
            trips_df = reader.schema(to_ddl_schema(self.types(feed))).parquet(
                f"{self.folder(feed)}/[0-9]*/[0-9]*"
            )
            streams.append(
                _conform_trips(
                    trips_df.selectExpr("*", *FILE_MONTH_SQL, "_metadata.file_path"),
                    feed,
                )
            )
        return union_all(streams)

    def replace_months(
        self,
        feed: Feed,
        trips_df: DataFrame,
        months: Sequence[Month] | None = None,
        by_month: bool = False,
    ) -> None:
        """Overwrite the ``months`` partitions with their rows from ``trips_df`` in one job, leaving others unchanged.

        ``months`` defaults to the distinct ``source_year`` and ``source_month`` values in the data.
        Existing files are kept until the job succeeds. Rows are rebalanced by month so that tasks do not each
        write a file per month, unless ``by_month`` indicates that the input is already clustered by month.
        """
        self.make_folder(feed)
        months = list_source_months(trips_df) if months is None else months
        if not months:
            return
        tag_columns = [
            F.lit(feed.name).alias("source_taxi"),
            F.lpad(F.col("source_year").cast("string"), 4, "0").alias("source_year"),
            F.lpad(F.col("source_month").cast("string"), 2, "0").alias("source_month"),
        ]
        columns = [*self.types(feed), *(tag_columns if self.tagged else ())]
        output_df = filter_months(trips_df, months).select(
            *columns, source_period().alias("period")
        )
        locations = {(month.period,): self.folder(feed, month) for month in months}
        old_files = {
            path: next(self._storage.glob(f"{path}/*.parquet"), None)
            for path in locations.values()
        }
        self._overwrite(
            output_df if by_month else rebalance_for_write(output_df, ["period"]),
            locations,
        )
        for folder, old_file in old_files.items():
            # Dynamic partition overwrite skips partitions that receive no rows, so clear those explicitly.
            if old_file and self._storage.exists(old_file):
                output_df.drop("period").limit(0).write.parquet(
                    folder, mode="overwrite"
                )

    def _year_folders(self, feed: Feed, years: Sequence[int]) -> list[str]:
        year_glob = (
            "{" + ",".join(f"{year:04}" for year in sorted(set(years))) + "}"
            if years
            else "[0-9]*"
        )
        return self._list(feed, year_glob)

    def _list(self, feed: Feed, pattern: str) -> list[str]:
        """List the paths matching ``pattern`` in the feed's directory.

        Raise if the root is missing. Otherwise a mistyped root would read as an empty lake, and reports would be
        overwritten with empty results.
        """
        if not self._storage.exists(self.root):
            raise FileNotFoundError(f"there is no lake at {self.root}")
        return list(self._storage.glob(f"{self.folder(feed)}/{pattern}"))

    def _overwrite(self, df: DataFrame, locations: dict[tuple, str]) -> None:
        """Write through a temporary table with custom partition ``locations`` to avoid Hive-style k=v paths.

        Spark writes to an existing directory file by file. A new one is staged and moved in a single rename.
        """
        temp_table = unique_name("lake_writer")
        options = {"partitionOverwriteMode": "dynamic", "compression": "snappy"}
        existing_locations = {
            key: folder
            for key, folder in locations.items()
            if self._storage.exists(folder)
        }
        with scratch_folder(self.spark, "_staging", self.root) as staging_path:
            try:
                catalog.create_external_table(
                    self.spark,
                    temp_table,
                    staging_path,
                    df.schema.toDDL(),
                    options=options,
                    partition_by=["period"],
                )
                catalog.add_partitions(
                    self.spark, temp_table, ["period"], existing_locations
                )
                df.write.insertInto(temp_table, overwrite=True)
            finally:
                self.spark.sql(f"DROP TABLE IF EXISTS {temp_table}")
            for staged_folder in list(self._storage.glob(f"{staging_path}/period=*")):
                folder = locations[(int(staged_folder.rpartition("=")[2]),)]
                self._storage.make_folder(folder.rpartition("/")[0])
                self._storage.move(staged_folder, folder)


def _conform_trips(trips_df: DataFrame, feed: Feed) -> DataFrame:
    return trips_df.withColumnsRenamed(feed.common_time_names).withColumn(
        "source_taxi", F.lit(feed.name)
    )
