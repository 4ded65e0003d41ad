"""Export the detail table as spreadsheet-compatible CSV that round-trips without data loss."""

from pyspark.sql import DataFrame, SparkSession

from shelfpulse.jobs.dashboard import load_report
from shelfpulse.operators.reports import DETAIL_COLUMNS
from shelfpulse.operators.scope import ALL_WINDOWS, Scope
from shelfpulse.schemas import LONG, STRING, schema
from shelfpulse.sources.paths import Location, SharedPath
from shelfpulse.sources.store import Store
from shelfpulse.sources.versions import Version, VersionedFolder

# Spreadsheets need a byte-order mark (BOM) to detect UTF-8. Every file starts with the header, so
# prefixing the first column name puts a BOM at the start of every file.
_CSV_HEADERS = ("\N{BYTE ORDER MARK}Window", "Product ID", "Product name", "Views")
_EXPORT_SCHEMA = schema(
    window_label=STRING, product_id=STRING, product_name=STRING, view_count=LONG
)
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


class DetailExport:
    """A versioned export directory whose ``current`` subdirectory contains only the latest export.

    The previous export is moved back to its version directory under ``data`` rather than deleted.
    """

    def __init__(self, spark: SparkSession, location: Location):
        self._spark = spark
        self._current = SharedPath(spark, location) / "current"
        self._versions = VersionedFolder(SharedPath(spark, location), keep=1)

    def write(self, store: Store, scope: Scope = ALL_WINDOWS) -> str:
        """Export the report and return the output directory. File name order matches row order."""
        export_df = load_report(store, scope).select(DETAIL_COLUMNS).toDF(*_CSV_HEADERS)
        version_number = self._versions.next_number()
        with self._versions.draft(version_number) as staging_dir:
            export_df.write.options(**_CSV_OPTIONS).csv(
                str(self._versions.data / staging_dir)
            )
        if self._current.exists():
            self._current.move_to(self._home())
        self._versions.commit(Version(version_number, {"detail": staging_dir}))
        self._home().move_to(self._current)
        return self.folder()

    def folder(self) -> str:
        """Return the directory containing the current export."""
        # An export interrupted before the final move is still in its version directory.
        version_dir = self._home()
        return str(version_dir if version_dir.exists() else self._current)

    def read(self) -> DataFrame:
        """Read the current export."""
        reader = self._spark.read.schema(_EXPORT_SCHEMA).options(
            **_CSV_OPTIONS, multiLine=True
        )
        # Exported values are never null, so any null Spark reads was an empty string.
        return reader.csv(self.folder()).fillna("")

    def _home(self) -> SharedPath:
        version = self._versions.latest()
        if not version:
            raise FileNotFoundError("Nothing has been exported yet.")
        return self._versions.data / version.parts["detail"]
