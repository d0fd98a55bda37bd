"""Landing tables for ingested workbooks."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import broadcast_if_small
from shiftbill.session import run_concurrently
from shiftbill.sources import intake
from shiftbill.sources.batches import AppendTable, KeyedTable
from shiftbill.sources.intake import TABLE_SCHEMAS, UPLOAD_KEY, Intake

_PARTITION_COLUMNS = {
    "attendance": (),
    "timesheets": ("week_start",),
    "rates": ("layout",),
}


class LandingZone:
    """Typed tables that expose the latest valid upload of each file.

    A load appends its rows and then commits by writing the validation results. Reads return only rows from
    uploads that those results accept. A file's rows are therefore replaced atomically, rows from an
    interrupted load are not visible, and no load rewrites previously loaded data.

    A folder must always be used with its initial ``tables``, because uploads are never reprocessed.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        tables: Sequence[str] = tuple(TABLE_SCHEMAS),
    ) -> None:
        self.spark = spark
        self._tables = {
            name: AppendTable(
                spark, f"{folder}/{name}", TABLE_SCHEMAS[name], _PARTITION_COLUMNS[name]
            )
            for name in tables
        }
        self._verdicts = KeyedTable(
            spark, f"{folder}/uploads", intake.VALIDATION_RESULT_SCHEMA, UPLOAD_KEY
        )
        self.refused_uploads = AppendTable(
            spark, f"{folder}/refused_uploads", intake.REJECTED_UPLOAD_SCHEMA
        )
        self.unreadable_cells = AppendTable(
            spark, f"{folder}/unreadable_cells", intake.UNPARSEABLE_CELL_SCHEMA
        )

    def load(self, uploads_df: DataFrame, batch_id: int | None = None) -> None:
        """Load unprocessed uploads under ``batch_id``, which defaults to the next batch."""
        batch_id = self._verdicts.next_batch() if batch_id is None else batch_id
        layouts = [
            layout
            for table in self._tables
            for layout in intake.get_table_layouts(table)
        ]
        processed_df = self._verdicts.read(before=batch_id)
        new_uploads_df = (
            uploads_df.join(
                broadcast_if_small(processed_df.select(*UPLOAD_KEY)), UPLOAD_KEY, "anti"
            )
            if batch_id
            else uploads_df
        )
        batch_intake = Intake(new_uploads_df, layouts, processed_df)
        pending_writes = [
            *((table, batch_intake.rows(name)) for name, table in self._tables.items()),
            (self.refused_uploads, batch_intake.refused_uploads()),
            (self.unreadable_cells, batch_intake.unreadable_cells()),
        ]
        run_concurrently(
            self.spark,
            *(partial(table.append, df, batch_id) for table, df in pending_writes),
        )
        self._verdicts.upsert(batch_intake.verdicts, batch_id)

    def uploads(self) -> DataFrame:
        """Return all processed uploads with their current ``status``."""
        validation_df = self._verdicts.read()
        return intake.with_status(validation_df, validation_df)

    def read(self, table: str) -> DataFrame:
        """Read the rows of accepted uploads from ``attendance``, ``timesheets`` or ``rates``."""
        accepted_df = self.uploads().filter("status = 'accepted'")
        return (
            self._tables[table]
            .read()
            .join(accepted_df, UPLOAD_KEY, "semi")
            .selectExpr(*TABLE_SCHEMAS[table])
        )
