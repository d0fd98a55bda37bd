"""Ingest workbooks as they are uploaded."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftbill.frames import union_all
from shiftbill.functions.sql import alias_exprs
from shiftbill.plans.books import Books
from shiftbill.sources.intake import TABLE_SCHEMAS
from shiftbill.sources.landing import LandingZone
from shiftbill.streaming.runtime import (
    AVAILABLE_NOW_TRIGGER,
    Trigger,
    replay,
    start_update_query,
)


def start_workbook_intake(
    books: Books, output_dir: str, trigger: Trigger = AVAILABLE_NOW_TRIGGER
) -> list[StreamingQuery]:
    """Load each micro-batch into the landing zone so its tables always reflect each file's latest valid upload."""
    landing_zone = LandingZone(books.spark, output_dir)
    return [
        start_update_query(
            books.table("workbooks"),
            landing_zone.load,
            output_dir,
            "workbook_intake",
            trigger,
        )
    ]


def summarise_files(landing_zone: LandingZone) -> DataFrame:
    """Return the upload counts, accepted upload and actual landing table row count for each file name."""
    landed_dfs = [
        landing_zone.read(table).selectExpr("file_name", "true AS landed")
        for table in TABLE_SCHEMAS
    ]
    return (
        union_all([landing_zone.uploads(), *landed_dfs])
        .groupBy("file_name")
        .agg(
            *alias_exprs(
                uploads="count(status)",
                faulty_uploads="count(fault)",
                upload_id="max(if(status = 'accepted', upload_id, NULL))",
                layout="max(if(status = 'accepted', layout, NULL))",
                landed_rows="count(landed)",
            )
        )
    )


def stream_workbook_intake(
    spark: SparkSession, data_dir: str, **streams: DataFrame
) -> DataFrame:
    """Replay all uploads and return an ingestion summary for each file."""
    output_dir = replay(start_workbook_intake, spark, data_dir, "workbooks", **streams)
    return summarise_files(LandingZone(spark, output_dir))
