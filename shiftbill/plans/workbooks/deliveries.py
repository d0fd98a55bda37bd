"""Monitoring of site uploads for missing weeks and resubmitted files."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import join_summary
from shiftbill.functions.dates import week_start
from shiftbill.functions.sql import columns, alias_exprs, over, text_array
from shiftbill.policy import STANDARD_POLICY, OvertimePolicy
from shiftbill.sources.intake import UPLOAD_KEY, Intake, get_table_layouts
from shiftbill.sources.tables import read_input


def _get_submitted_weeks(upload_statuses: DataFrame) -> DataFrame:
    """Return one row per site and week that has an hours upload.

    ``status`` is ``accepted`` if any upload was accepted, and otherwise the status of the latest upload.
    """
    hours_layouts = text_array(
        (*get_table_layouts("attendance"), *get_table_layouts("timesheets"))
    )
    return (
        upload_statuses.filter(
            f"week_start IS NOT NULL AND array_contains({hours_layouts}, layout)"
        )
        .groupBy(
            *alias_exprs(site="regexp_extract(file_name, '(?s)(.*)/')"), "week_start"
        )
        .agg(
            *alias_exprs(
                status="max_by(status, struct(status = 'accepted', received_at, upload_id))"
            )
        )
    )


def find_missing_weeks(upload_statuses: DataFrame) -> DataFrame:
    """Find weeks with no accepted hours sheet, from each site's first submitted week through its last.

    The site is the file's parent directory. ``reason`` is the status of the week's latest upload, or ``never_sent``
    for each full week in the gap between two submitted weeks.
    """
    weeks_to_next = (
        f"datediff(lead(week_start) {over(['site'], 'week_start')}, week_start) DIV 7"
    )
    return (
        _get_submitted_weeks(upload_statuses)
        .withColumns(columns(weeks=f"greatest({weeks_to_next}, 1)"))
        .withColumns(columns(later="explode(sequence(0, int(weeks) - 1))"))
        .selectExpr(
            "site",
            "week_start + 7 * later AS week_start",
            "if(later = 0, status, 'never_sent') AS reason",
        )
        .filter("reason != 'accepted'")
    )


def missing_sheet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks that are unbilled because a site submitted no valid sheet for them."""
    return find_missing_weeks(
        Intake(read_input(spark, data_dir, "workbooks"), layouts=()).verdicts
    )


def find_outstanding_weeks(
    site_terms: DataFrame,
    upload_statuses: DataFrame,
    policy: OvertimePolicy = STANDARD_POLICY,
) -> DataFrame:
    """Find pay weeks in which a site was open for at least one day but has no accepted hours sheet.

    Unlike ``find_missing_weeks``, this also detects sites that started submitting late, stopped early or never
    submitted, and it ignores closures. No sheets are expected after the latest week submitted by any site. Terms
    with a null site, a null first day or an inverted date range are ignored.
    """
    pay_week = partial(week_start, first_weekday=policy.first_weekday)
    submitted_weeks = _get_submitted_weeks(
        upload_statuses.withColumns(columns(week_start=pay_week("week_start")))
    )
    cutoff_date = submitted_weeks.selectExpr(
        "coalesce(string(max(week_start) + 6), '')"
    ).first()[0]
    return (
        site_terms.withColumns(columns(horizon=f"try_cast('{cutoff_date}' AS date)"))
        .filter(
            "site IS NOT NULL AND first_day <= horizon AND first_day <= coalesce(last_day, horizon)"
        )
        .selectExpr(
            "site",
            f"sequence({pay_week('first_day')}, least(last_day, horizon), INTERVAL 7 DAYS) AS weeks",
        )
        .selectExpr("site", "explode(weeks) AS week_start")
        .distinct()
        .join(submitted_weeks, ["site", "week_start"], "left")
        .selectExpr("site", "week_start", "coalesce(status, 'never_sent') AS reason")
        .filter("reason != 'accepted'")
    )


def owed_sheet_weeks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the weeks in which a site was open but for which it has not yet submitted a valid sheet."""
    upload_statuses = Intake(
        read_input(spark, data_dir, "workbooks"), layouts=()
    ).verdicts
    return find_outstanding_weeks(
        read_input(spark, data_dir, "site_terms"), upload_statuses
    )


def compare_revisions(uploads: DataFrame) -> DataFrame:
    """Diff each superseded upload against the accepted one, counting unchanged, removed and added rows.

    A modified row counts as one removal and one addition. Row and column order are ignored.
    """
    resubmitted_files = uploads.groupBy("file_name").count().filter("count > 1")
    intake = Intake(join_summary(uploads, resubmitted_files, ["file_name"], "semi"))
    digest_counts = (
        intake.row_digests()
        .groupBy(*UPLOAD_KEY, "digest")
        .agg(*alias_exprs(copies="count(*)"))
    )

    accepted_uploads = intake.verdicts.filter("status = 'accepted'")
    accepted_digest_counts = digest_counts.join(
        accepted_uploads, UPLOAD_KEY, "semi"
    ).selectExpr("file_name", "digest", "copies AS copies_now")
    unchanged_counts = (
        digest_counts.join(accepted_digest_counts, ["file_name", "digest"])
        .groupBy(*UPLOAD_KEY)
        .agg(*alias_exprs(rows_kept="sum(least(copies, copies_now))"))
    )
    return (
        intake.verdicts.filter("status = 'superseded'")
        .join(
            accepted_uploads.selectExpr(
                "file_name", "upload_id AS replaced_by", "data_rows AS rows_now"
            ),
            "file_name",
        )
        .join(unchanged_counts, UPLOAD_KEY, "left")
        .fillna({"rows_kept": 0})
        .selectExpr(
            *("upload_id", "file_name", "replaced_by", "rows_kept"),
            "data_rows - rows_kept AS rows_removed",
            "rows_now - rows_kept AS rows_added",
        )
    )


def workbook_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise changes in resubmitted files, to distinguish corrections that need rebilling from duplicates."""
    return compare_revisions(read_input(spark, data_dir, "workbooks"))
