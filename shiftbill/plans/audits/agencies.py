"""Audits for inconsistently spelled agency names in the timesheets."""

from pyspark.sql import DataFrame, SparkSession

from shiftbill.frames import materialize, union_all
from shiftbill.functions.numbers import total_hours
from shiftbill.functions.sql import columns, alias_exprs
from shiftbill.operators.similar import find_similar_keys
from shiftbill.plans.books import Books

_NORMALIZED_AGENCY_EXPR = r"regexp_replace(lower(agency), r'[^\p{L}\p{N}]', '')"


def find_agency_variants(combined_hours: DataFrame) -> DataFrame:
    """Return agency spellings that differ from a more frequent one only in case, spaces or punctuation.

    Bills compare agency names exactly, so each variant gets its own subtotal and workbook. The most frequent
    spelling is treated as canonical, with ties broken by code point order.
    """
    spellings = materialize(
        combined_hours.filter("agency IS NOT NULL")
        .groupBy("agency")
        .agg(
            *alias_exprs(
                hours_rows="count(*)",
                hours=total_hours("weekly_total"),
                first_week="min(week_start)",
                last_week="max(week_start)",
            )
        )
        .withColumns(columns(letters=_NORMALIZED_AGENCY_EXPR))
    )
    canonical = spellings.groupBy("letters").agg(
        *alias_exprs(usual_agency="min_by(agency, struct(-hours_rows, agency))")
    )
    return (
        spellings.join(canonical, "letters")
        .filter("agency != usual_agency")
        .selectExpr(
            "agency", "usual_agency", "hours_rows", "hours", "first_week", "last_week"
        )
    )


def agency_name_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report hours that are billed separately because the agency name is spelled differently."""
    return find_agency_variants(Books(spark, data_dir).combined_hours())


def fuzzy_match_agencies(
    manual_hours: DataFrame, billed_hours: DataFrame, min_frequency_ratio: int = 10
) -> DataFrame:
    """Match each manually entered ``agency`` to its most likely canonical spelling, with the distance in ``edits``.

    Case, spaces and punctuation are ignored. A name is treated as a typo of the nearest name that is at least
    ``min_frequency_ratio`` times as frequent across both tables and at most two edits away: one edit per four
    characters, or a transposition. The ratio keeps two small agencies with similar names from being merged.
    Values without a letter or digit match no agency.
    """
    combined = union_all(
        [
            manual_hours.selectExpr("agency", "weekly_total", "true AS typed"),
            billed_hours.select("agency"),
        ]
    )
    spellings = materialize(
        combined.filter("agency IS NOT NULL")
        .groupBy("agency")
        .agg(
            *alias_exprs(
                uses="count(*)",
                typed_rows="count(typed)",
                hours=total_hours("weekly_total"),
            )
        )
        .withColumns(
            columns(
                name_key=f"nullif({_NORMALIZED_AGENCY_EXPR}, '')", everywhere="true"
            )
        )
    )
    name_counts = spellings.groupBy("everywhere", "name_key").agg(
        *alias_exprs(uses="sum(uses)", usual="min_by(agency, struct(-uses, agency))")
    )
    candidates = name_counts.filter(f"uses >= {min_frequency_ratio}").toDF(
        "everywhere", "candidate_key", "their_uses", "their_usual"
    )
    is_transposition = "distance > 0 AND sort_array(split(name_key, '')) = sort_array(split(candidate_key, ''))"
    typo_matches = (
        find_similar_keys(name_counts, candidates, ["everywhere"])
        .join(name_counts, "name_key")
        .join(candidates, "candidate_key")
        .filter(f"their_uses >= {min_frequency_ratio} * uses")
        .filter(
            f"distance BETWEEN 1 AND length(candidate_key) DIV 4 OR {is_transposition}"
        )
        .groupBy("name_key")
        .agg(*alias_exprs(slip="min(struct(distance, -their_uses, their_usual))"))
    )
    return (
        spellings.filter("typed_rows > 0")
        .join(name_counts.join(typo_matches, "name_key", "left"), "name_key", "left")
        .selectExpr(
            *(
                "agency",
                "typed_rows",
                "hours",
                "coalesce(slip.their_usual, usual) AS meant_agency",
            ),
            "if(usual IS NULL, NULL, coalesce(slip.distance, 0)) AS edits",
        )
    )


def paper_agency_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match agency names entered from paper timesheets to canonical names so that those hours can be billed."""
    books = Books(spark, data_dir)
    return fuzzy_match_agencies(books.table("paper_timesheets"), books.combined_hours())
