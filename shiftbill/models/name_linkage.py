"""Probabilistic record linkage between unmatched timesheet names and rate card rows.

Names are tokenized and normalized to remove case, accents, punctuation and suffixes such as Jr. Every rate card name
within edit distance two of a timesheet name, in original or sorted token order, is a candidate. A logistic
regression scores candidates on spelling differences and context: the building, whether the rate card's worker is
already on that week's timesheet, and whether the worker's agency charges the rate card's markup. The context
features disambiguate workers with the same name.

Training labels come from a bounded sample of exact matches. Each example is perturbed with a common data entry
error, excluded from its own context features and passed through the same candidate search, so that positive and
negative training pairs resemble those seen at inference time.

Rate card rows with the same edits and context have identical features, and ties go to the first row. They are
deduplicated to that row before pairing, which avoids a quadratic number of pairs when many names are similar.
"""

import unicodedata
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftbill.frames import materialize, union_all
from shiftbill.functions.names import name_key
from shiftbill.functions.sql import (
    PRECEDING_ROWS_FRAME,
    columns,
    alias_exprs,
    over,
    text,
    text_array,
)
from shiftbill.models.logistic import count_cases, fit_logistic, with_probability
from shiftbill.operators.cards import parse_rate_text
from shiftbill.operators.similar import find_fuzzy_pairs
from shiftbill.plans.books import TIMESHEET_BILLS, Books
from shiftbill.plans.rates.names import (
    SITE_NAME_KEY,
    site_name_key_exprs,
    site_building_expr,
)
from shiftbill.session import run_concurrently, get_cpu_partition_count

# Generational suffixes are ignored because the sources include them inconsistently.
_SUFFIXES = ("jr", "sr", "ii", "iii", "iv")

_RAW_NAME_EXPRS = {"east": "full_name", "rounded": "concat(first_name, ' ', last_name)"}

_SPELLING_FEATURE = """concat(distance, CASE
    WHEN sort_array(split(form, '')) = sort_array(split(candidate_key, '')) THEN ' edits, letters kept'
    ELSE concat(' edits, off in length by ', abs(length(form) - length(candidate_key))) END)"""
_PLACE_FEATURE = """CASE
    WHEN asked_site IS NULL OR card_site IS NULL THEN 'unknown'
    WHEN upper(asked_site) != upper(card_site) THEN 'elsewhere'
    WHEN (owner_weeks & week) != 0 THEN 'here, beside its owner'
    ELSE 'here' END"""
_MARKUP_FIT_FEATURE = """CASE
    WHEN agency IS NULL OR markup_rate IS NULL THEN 'unknown'
    WHEN with_markup IS NULL OR with_markup = 0 THEN 'unseen'
    WHEN with_markup >= 0.1 * with_agency THEN 'usual'
    ELSE 'rare' END"""
_FEATURES = ("spelling", "place", "markup_fit", "one_of_many")

# Include the agency to distinguish workers with the same name on one timesheet.
_TIMESHEET_NAME_KEY = [*SITE_NAME_KEY, "agency"]
# Encode a week as one bit of a 64-bit mask. Weeks 64 apart collide, which adds a little noise to the place feature.
_WEEK_BIT = "shiftleft(1L, int(pmod(unix_date(week_start) DIV 7, 64)))"


def _tokenize_name(name_col: str) -> str:
    """Build SQL that splits a name into lowercase, unaccented tokens, reordering "last, first" to "first last"."""
    base_chars = {
        chr(code): unicodedata.normalize("NFD", chr(code))[0]
        for code in range(0xE0, 0x250)
    }
    accent_map = {
        letter: base
        for letter, base in base_chars.items()
        if base != letter and letter.islower()
    }
    unaccented = f"translate(lower({name_col}), {text(''.join(accent_map))}, {text(''.join(accent_map.values()))})"
    stripped = rf"""regexp_replace({unaccented}, r"[\p{{M}}']", '')"""
    reordered = f"regexp_replace({stripped}, '^([^,]*),(.*)$', '$2 $1')"
    stop_words = text_array(("", *_SUFFIXES))
    return rf"filter(split({reordered}, r'[^\p{{L}}\p{{N}}]+'), word -> NOT array_contains({stop_words}, word))"


def _hash_bucket(salt: str, num_buckets: object) -> str:
    """Build SQL that deterministically hashes ``name_key`` and ``salt`` to an integer in ``[0, num_buckets)``."""
    return f"cast(pmod(xxhash64(name_key, '{salt}'), {num_buckets}) AS int)"


def _with_synthetic_typos(names: DataFrame) -> DataFrame:
    """Add ``words`` and ``asked_site``, injecting typical timesheet errors into the matched names.

    Tokens are left unchanged, put in reverse order, or have one character deleted, duplicated, substituted or
    transposed with the next. The building is occasionally set to null or replaced with a different one.
    """
    name = "array_join(words, ' ')"
    prefix = f"left({name}, cut)"
    char = f"substr({name}, cut + 1, 1)"
    suffix = f"substr({name}, cut + 2)"
    noisy_words = f"""split(CASE {_hash_bucket("slip", 6)}
        WHEN 0 THEN {name}
        WHEN 1 THEN array_join(reverse(words), ' ')
        WHEN 2 THEN concat({prefix}, {suffix})
        WHEN 3 THEN concat({prefix}, {char}, {char}, {suffix})
        WHEN 4 THEN concat({prefix}, 'x', {suffix})
        ELSE concat({prefix}, left({suffix}, 1), {char}, substr({suffix}, 2)) END, ' ')"""
    noisy_site = f"CASE {_hash_bucket('site', 10)} WHEN 0 THEN NULL WHEN 1 THEN 'another building' ELSE site END"
    return (
        names.withColumns(
            columns(
                words=_tokenize_name("written"),
                cut=_hash_bucket("cut", "length(name_key)"),
            )
        )
        .withColumns(
            columns(
                words=f"if(matched, {noisy_words}, words)",
                asked_site=f"if(matched AND site != '', {noisy_site}, site)",
            )
        )
        .drop("cut")
    )


def _get_timesheet_names(books: Books) -> DataFrame:
    """Return each timesheet name and agency with its latest spelling and ``week``, and a bitmask of its ``weeks``."""
    timesheet_rows = union_all(
        books.hours(bill_type).selectExpr(
            *site_name_key_exprs(bill_type),
            "agency",
            f"struct(week_start, source_row, {_RAW_NAME_EXPRS[bill_type]} AS written, {_WEEK_BIT} AS week) AS row",
        )
        for bill_type in TIMESHEET_BILLS
    )
    return (
        timesheet_rows.filter("name_key != ''")
        .groupBy(*_TIMESHEET_NAME_KEY)
        .agg(
            *alias_exprs(
                latest="max(row)", weeks="bit_or(row.week)", sheet_rows="count(*)"
            )
        )
        .selectExpr(
            *_TIMESHEET_NAME_KEY, "latest.week", "latest.written", "weeks", "sheet_rows"
        )
    )


def _distinct_card_entries(books: Books) -> DataFrame:
    """Deduplicate rate card rows by ``SITE_NAME_KEY`` and markup, keeping the first source row."""
    card_rows = union_all(
        parse_rate_text(books.table(f"{bill_type}_rates"))
        .withColumns(columns(name_key=name_key("full_name")))
        .selectExpr(
            *site_name_key_exprs(bill_type), "markup_rate", "source_row", "full_name"
        )
        for bill_type in TIMESHEET_BILLS
    )
    return (
        card_rows.filter("name_key != ''")
        .groupBy(*SITE_NAME_KEY, "markup_rate")
        .agg(
            *alias_exprs(
                rate_row="min(source_row)", card_name="min_by(full_name, source_row)"
            )
        )
    )


def _explode_name_forms(df: DataFrame, output_col: str) -> DataFrame:
    """Emit one row with ``words`` concatenated in original order, and another in sorted order if that differs."""
    forms_expr = "explode(array_distinct(array(array_join(words, ''), array_join(sort_array(words), ''))))"
    return materialize(
        df.withColumns(columns(**{output_col: forms_expr}))
        .filter(f"{output_col} != ''")
        .drop("words")
    )


def _prune_equivalent_entries(index: DataFrame, same_edits: Sequence[str]) -> DataFrame:
    """Prune rate card rows with the same edits, site and markup to those that could rank first in some week.

    For each week, keep the first row whose worker is on that week's timesheet and the first whose worker is not.
    ``alike`` holds the group size before pruning.
    """
    group_cols = [*same_edits, "card_site", "markup_rate"]
    window = over(group_cols, "rate_row, candidate_key", PRECEDING_ROWS_FRAME)
    new_week_bits = f"(owner_weeks & ~(bit_or(owner_weeks) {window})) | (~owner_weeks & (bit_and(owner_weeks) {window}))"
    window_cols = columns(
        alike=f"count(*) OVER (PARTITION BY {', '.join(group_cols)})",
        news=new_week_bits,
    )
    return index.withColumns(window_cols).filter("news IS NULL OR news != 0")


def _exclude_self_evidence(pairs: DataFrame) -> DataFrame:
    """Remove each training example's contribution to its own context features to prevent label leakage.

    A real misspelling would not appear on timesheets under its rate card name or count towards any markup.
    """
    own_markup_count = "int(coalesce(array_contains(own_markups, markup_rate), false))"
    return pairs.withColumns(
        columns(
            owner_weeks="if(name_key = card_key AND site = card_site, 0L, owner_weeks)",
            with_markup=f"with_markup - {own_markup_count}",
            with_agency="with_agency - coalesce(array_size(own_markups), 0)",
        )
    )


def _generate_candidates(
    names: DataFrame, card_entries: DataFrame, max_examples: int
) -> DataFrame:
    """Pair unmatched names and training examples with candidate rate card entries, and compute their features."""
    spark = names.sparkSession
    markup_counts = (
        names.selectExpr("bill_type", "agency", "explode(own_markups) AS markup_rate")
        .groupBy("bill_type", "agency", "markup_rate")
        .agg(*alias_exprs(with_markup="count(*)"))
        .withColumns(
            columns(
                with_agency="sum(with_markup) OVER (PARTITION BY bill_type, agency)"
            )
        )
    )
    entries_with_weeks = (
        card_entries.join(
            names.groupBy(*SITE_NAME_KEY).agg(
                *alias_exprs(owner_weeks="bit_or(weeks)")
            ),
            SITE_NAME_KEY,
            "left",
        )
        .withColumnsRenamed({"site": "card_site", "name_key": "card_key"})
        .repartition(get_cpu_partition_count(spark), "rate_row")
        .withColumns(
            columns(
                words=_tokenize_name("card_name"),
                owner_weeks="coalesce(owner_weeks, 0L)",
                alike="1L",
            )
        )
    )
    examples = (
        names.filter("matched")
        .orderBy(F.xxhash64(*_TIMESHEET_NAME_KEY), *_TIMESHEET_NAME_KEY)
        .limit(max_examples)
    )
    query_names = (
        names.filter("NOT matched")
        .union(examples)
        .repartition(get_cpu_partition_count(spark), *_TIMESHEET_NAME_KEY)
    )
    query_forms, card_forms = run_concurrently(
        spark,
        lambda: _explode_name_forms(_with_synthetic_typos(query_names), "form"),
        lambda: _explode_name_forms(entries_with_weeks, "candidate_key"),
    )
    fuzzy_pairs = find_fuzzy_pairs(
        query_forms.selectExpr("bill_type", "form AS name_key"),
        card_forms,
        ["bill_type"],
        _prune_equivalent_entries,
    )
    return (
        query_forms.join(
            fuzzy_pairs.withColumnRenamed("name_key", "form"), ["bill_type", "form"]
        )
        .join(markup_counts, ["bill_type", "agency", "markup_rate"], "left")
        .transform(_exclude_self_evidence)
        .withColumns(columns(place=_PLACE_FEATURE, markup_fit=_MARKUP_FIT_FEATURE))
        .withColumns(
            columns(is_link="matched AND name_key = card_key AND site <=> card_site")
        )
        .groupBy(
            *_TIMESHEET_NAME_KEY,
            "matched",
            "is_link",
            "rate_row",
            "card_site",
            "card_name",
            "place",
            "markup_fit",
        )
        .agg(
            *alias_exprs(
                spelling=f"min({_SPELLING_FEATURE})",
                one_of_many="string(min(alike) > 1)",
            )
        )
    )


def link_names(
    books: Books, threshold: float = 0.5, max_examples: int = 5000
) -> DataFrame:
    """Return the best match and the number of ``candidates`` scored for each unmatched timesheet name and agency.

    ``linked`` is true when the best match's ``probability`` is at least ``threshold``. The model has a few dozen
    coefficients and is trained on at most ``max_examples`` matched names, sampled by hash. The candidate search and
    context features use all names.
    """
    books.inputs(*TIMESHEET_BILLS)
    card_entries = materialize(_distinct_card_entries(books))
    card_names = card_entries.groupBy(*SITE_NAME_KEY).agg(
        *alias_exprs(matched="true", own_markups="collect_set(markup_rate)")
    )
    names = materialize(
        _get_timesheet_names(books)
        .join(card_names, SITE_NAME_KEY, "left")
        .fillna({"matched": False})
    )
    candidates = materialize(_generate_candidates(names, card_entries, max_examples))
    model = fit_logistic(
        count_cases(candidates.filter("matched"), _FEATURES, "is_link")
    )

    join_key_expr = f"struct({', '.join(_TIMESHEET_NAME_KEY)}) AS name"
    best_matches = (
        with_probability(candidates.filter("NOT matched"), model, "chance")
        .selectExpr(
            join_key_expr, "struct(rate_row, card_site, card_name, chance) AS match"
        )
        .groupBy("name")
        .agg(
            *alias_exprs(
                match="max_by(match, struct(match.chance, ~match.rate_row))",
                candidates="count(*)",
            )
        )
    )
    return (
        names.filter("NOT matched")
        .selectExpr("*", join_key_expr)
        .join(best_matches, "name", "left")
        .selectExpr(
            "bill_type",
            f"{site_building_expr('site')} AS building",
            *(
                "name_key",
                "agency",
                "written AS sheet_name",
                "sheet_rows",
                "match.rate_row",
            ),
            f"{site_building_expr('match.card_site')} AS card_building",
            "match.card_name",
            "match.chance AS probability",
            "coalesce(candidates, 0) AS candidates",
            f"coalesce(match.chance >= {threshold:f}, false) AS linked",
        )
    )


def learned_name_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the most likely rate card row for each unmatched East or Rounded timesheet name."""
    return link_names(Books(spark, data_dir))
