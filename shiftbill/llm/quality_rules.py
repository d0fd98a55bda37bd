"""Quality rules with cutoffs calibrated to bound the false rejection rate, built entirely from Spark expressions.

Calibration follows Angelopoulos et al., "Learn then Test" (2021). The candidate cutoffs are fixed before any labels
are seen, so all labelled documents serve as a holdout set for an exact binomial test of each candidate.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftbill.frames import materialize_as_table
from shiftbill.functions.sql import (
    CUMULATIVE_FRAME,
    columns,
    alias_exprs,
    over,
    quoted,
    text,
    text_array,
)
from shiftbill.llm.texts import WORD_PATTERN

REPEAT_WORDS = 5
BASE_FAILED = "n_words < 10 OR 100 * n_repeat_words > 20 * n_words"
LEVELS = 20


class Rule(NamedTuple):
    """A SQL ``measure`` over the signals, with cutoffs from ``loosest`` to ``strictest`` in ``LEVELS`` steps."""

    name: str
    measure: str
    loosest: float
    strictest: float

    def cutoff(self, level: str) -> str:
        """Return SQL for the cutoff at ``level``, which ranges from 0 to ``LEVELS``."""
        return (
            f"{self.loosest}D + ({self.strictest - self.loosest}D) * {level} / {LEVELS}"
        )

    def rejecting_level(self) -> str:
        """Return SQL for the first level whose cutoff the measure violates; ``LEVELS + 1`` if none or if it is null."""
        steps = f"floor(({self.measure} - ({self.loosest}D)) / ({self.strictest - self.loosest}D) * {LEVELS})"
        return f"greatest(least({steps}, {LEVELS}) + 1, 0)"


RULES = (
    Rule("symbols", "try_divide(n_symbols, n_words)", 1.0, 0.05),
    Rule("capitals", "try_divide(n_capitals, word_chars)", 0.8, 0.2),
    Rule("echoes", "try_divide(n_echo_words, n_words)", 0.7, 0.1),
    Rule("repeated_lines", "try_divide(n_dup_lines, n_lines)", 0.9, 0.3),
    Rule("short_words", "try_divide(word_chars, n_words)", 1.0, 3.0),
    Rule("long_words", "try_divide(word_chars, n_words)", 20.0, 10.0),
)


def _with_repeat_word_count(df: DataFrame) -> DataFrame:
    """Count the ``words`` in duplicate n-grams, found by sorting. Most texts have unique hashes and skip the sort."""
    ngram_words = ", ".join(f"words[i + {offset}]" for offset in range(REPEAT_WORDS))
    placeholders = f"array_repeat(0, size(words) - {REPEAT_WORDS - 1})"
    ngrams = f"transform(hashes, (h, i) -> named_struct('hash', h, 'wording', concat_ws(' ', {ngram_words}), 'start', i))"
    is_duplicate = "w.wording <=> get(windows, i - 1).wording OR w.wording <=> get(windows, i + 1).wording"
    covered_counts = f"transform(starts, (start, i) -> least(get(starts, i + 1) - start, {REPEAT_WORDS}))"
    return (
        df.withColumns(
            columns(
                hashes=f"transform({placeholders}, (zero, i) -> xxhash64({ngram_words}))"
            )
        )
        .withColumns(
            columns(
                windows=f"if(size(array_distinct(hashes)) < size(hashes), sort_array({ngrams}), array())"
            )
        )
        .withColumns(
            columns(
                starts=f"sort_array(filter(windows, (w, i) -> {is_duplicate}).start)"
            )
        )
        .withColumns(
            columns(
                n_repeat_words=f"aggregate({covered_counts}, 0L, (total, n) -> total + n)"
            )
        )
    )


def text_signals(docs: DataFrame, stratum: str = "lang") -> DataFrame:
    """Compute per-row quality signals, returned with ``doc_id`` and ``stratum``. All counts are 0 for null text.

    ``n_lines`` counts lines containing a word, and ``n_dup_lines`` counts those that duplicate an earlier line.
    ``word_chars`` counts code points in words. ``n_echo_words`` counts words equal to the previous word, and
    ``n_repeat_words`` counts words in a 5-gram that occurs more than once in the text.
    """
    tokenized = docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        f"{quoted(stratum)} AS stratum",
        "coalesce(text, '') AS text",
    ).withColumns(
        columns(
            words=f"regexp_extract_all(text, {WORD_PATTERN}, 0)",
            lines=rf"filter(split(text, '\n'), line -> line RLIKE {WORD_PATTERN})",
        )
    )
    signal_exprs = {
        "n_words": "size(words)",
        "word_chars": "length(array_join(words, ''))",
        "n_symbols": "regexp_count(text, '[#*$%&|<>]')",
        "n_capitals": f"regexp_count(text, {text(r'\p{Lu}')})",
        "n_lines": "size(lines)",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_echo_words": "size(filter(words, (word, i) -> word = get(words, i - 1)))",
        "n_repeat_words": "n_repeat_words",
    }
    return _with_repeat_word_count(tokenized).selectExpr(
        "doc_id",
        "stratum",
        *(f"bigint({expr}) AS {name}" for name, expr in signal_exprs.items()),
    )


def binomial_cdf(successes: str, trials: str, rate: float) -> str:
    """Return SQL for the exact probability of at most ``successes`` in ``trials`` with success probability ``rate``.

    Each term is derived from the previous one. Terms are summed in log space to avoid underflow, and in fixed-size
    blocks to keep array sizes bounded.
    """
    block_size = 4096
    log_pmf_zero = f"{trials} * log1p(-{rate}D)"
    log_pmf = f"(so_far.term + ln(({trials} - i + 1) / i * {rate}D / (1 - {rate}D)))"
    log_cdf = f"greatest(so_far.total, {log_pmf}) + log1p(exp(-abs(so_far.total - {log_pmf})))"
    add_term = f"(so_far, i) -> if(i = 0, so_far, named_struct('term', {log_pmf}, 'total', {log_cdf}))"
    add_block = f"(before, low) -> aggregate(sequence(low, least(low + {block_size - 1}, {successes})), before, {add_term})"
    initial_state = f"named_struct('term', {log_pmf_zero}, 'total', {log_pmf_zero})"
    return f"exp(aggregate(sequence(0L, {successes}, {block_size}L), {initial_state}, {add_block}).total)"


def _rule_sets(rules: Sequence[Rule]) -> list[tuple[str, ...]]:
    """Return the full, leave-one-out and single-rule sets, so that a rule unsuited to a stratum can be excluded."""
    names = tuple(rule.name for rule in rules)
    leave_one_out = (
        tuple(name for name in names if name != excluded) for excluded in names
    )
    return [
        rule_set
        for rule_set in dict.fromkeys([names, *leave_one_out, *zip(names)])
        if rule_set
    ]


def _first_rejecting_level(rules: Sequence[Rule]) -> str:
    """Return SQL for the first level at which any rule named in ``rule_set`` rejects a row."""
    levels = (
        f"if(array_contains(rule_set, {text(rule.name)}), {rule.rejecting_level()}, NULL)"
        for rule in rules
    )
    return f"least({', '.join(levels)}, {LEVELS + 1})"


def calibrate(
    signals: DataFrame,
    labels: DataFrame,
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Select rules and cutoffs for each stratum from labels where ``quality`` is 1 for good and 0 for bad.

    A candidate is a rule set at one level. It is valid if it rejects few enough of a stratum's good documents to
    rule out a true rate above ``max_false_rejection``. The significance level ``1 - confidence`` is
    Bonferroni-corrected across strata and rule sets. Levels are nested, so they form a fixed-sequence test and need
    no further correction. The valid candidate that maximizes bad minus good rejections is selected, with ties going
    to the loosest.

    If the labelled documents are a random sample, the bound holds for all strata simultaneously at ``confidence``.
    It applies to documents that pass the base rules. Null labels are ignored and duplicate labels count once.

    Returns:
        ``stratum``, ``rule_set``, ``level``, the per-rule ``cutoffs`` and the test statistics, for each stratum with
        a valid candidate that rejects more bad documents than good ones.
    """
    if not (0 < max_false_rejection < 1 and 0.5 < confidence < 1):
        raise ValueError(
            "max_false_rejection must lie between 0 and 1, and confidence between 0.5 and 1"
        )
    rule_sets = _rule_sets(rules)
    counts = materialize_as_table(
        signals.filter(f"NOT ({BASE_FAILED})")
        .join(labels.filter("quality IN (0, 1)").select("doc_id", "quality"), "doc_id")
        .distinct()
        .withColumns(
            columns(rule_set=f"explode(array({', '.join(map(text_array, rule_sets))}))")
        )
        .groupBy(
            "stratum", "rule_set", *alias_exprs(level=_first_rejecting_level(rules))
        )
        .agg(*alias_exprs(good="count_if(quality = 1)", bad="count_if(quality = 0)")),
        "rule-counts",
    )
    n_tests = max(counts.select("stratum").distinct().count(), 1) * len(rule_sets)
    cumulative_window = over(["stratum", "rule_set"], "level", CUMULATIVE_FRAME)
    ranking_window = over(
        ["stratum"],
        "bad_rejected - good_rejected DESC, level, size(rule_set) DESC, rule_set",
    )
    cutoffs = ", ".join(f"{text(rule.name)}, {rule.cutoff('level')}" for rule in rules)
    return (
        counts.withColumns(
            columns(
                n_good="sum(good) OVER (PARTITION BY stratum, rule_set)",
                good_rejected=f"sum(good) {cumulative_window}",
                bad_rejected=f"sum(bad) {cumulative_window}",
            )
        )
        .filter(f"level <= {LEVELS} AND bad_rejected > good_rejected")
        .withColumns(
            columns(
                p_value=binomial_cdf("good_rejected", "n_good", max_false_rejection)
            )
        )
        .filter(f"p_value <= {(1 - confidence) / n_tests}D")
        .withColumns(columns(choice=f"row_number() {ranking_window}"))
        .filter("choice = 1")
        .withColumns(
            columns(
                cutoffs=f"map_filter(map({cutoffs}), (name, cutoff) -> array_contains(rule_set, name))"
            )
        )
        .drop("good", "bad", "choice")
    )


def apply_rules(
    signals: DataFrame, calibration: DataFrame, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add the ``base_failed`` and ``kept`` flags. Only the base rules apply to strata without calibrated cutoffs."""
    selected_rules = materialize_as_table(
        calibration.selectExpr("stratum AS calibrated", "rule_set", "level"), "cutoffs"
    )
    return signals.join(
        selected_rules, F.expr("stratum <=> calibrated"), "left"
    ).selectExpr(
        *signals.columns,
        f"{BASE_FAILED} AS base_failed",
        f"NOT ({BASE_FAILED}) AND coalesce({_first_rejecting_level(rules)} > level, true) AS kept",
    )


def evaluate_quality_rules(
    docs: DataFrame,
    labels: DataFrame,
    stratum: str = "lang",
    rules: Sequence[Rule] = RULES,
    max_false_rejection: float = 0.05,
    confidence: float = 0.95,
) -> DataFrame:
    """Compute signals once, calibrate on all labelled documents, and return each row's signals and pass/fail flags.

    A text fails the base rules if it has fewer than ten words (including null and empty text) or more than 20% of its
    words are in duplicate n-grams. A null ``stratum`` is treated as its own stratum. Rows with a null or duplicate
    ``doc_id`` are evaluated normally. With too few labels, or none, only the base rules apply.
    Texts are never truncated, other columns are ignored, and empty input produces empty output.
    """
    signals = materialize_as_table(text_signals(docs, stratum), "text-signals")
    return apply_rules(
        signals,
        calibrate(signals, labels, rules, max_false_rejection, confidence),
        rules,
    )
