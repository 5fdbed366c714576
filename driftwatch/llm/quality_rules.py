"""Apply threshold-based quality rules using native Spark expressions, without a shuffle.

The default rules follow Rae et al., "Scaling language models", 2021, appendix A.
"""

import operator
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from driftwatch.llm.documents import let, unwrap_row, words, wrap_row
from driftwatch.llm.stop_words import STOP_WORDS, with_capitalized_variants

SYMBOL_PATTERN = r"[#*$%&|<>]"
BULLETS = ("- ", "* ", "• ", "‣ ", "◦ ", "▪ ")
REPEAT_WINDOW = 5

# Each measure is a (numerator, denominator) pair. Plain counts have no denominator.
MEASURES = {
    "words": ("n_words", None),
    "word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "capital_line_share": ("n_capital_lines", "n_lines"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class QualityRule:
    """A rule requiring one of `MEASURES` to be between ``least`` and ``most``, inclusive.

    Texts with fewer than ``from_words`` words are exempt because their ratios are too noisy.
    """

    name: str
    measure: str
    least: float | None = None
    most: float | None = None
    from_words: int = 0

    def __post_init__(self) -> None:
        if self.measure not in MEASURES:
            raise ValueError(
                f"rule {self.name!r}: the measure must be one of {sorted(MEASURES)}"
            )

    def is_broken(self, counts: Column) -> Column:
        """Return whether the `text_counts` violate this rule. A zero denominator always passes."""
        numerator, denominator = MEASURES[self.measure]
        value = (
            F.try_divide(counts[numerator], counts[denominator])
            if denominator
            else counts[numerator]
        )
        out_of_range = (value < F.lit(self.least)) | (value > F.lit(self.most))
        return (counts["n_words"] >= self.from_words) & F.coalesce(
            out_of_range, F.lit(False)
        )


BASE_RULES = (
    QualityRule("too_short", "words", least=10),
    QualityRule("repetitive", "repeat_word_share", most=0.2),
)

RULES = (
    QualityRule("too_long", "words", most=100_000),
    QualityRule("odd_word_length", "word_length", least=3, most=12, from_words=30),
    QualityRule("many_symbols", "symbols_per_word", most=0.1),
    QualityRule("shouting", "capital_line_share", most=0.5),
    QualityRule("few_stop_words", "stop_word_share", least=0.02, from_words=50),
    QualityRule("duplicate_lines", "dup_line_share", most=0.5),
    QualityRule("bullet_list", "bullet_line_share", most=0.9),
    QualityRule("cut_off_lines", "ellipsis_line_share", most=0.3),
)


def apply_quality_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    base_rules: Sequence[QualityRule] = BASE_RULES,
    stop_words: Sequence[str] = STOP_WORDS,
) -> DataFrame:
    """Add each document's `text_counts` and evaluate all rules in a single projection.

    ``failed_rules`` lists the violated rules in definition order, ``base_failed`` is true if any of
    ``base_rules`` failed, and ``kept`` is true if no rule failed. Values equal to a threshold pass.
    Existing columns with the output names are overwritten and all others pass through.

    Each row is evaluated on its full text alone, regardless of its id or any duplicate rows. Null
    and empty texts have all-zero counts, so they fail as too short. Empty input produces empty
    output.
    """
    # The explode stops predicate pushdown from inlining the count expressions into every rule.
    docs_with_counts = wrap_row(
        docs, F.explode(F.array(text_counts(F.col("text"), stop_words))).alias("counts")
    )
    counts = F.col("counts")

    def get_failed_rules(rule_set: Sequence[QualityRule]) -> Column:
        names = [F.when(rule.is_broken(counts), rule.name) for rule in rule_set]
        return F.array_compact(F.array(*names).cast("array<string>"))

    failed_rules = get_failed_rules([*base_rules, *rules])
    result = (
        counts.withField("base_failed", F.size(get_failed_rules(base_rules)) > 0)
        .withField("kept", F.size(failed_rules) == 0)
        .withField("failed_rules", failed_rules)
    )
    return unwrap_row(docs_with_counts.withColumn("computed", result))


def text_counts(text: Column, stop_words: Sequence[str] = STOP_WORDS) -> Column:
    """Return a struct of the counts used by the quality rules. Blank lines are ignored.

    ``word_chars`` counts code points in words, ``n_dup_lines`` counts duplicates of earlier lines,
    and ``n_repeat_words`` counts words covered by any 5-gram that occurs more than once.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: _trim_line(line) != "")

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": F.size(
                F.filter(
                    words, lambda word: word.isin(with_capitalized_variants(stop_words))
                )
            ),
            "n_lines": F.size(lines),
            "n_capital_lines": F.size(F.filter(lines, _is_uppercase)),
            "n_bullet_lines": F.size(F.filter(lines, _has_bullet)),
            "n_ellipsis_lines": F.size(F.filter(lines, _ends_with_ellipsis)),
        }
        return F.struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    return let(
        words(text), lambda words: let(lines, lambda lines: build_counts(words, lines))
    )


def _trim_line(line: Column) -> Column:
    return F.btrim(line, F.lit(" \t\v\f\r"))


def _is_uppercase(line: Column) -> Column:
    return ~line.rlike(r"\p{Ll}") & line.rlike(r"\p{Lu}{2}")


def _has_bullet(line: Column) -> Column:
    return F.substring(_trim_line(line), 1, 2).isin(*BULLETS)


def _ends_with_ellipsis(line: Column) -> Column:
    return _trim_line(line).endswith("...") | _trim_line(line).endswith("…")


def _count_repeated_words(words: Column) -> Column:
    """Count words in duplicate n-grams. Sorting keeps this O(n log n), even for very long texts.

    N-grams are first sorted as packed integers: a hash of some of their words, then their start
    index. Only candidates that share a hash are materialised as strings and sorted again by text.
    """

    def pack_ngram_key(word: Column, start: Column) -> Column:
        partial_hash = F.hash(
            word, F.get(words, start + 2), F.get(words, start + REPEAT_WINDOW - 1)
        )
        return F.shiftleft(partial_hash.cast("long"), 32).bitwiseOR(start)

    def build_ngram(packed_key: Column) -> Column:
        start = packed_key.bitwiseAND(0xFFFFFFFF).cast("int")
        text = F.concat_ws(
            " ", *(F.get(words, start + offset) for offset in range(REPEAT_WINDOW))
        )
        return F.struct(text.alias("text"), start.alias("start"))

    def count_covered_words(starts: Column) -> Column:
        def count_non_overlapping(start: Column, index: Column) -> Column:
            return F.least(F.get(starts, index + 1) - start, F.lit(REPEAT_WINDOW))

        return F.aggregate(
            F.transform(starts, count_non_overlapping), F.lit(0), operator.add
        )

    # N-grams truncated at the end of the text all differ in length, so they are never duplicates.
    candidates = _find_duplicate_entries(
        F.transform(words, pack_ngram_key),
        lambda packed_key: F.shiftright(packed_key, 32),
    )
    duplicates = _find_duplicate_entries(
        F.transform(candidates, build_ngram), lambda ngram: ngram["text"]
    )
    return let(F.sort_array(duplicates["start"]), count_covered_words)


def _find_duplicate_entries(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return all entries with a duplicate ``key``. Sorting the entries must order them by key."""

    def keep_adjacent_duplicates(sorted_entries: Column) -> Column:
        def has_duplicate(entry: Column, index: Column) -> Column:
            return key(entry).isin(
                key(F.get(sorted_entries, index - 1)),
                key(F.get(sorted_entries, index + 1)),
            )

        return F.filter(sorted_entries, has_duplicate)

    return let(F.sort_array(entries), keep_adjacent_duplicates)
