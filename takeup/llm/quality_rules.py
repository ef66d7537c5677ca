"""Rule-based quality filtering: a table of thresholds, compiled into one projection of built-in functions.

The measures and most default limits follow Rae et al., "Scaling Language Models" (2021), appendix A.
"""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from takeup.llm.documents import has_word, let, text_or_empty, split_words

SYMBOL_PATTERN = "[#*$%&|<>]"
BULLET_PATTERN = r"^\s*[-*•‣◦]\s"
ELLIPSIS_PATTERN = r"(\.\.\.|…)\s*$"
REPEAT_WINDOW = 3

# The commonest function words of English, German, French and Spanish.
STOP_WORDS = frozenset("""
    the be to of and that have with a in is it for on as was are this by at from
    der die das und den von zu mit sich des auf für ist im dem nicht ein eine als
    le la les de et un une du en est que qui dans pour par sur au pas
    el los las y del se por con no una su para es al lo
    """.split())

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_stop_words",
)

# Each ratio, with the count above and the count below its fraction line.
RATIOS = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbol_ratio": ("n_symbols", "n_words"),
    "letter_ratio": ("n_letters", "word_chars"),
    "capital_ratio": ("n_capitals", "n_letters"),
    "stop_word_ratio": ("n_stop_words", "n_words"),
    "repeat_word_ratio": ("n_repeat_words", "n_words"),
    "dup_line_ratio": ("n_dup_lines", "n_lines"),
    "bullet_line_ratio": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_ratio": ("n_ellipsis_lines", "n_lines"),
}


@dataclass(frozen=True)
class Rule:
    """A text passes if one of ``COUNTS`` or ``RATIOS`` lies within inclusive limits. None is no limit."""

    name: str
    measure: str
    at_least: float | None = None
    at_most: float | None = None

    def __post_init__(self) -> None:
        if self.measure not in (*COUNTS, *RATIOS):
            raise ValueError(
                f"rule {self.name!r} names the unknown measure {self.measure!r}"
            )

    def broken(self, counts: Column) -> Column:
        """Whether a text with this struct of counts breaks the rule."""
        value = _metric_column(counts, self.measure)
        too_low = F.lit(False) if self.at_least is None else value < self.at_least
        return too_low if self.at_most is None else too_low | (value > self.at_most)


BASE_RULES = (
    Rule("too_short", "n_words", at_least=50),
    Rule("repetitive", "repeat_word_ratio", at_most=0.5),
)
DEFAULT_RULES = (
    *BASE_RULES,
    Rule("odd_word_length", "mean_word_length", at_least=3, at_most=10),
    Rule("many_symbols", "symbol_ratio", at_most=0.1),
    Rule("few_letters", "letter_ratio", at_least=0.6),
    Rule("shouting", "capital_ratio", at_most=0.5),
    Rule("few_stop_words", "stop_word_ratio", at_least=0.02),
    Rule("repeated_lines", "dup_line_ratio", at_most=0.5),
    Rule("bullet_list", "bullet_line_ratio", at_most=0.9),
    Rule("cut_off_lines", "ellipsis_line_ratio", at_most=0.3),
)


def _metric_column(counts: Column, name: str) -> Column:
    if name not in RATIOS:
        return counts[name]
    above, below = RATIOS[name]
    return F.coalesce(F.try_divide(counts[above], counts[below]), F.lit(0.0))


def _find_duplicate_items(
    items: Column, identity: Callable[[Column], Column]
) -> Column:
    """The items whose identity, which leads their sort order, another item has too."""

    def beside_a_twin(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda item, i: (identity(item) == identity(F.get(ordered, i - 1)))
            | (identity(item) == identity(F.get(ordered, i + 1))),
        )

    return let(F.sort_array(items), beside_a_twin)


def _count_repeated_words(words: Column) -> Column:
    """How many words lie in a window that the text has twice or more.

    Sorting one long per window, a hash above its start, rules out most windows cheaply. The rest are
    compared as text, so the count is exact.
    """

    def hashed(start: Column) -> Column:
        return (
            F.shiftleft(
                F.xxhash64(*[F.get(words, start + i) for i in range(REPEAT_WINDOW)]), 32
            )
            + start
        )

    def spelled(entry: Column) -> Column:
        start = entry.bitwiseAND(2**31 - 1).cast("int")
        return F.struct(
            F.array_join(F.slice(words, start + 1, REPEAT_WINDOW), " ").alias("text"),
            start.alias("start"),
        )

    def covered(starts: Column) -> Column:
        gains = F.transform(
            starts,
            lambda start, i: F.least(
                start - F.get(starts, i - 1), F.lit(REPEAT_WINDOW)
            ),
        )
        return F.aggregate(gains, F.lit(0), lambda total, gain: total + gain)

    windows = F.transform(F.sequence(F.lit(0), F.size(words) - REPEAT_WINDOW), hashed)
    suspects = F.transform(
        _find_duplicate_items(windows, lambda entry: F.shiftright(entry, 32)), spelled
    )
    starts = F.sort_array(
        _find_duplicate_items(suspects, lambda window: window["text"])["start"]
    )
    return F.when(F.size(words) > REPEAT_WINDOW, let(starts, covered)).otherwise(0)


def _compute_text_counts(
    text: Column, words: Column, lines: Column, stop_words: Collection[str]
) -> Column:
    spellings = {
        form for word in stop_words for form in (word, word.capitalize(), word.upper())
    }
    counts = {
        "n_words": F.size(words),
        "word_chars": F.length(F.array_join(words, "")),
        "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
        "n_letters": F.length(F.regexp_replace(text, r"\P{L}+", "")),
        "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
        "n_stop_words": F.size(
            F.filter(words, lambda word: word.isin(sorted(spellings)))
        ),
        "n_repeat_words": _count_repeated_words(words),
        "n_lines": F.size(lines),
        "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
        "n_bullet_lines": F.size(
            F.filter(lines, lambda line: line.rlike(BULLET_PATTERN))
        ),
        "n_ellipsis_lines": F.size(F.filter(lines, _ends_in_ellipsis)),
    }
    return F.struct(*[count.cast("long").alias(name) for name, count in counts.items()])


def _ends_in_ellipsis(line: Column) -> Column:
    return (line.contains("...") | line.contains("…")) & line.rlike(ELLIPSIS_PATTERN)


def compile_rules(
    text: Column, rules: Sequence[Rule], stop_words: Collection[str] = STOP_WORDS
) -> Column:
    """One struct expression over a never-null text: ``COUNTS``, ``RATIOS``, ``failed_rules`` and ``kept``."""

    def report(counts: Column) -> Column:
        names = F.array(
            *[F.when(rule.broken(counts), rule.name) for rule in rules]
        ).cast("array<string>")
        failed = F.array_compact(names)
        measures = [
            _metric_column(counts, name).alias(name) for name in (*COUNTS, *RATIOS)
        ]
        return F.struct(
            *measures, failed.alias("failed_rules"), (F.size(failed) == 0).alias("kept")
        )

    all_words = split_words(text)
    worded_lines = F.filter(F.split(text, "\n"), has_word)
    counted = let(
        all_words,
        lambda words: let(
            worded_lines,
            lambda lines: _compute_text_counts(text, words, lines, stop_words),
        ),
    )
    return let(counted, report)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """One row per input row: ``doc_id``, its measures, the names of its ``failed_rules``, and ``kept``.

    Words are separated by ASCII white space, and only lines with a word count. A null text is empty, and a
    ratio of nothing is 0. Rows are judged one by one, so null ids and repeated rows pass through. There is no
    shuffle and no Python worker, and a text of n words costs O(n log n).
    """
    report = compile_rules(text_or_empty(), rules, stop_words)
    return docs.select("doc_id", report.alias("report")).select("doc_id", "report.*")


def filter_by_rules(
    docs: DataFrame,
    rules: Sequence[Rule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """The rows that :func:`apply_rules` keeps, with their own columns."""
    return docs.filter(compile_rules(text_or_empty(), rules, stop_words)["kept"])
