"""Rule-based document quality filtering with configurable thresholds.

The rules compile to one expression of built-in functions, so evaluating a corpus takes a single
scan with no shuffle or Python UDFs. The rule types follow Rae et al. (2021), appendix A.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    array_join,
    coalesce,
    concat_ws,
    get,
    inline,
    least,
    length,
    lit,
    regexp_count,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from shoptrail.llm.documents import WORD, doc_id, let, extract_matches, text_or_empty

REPEAT_WINDOW = 5

# The most common function words in English, German, French and Spanish, one language per line.
STOP_WORDS = """
the of and to a in is it that was for on with as by be at this from are have not or an
der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als auch es
de la le et les des en un du une que est pour qui dans par pas au sur avec il ne
de la que el en y los del se las por un para con no una su al es lo como más
""".split()


@dataclass(frozen=True)
class Rule:
    """A quality rule that passes when ``low <= measure / per <= high``.

    Without ``per``, the raw metric is compared. Ratios are noisy for short texts, so documents with
    fewer than ``from_words`` words always pass, as do documents whose ``per`` metric is zero.
    """

    name: str
    measure: str
    per: str | None = None
    low: float | None = None
    high: float | None = None
    from_words: int = 0

    def broken(self, metrics: Column) -> Column:
        """Return whether the metrics struct violates this rule."""
        value = metrics[self.measure]
        if self.per:
            value = try_divide(value, metrics[self.per])
        out_of_range = (value < lit(self.low)) | (value > lit(self.high))
        return coalesce(out_of_range, lit(False)) & (
            metrics["n_words"] >= self.from_words
        )


BASE_RULES = (
    Rule("too_short", "n_words", low=10),
    Rule("repeated_passages", "n_repeat_words", per="n_words", high=0.2),
)
RULES = (
    *BASE_RULES,
    Rule("word_length", "word_chars", per="n_words", low=2.5, high=12),
    Rule("symbols", "n_symbols", per="n_words", high=0.1),
    Rule("few_stop_words", "n_stop_words", per="n_words", low=0.04, from_words=50),
    Rule("stutter", "n_doubled_words", per="n_words", high=0.5),
    Rule("repeated_lines", "n_dup_lines", per="n_lines", high=0.4),
    Rule("bullet_lines", "n_bullet_lines", per="n_lines", high=0.9),
    Rule("ellipsis_lines", "n_ellipsis_lines", per="n_lines", high=0.3),
)


def _count_matching(values: Column, condition) -> Column:
    return size(F.filter(values, condition))


def _repeated_starts(windows: Column) -> Column:
    """Return the start positions of duplicate n-grams, given sorted ``(text, start)`` structs."""

    def is_duplicate(window: Column, index: Column) -> Column:
        previous = get(windows, index - 1)
        following = get(windows, index + 1)
        return (window["text"] == previous["text"]) | (
            window["text"] == following["text"]
        )

    return sort_array(F.filter(windows, is_duplicate)["start"])


def _count_covered_words(starts: Column) -> Column:
    def non_overlapping_length(start: Column, index: Column) -> Column:
        return least(get(starts, index + 1) - start, lit(REPEAT_WINDOW))

    return aggregate(
        transform(starts, non_overlapping_length), lit(0), lambda total, n: total + n
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by n-grams that occur more than once in the text.

    If all n-gram hashes are distinct there are no duplicates, so most texts skip the sort.
    """
    n_windows = size(words) - (REPEAT_WINDOW - 1)
    starts = sequence(lit(0), n_windows - 1)

    def hash_ngram(start: Column) -> Column:
        return xxhash64(*(words[start + offset] for offset in range(REPEAT_WINDOW)))

    def build_ngram(start: Column) -> Column:
        text = concat_ws(
            " ", *(words[start + offset] for offset in range(REPEAT_WINDOW))
        )
        return struct(text.alias("text"), start.alias("start"))

    duplicate_starts = let(sort_array(transform(starts, build_ngram)), _repeated_starts)
    return (
        when(n_windows < 2, 0)
        .when(size(array_distinct(transform(starts, hash_ngram))) == n_windows, 0)
        .otherwise(let(duplicate_starts, _count_covered_words))
    )


def compute_text_metrics(
    text: Column, stop_words: Iterable[str] = STOP_WORDS
) -> Column:
    """Return a struct of the text metrics available to quality rules.

    Words are delimited by ASCII whitespace. Lines are split on line feeds and counted only if they
    contain a word. Stop words match either as listed or capitalized.
    """
    stop_word_forms = sorted(
        {form for word in stop_words for form in (word, word.capitalize())}
    )

    def build_metrics(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_words(words),
            "n_stop_words": _count_matching(
                words, lambda word: word.isin(stop_word_forms)
            ),
            "n_doubled_words": _count_matching(
                words, lambda word, i: word == get(words, i - 1)
            ),
            "n_lines": size(lines),
            "n_bullet_lines": _count_matching(
                lines, lambda line: line.rlike(r"\A\s*[-*•]\s")
            ),
            "n_ellipsis_lines": _count_matching(
                lines, lambda line: line.rlike(r"(\.\.\.|…)\s*\z")
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    nonblank_lines = F.filter(split(text, "\n"), lambda line: line.rlike(WORD))
    return let(
        extract_matches(text),
        lambda words: let(nonblank_lines, lambda lines: build_metrics(words, lines)),
    )


def _failed_rules(metrics: Column, rules: Sequence[Rule]) -> Column:
    names = (when(rule.broken(metrics), lit(rule.name)) for rule in rules)
    return array_compact(array(*names).cast("array<string>"))


def evaluate_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return ``doc_id``, the text metrics, the ``failed_rules`` names and ``kept`` for each row.

    Each row is evaluated independently on its full text, so duplicate rows and null ids are
    preserved. All metrics are zero for null or empty text. Thresholds are inclusive. Other columns
    are ignored, and empty input produces empty output.
    """

    def add_rule_results(metrics: Column) -> Column:
        failed = _failed_rules(metrics, rules)
        return metrics.withField("failed_rules", failed).withField(
            "kept", size(failed) == 0
        )

    evaluation = let(
        compute_text_metrics(text_or_empty(), stop_words), add_rule_results
    )
    return docs.select(doc_id(), inline(array(evaluation)))


def drop_low_quality(
    docs: DataFrame,
    rules: Sequence[Rule] = RULES,
    stop_words: Iterable[str] = STOP_WORDS,
) -> DataFrame:
    """Return the rows that pass :func:`evaluate_quality`, preserving all input columns."""
    metrics_expr = compute_text_metrics(text_or_empty(), stop_words)
    return docs.filter(
        let(metrics_expr, lambda metrics: size(_failed_rules(metrics, rules)) == 0)
    )
