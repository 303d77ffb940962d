"""Rule-based quality filtering, implemented as a single projection of built-in functions."""

from __future__ import annotations

from collections.abc import Callable, Collection, Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_remove,
    concat_ws,
    flatten,
    get,
    greatest,
    left,
    length,
    lit,
    ltrim,
    octet_length,
    replace,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from haunts.llm.frames import let, text_or_empty, with_struct_fields

SYMBOLS = "#*$%&|<>"
_NON_SPACE_WHITESPACE = "\t\n\v\f\r"

# The most common function words in English, French, German and Spanish.
STOP_WORDS = frozenset("""
    a an and are as at be but by for from had has have he i in is it not of on or she that the they this to was we
    were with you
    au aux avec ce dans de des du elle en est et il je la le les ne nous par pas pour que qui se sur un une vous
    als auch auf das dem den der des die ein eine er es für ich im in ist mit nicht sich sie und von wir zu
    al como con de del el en es la las lo los más no para pero por que se su un una y
    """.split())


@dataclass(frozen=True)
class QualityRule:
    """Thresholds for one metric. A document passes if its ``measure`` is within all bounds that are set."""

    measure: str
    at_least: float | None = None
    at_most: float | None = None


DEFAULT_RULES = (
    QualityRule("n_words", at_least=50),
    QualityRule("repeat_word_share", at_most=0.5),
    QualityRule("mean_word_length", at_least=2.5, at_most=12),
    QualityRule("symbols_per_word", at_most=0.1),
    QualityRule("exclamations_per_word", at_most=0.3),
    QualityRule("letter_word_share", at_least=0.7),
    QualityRule("stop_word_share", at_least=0.03),
    QualityRule("duplicate_line_share", at_most=0.6),
    QualityRule("bullet_line_share", at_most=0.9),
    QualityRule("ellipsis_line_share", at_most=0.5),
)

# Maps each ratio metric to its (numerator, denominator) counts.
RATIO_METRICS = {
    "mean_word_length": ("word_chars", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "exclamations_per_word": ("n_exclamations", "n_words"),
    "letter_word_share": ("n_letter_words", "n_words"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "bullet_line_share": ("n_bullet_lines", "n_lines"),
    "ellipsis_line_share": ("n_ellipsis_lines", "n_lines"),
}
COUNT_METRICS = frozenset(
    name for operands in RATIO_METRICS.values() for name in operands
)


def apply_rules(
    documents: DataFrame,
    rules: Sequence[QualityRule] = DEFAULT_RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add each full text's ``COUNT_METRICS``, ``failed_rules`` (by metric name) and ``kept`` (true if none fail).

    A rule can use any metric in ``COUNT_METRICS`` or ``RATIO_METRICS``. Words are delimited by ASCII whitespace, and
    blank lines are ignored. ``n_dup_lines`` counts lines identical to an earlier line, and ``n_repeat_words`` counts
    words covered by a word trigram that occurs more than once in the text.

    All metrics are 0 for null or empty text. Bounds are inclusive. Each row is evaluated independently in
    O(n log n) time for n words, with no shuffle or Python UDF.
    """
    unknown_metrics = (
        {rule.measure for rule in rules} - COUNT_METRICS - RATIO_METRICS.keys()
    )
    if unknown_metrics:
        raise ValueError(f"No such measures: {', '.join(sorted(unknown_metrics))}")

    def evaluate_rules(counts: Column) -> Column:
        violations = (
            when(_violates_rule(rule, counts), lit(rule.measure)) for rule in rules
        )
        failed_rules = array_compact(array(*violations).cast("array<string>"))
        return counts.withField("failed_rules", failed_rules).withField(
            "kept", size(failed_rules) == 0
        )

    return with_struct_fields(
        documents,
        let(_compute_text_counts(text_or_empty(), stop_words), evaluate_rules),
    )


def _violates_rule(rule: QualityRule, counts: Column) -> Column:
    if rule.measure in RATIO_METRICS:
        numerator, denominator = RATIO_METRICS[rule.measure]
        value = counts[numerator] / greatest(counts[denominator], lit(1))
    else:
        value = counts[rule.measure]
    return (value < lit(rule.at_least)) | (value > lit(rule.at_most))


def _compute_text_counts(text: Column, stop_words: Collection[str]) -> Column:
    stop_word_variants = sorted(
        {
            variant
            for word in stop_words
            for variant in (word, word.capitalize(), word.upper())
        }
    )

    def count_chars(characters: str) -> Column:
        """Count occurrences of the given ASCII characters in the text."""
        return octet_length(text) - octet_length(_replace_chars(text, characters, ""))

    def build_counts(words: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(concat_ws("", words)),
            "n_symbols": count_chars(SYMBOLS),
            "n_exclamations": count_chars("!"),
            "n_letter_words": size(
                F.filter(
                    words, lambda word: word.between("a", "zz") | word.rlike(r"\p{L}")
                )
            ),
            "n_stop_words": size(
                F.filter(words, lambda word: word.isin(stop_word_variants))
            ),
            "n_repeat_words": _count_repeated_words(words),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_bullet_lines": size(
                F.filter(lines, lambda line: left(ltrim(line), lit(1)).isin(*"-*•"))
            ),
            "n_ellipsis_lines": size(
                F.filter(lines, lambda line: line.endswith("...") | line.endswith("…"))
            ),
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    all_words = array_remove(
        split(_replace_chars(text, _NON_SPACE_WHITESPACE, " "), " "), ""
    )
    non_blank_lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^ {_NON_SPACE_WHITESPACE}]")
    )
    return let(
        all_words,
        lambda words: let(non_blank_lines, lambda lines: build_counts(words, lines)),
    )


def _replace_chars(text: Column, characters: str, replacement: str) -> Column:
    """Replace each of ``characters``. Literal replacements scan bytes, so a few are faster than one regex."""
    return reduce(
        lambda acc, character: replace(acc, lit(character), lit(replacement)),
        characters,
        text,
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated trigrams.

    Trigrams are first compared by hash, packed into a long with their position, and then verified by their words.
    """

    def get_trigram(position: Column) -> list[Column]:
        return [words[position + offset] for offset in range(3)]

    def pack_trigram(position: Column) -> Column:
        return shiftleft(F.hash(*get_trigram(position)).cast("long"), 32) + position

    def unpack_trigram(packed: Column) -> Column:
        position = packed.bitwiseAND(2**32 - 1).cast("int")
        return struct(
            concat_ws(" ", *get_trigram(position)).alias("words"), position.alias("at")
        )

    candidates = _find_duplicates(
        transform(sequence(lit(0), size(words) - 3), pack_trigram),
        lambda packed: shiftright(packed, 32),
    )
    duplicates = _find_duplicates(
        transform(candidates, unpack_trigram), lambda entry: entry["words"]
    )
    covered_positions = flatten(
        transform(
            duplicates,
            lambda entry: array(*(entry["at"] + offset for offset in range(3))),
        )
    )
    return when(size(words) > 3, size(array_distinct(covered_positions))).otherwise(0)


def _find_duplicates(entries: Column, key: Callable[[Column], Column]) -> Column:
    """Return the entries whose ``key`` occurs more than once. Sorting the entries must make equal keys adjacent."""

    def filter_adjacent_duplicates(sorted_entries: Column) -> Column:
        return F.filter(
            sorted_entries,
            lambda entry, i: key(entry).isin(
                [key(get(sorted_entries, i + offset)) for offset in (-1, 1)]
            ),
        )

    return let(sort_array(entries), filter_adjacent_duplicates)
