"""Text metrics implemented as native Spark expressions, with no shuffles or Python UDFs.

A *word* is a run of characters other than ASCII whitespace. A *line* ends at a line feed and has at least one word.
"""

from collections.abc import Callable, Collection, Iterable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    concat_ws,
    get,
    inline,
    least,
    lit,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from crewbrief.llm.columns import let, sanitized_text

# The most common function words in English, German, French and Spanish.
STOP_WORDS = """
    the of and to in a is that it for on was as with be by are this at from have not or an
    der die und den von zu das mit sich des auf für ist im dem nicht ein eine als
    de la le et les un une du en est que qui pour dans par sur au avec pas
    el y los las del se con por para no su al lo una
""".split()
REPEAT_NGRAM_SIZE = 8

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def _regex_match_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda doc: regexp_count(doc["text"], lit(pattern))


def _matching_line_counter(pattern: str) -> Callable[[Column], Column]:
    return lambda doc: size(F.filter(doc["lines"], lambda line: line.rlike(pattern)))


def _count_stop_words(doc: Column, stop_words: Collection[str] = STOP_WORDS) -> Column:
    case_variants = sorted({*stop_words, *map(str.capitalize, stop_words)})
    return size(F.filter(doc["words"], lambda word: word.isin(case_variants)))


def _count_adjacent_duplicate_words(doc: Column) -> Column:
    return size(
        F.filter(doc["words"], lambda word, i: word == get(doc["words"], i - 1))
    )


def _count_repeated_ngram_words(doc: Column) -> Column:
    words = doc["words"]
    ngrams = transform(
        sequence(lit(0), size(words) - REPEAT_NGRAM_SIZE),
        lambda start: concat_ws(
            " ", *(get(words, start + offset) for offset in range(REPEAT_NGRAM_SIZE))
        ),
    )
    return when(
        size(words) > REPEAT_NGRAM_SIZE, let(ngrams, _count_words_covered_by_repeats)
    ).otherwise(0)


def _count_words_covered_by_repeats(windows: Column) -> Column:
    """Count the words covered by duplicate n-grams.

    Sorting makes duplicates adjacent. Each counts only up to the next one's start, so overlaps count once.
    """

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(entry: Column, i: Column) -> Column:
            return entry["window"].isin(
                get(sorted_ngrams, i - 1)["window"], get(sorted_ngrams, i + 1)["window"]
            )

        return sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered(starts: Column) -> Column:
        lengths = transform(
            starts,
            lambda start, i: least(get(starts, i + 1) - start, lit(REPEAT_NGRAM_SIZE)),
        )
        return aggregate(lengths, lit(0), lambda acc, length: acc + length)

    indexed_ngrams = transform(
        windows,
        lambda ngram, start: struct(ngram.alias("window"), start.alias("start")),
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(let(sort_array(indexed_ngrams), find_duplicate_starts), count_covered)
    )


TEXT_METRICS: dict[str, Callable[[Column], Column]] = {
    "n_words": lambda doc: size(doc["words"]),
    "n_distinct_words": lambda doc: size(array_distinct(doc["words"])),
    # Total length of all words, in code points.
    "word_chars": lambda doc: F.length(concat_ws("", doc["words"])),
    # Matches lowercase or capitalized stop words with no punctuation attached.
    "n_stop_words": _count_stop_words,
    # Words equal to the previous word.
    "n_echoed_words": _count_adjacent_duplicate_words,
    # Words in any n-gram of REPEAT_NGRAM_SIZE words that occurs more than once, including its first occurrence.
    "n_repeat_words": _count_repeated_ngram_words,
    "n_symbols": _regex_match_counter(r"[#*$%&|<>]"),
    "n_exclamations": _regex_match_counter("!"),
    "n_capitals": _regex_match_counter(r"\p{Lu}"),
    "n_lines": lambda doc: size(doc["lines"]),
    # Lines that duplicate an earlier line.
    "n_dup_lines": lambda doc: size(doc["lines"]) - size(array_distinct(doc["lines"])),
    "n_bullet_lines": _matching_line_counter(r"^\s*+[-*•‣◦▪]\s"),
    "n_ellipsis_lines": _matching_line_counter(r"(?:\.\.\.|…)\s*+$"),
}


def with_text_metrics(
    docs: DataFrame, names: Iterable[str], stop_words: Collection[str] = STOP_WORDS
) -> DataFrame:
    """Add the named :data:`TEXT_METRICS`, computed over each full text, replacing any columns with the same names."""
    names = list(dict.fromkeys(names))
    metrics = TEXT_METRICS | {
        "n_stop_words": partial(_count_stop_words, stop_words=stop_words)
    }
    if unknown := [name for name in names if name not in TEXT_METRICS]:
        raise ValueError(
            f"Unknown measures {unknown}; choose among {list(TEXT_METRICS)}."
        )

    def tokenize(text: Column) -> Column:
        words = regexp_extract_all(text, lit(_WORD_PATTERN), 0)
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN))
        return struct(text.alias("text"), words.alias("words"), lines.alias("lines"))

    def compute_metrics(doc: Column) -> Column:
        return struct(*(metrics[name](doc).cast("long").alias(name) for name in names))

    # Predicate pushdown would copy a plain projection into downstream filters. ``inline`` keeps it to one evaluation per text.
    return docs.drop(*names).select(
        "*",
        inline(
            transform(transform(array(sanitized_text()), tokenize), compute_metrics)
        ),
    )
