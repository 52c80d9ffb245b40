"""Flag low-quality texts using threshold rules compiled into a single Spark projection."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, array_compact, col, lit, size, when

from crewbrief.llm.measures import STOP_WORDS, with_text_metrics


@dataclass(frozen=True)
class QualityRule:
    """Requires the metric ``count``, divided by the metric ``per`` if given, to be between ``least`` and ``most``."""

    name: str
    count: str
    per: str | None = None
    least: float | None = None
    most: float | None = None

    def broken(self) -> Column:
        """Return whether the rule is violated. Decimal cross-multiplication keeps bounds exact and avoids division by 0."""
        numerator = col(self.count)
        denominator = col(self.per) if self.per else lit(1)
        too_low = (
            lit(False)
            if self.least is None
            else numerator < denominator * Decimal(str(self.least))
        )
        too_high = (
            lit(False)
            if self.most is None
            else numerator > denominator * Decimal(str(self.most))
        )
        return too_low | too_high


TOO_SHORT = QualityRule("too_short", "n_words", least=20)
REPEATED_PASSAGES = QualityRule(
    "repeated_passages", "n_repeat_words", per="n_words", most=0.3
)
RULES = (
    TOO_SHORT,
    REPEATED_PASSAGES,
    QualityRule("odd_word_length", "word_chars", per="n_words", least=2.5, most=12),
    QualityRule("many_symbols", "n_symbols", per="n_words", most=0.1),
    QualityRule("many_capitals", "n_capitals", per="word_chars", most=0.4),
    QualityRule("few_stop_words", "n_stop_words", per="n_words", least=0.02),
    QualityRule("repeated_lines", "n_dup_lines", per="n_lines", most=0.5),
    QualityRule("bullet_list", "n_bullet_lines", per="n_lines", most=0.9),
    QualityRule("cut_off_lines", "n_ellipsis_lines", per="n_lines", most=0.3),
)


def apply_rules(
    docs: DataFrame,
    rules: Sequence[QualityRule] = RULES,
    stop_words: Collection[str] = STOP_WORDS,
) -> DataFrame:
    """Add the metrics that ``rules`` use, ``failed_rules`` in rule order, and the ``kept`` flag.

    Null and empty texts have all metrics 0, so they pass every ratio rule. A text of n words takes
    O(n log n) time. Bounds are inclusive. All rows are preserved, including duplicates, and empty input
    gives empty output. Other columns pass through unless an output column has the same name.

    The default ``stop_words`` cover English, German, French and Spanish. Prose in other languages fails
    ``few_stop_words`` unless you pass that language's stop words, in lower case, or omit the rule.
    """
    required_metrics = [
        "n_words",
        *(name for rule in rules for name in (rule.count, rule.per) if name),
    ]
    rule_results = array(*(when(rule.broken(), rule.name) for rule in rules)).cast(
        "array<string>"
    )
    failed = array_compact(rule_results)
    return with_text_metrics(docs, required_metrics, stop_words).withColumns(
        {"failed_rules": failed, "kept": size(failed) == 0}
    )
