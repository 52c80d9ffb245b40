"""Detect each file's license from its own notices, falling back to the nearest license file up the directory tree.

Notices and license files are matched to templates by the cosine similarity of their sparse TF-IDF vectors,
computed as a join on terms. Only DataFrame operations are used.
"""

import math
from collections.abc import Iterable, Sequence
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    array_distinct,
    array_join,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    concat,
    count,
    count_if,
    explode,
    left,
    length,
    lit,
    log,
    max_by,
    posexplode,
    regexp_count,
    regexp_extract_all,
    sequence,
    size,
    split,
    sqrt,
    struct,
    substring_index,
    transform,
    translate,
    when,
)

from crewbrief.functions.parsing import with_column_evaluated_once
from crewbrief.llm.columns import let, text_digest, sanitized_text
from crewbrief.llm.joins import join_with_auto_broadcast
from crewbrief.llm.license_templates import (
    DISTINGUISHING_TERMS,
    ALL_RIGHTS_RESERVED,
    TEMPLATES,
)
from crewbrief.operators.lookups import lookup
from crewbrief.session import stage

# SPDX value for a license that could not be determined.
UNKNOWN_LICENSE = "NOASSERTION"

_LICENSE_FILE_PATTERN = (
    r"(?i)(^|/)((un)?licen[cs]e|copying)([-_][^/.]*|\.lesser)?(\.(txt|md|rst))?\z"
)
# Phrases indicating that a file declares its own license terms, whether or not a template matches them.
# The lookahead is only a performance optimization.
DECLARATION_PATTERN = (
    r"(?i)(?=[cdilnprs][eimnopr])\b(?:spdx-license-identifier|(?:licen[cs]ed|released|distributed) under"
    r"|licen[cs]e(?::|,? version)|rights reserved|proprietary|confidential\b|non-?commercial|internal use only"
    r"|do not (?:copy|(?:re)?distribute))"
)
# Adjacent paragraphs containing these keywords are also scored together as a single notice.
_NOTICE_KEYWORD_PATTERN = r"licen[cs]e|copyright|rights reserved|permission|public domain|distribut|warrant|liab[li]"
# Lines that are blank or contain only comment markers.
_PARAGRAPH_BREAK_PATTERN = r"\n[^\p{L}\p{N}]*\n"
_TERM_PATTERN = r"[\p{L}\p{N}]++(?:\.\p{N}++)*+(?:-clause)?"
# Maximum increase in the squared term frequency (1 + ln n) ** 2 from a repeat occurrence, reached at n = 2.
_REPEAT_SQUARED_TF_GAIN = (1 + math.log(2)) ** 2 - 1


class _TemplateVectors(NamedTuple):
    """Normalized TF-IDF vectors of the templates (``terms``, with ``idf``) and the IDF for out-of-vocabulary terms."""

    terms: DataFrame
    unseen_idf: float


def scan_licenses(
    files: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    threshold: float = 0.7,
    distinguishing_terms: Sequence[str] = DISTINGUISHING_TERMS,
    declaration_pattern: str = DECLARATION_PATTERN,
) -> DataFrame:
    """Add the detected ``license``, its ``origin``, the cosine ``similarity`` and the source ``license_path``.

    ``files`` must have a slash-separated ``path`` and a ``text`` column; ``templates`` are (license, text)
    pairs. The origin is ``notice`` or ``license_file`` when detected in the file's own text, ``inherited``
    when taken from the nearest enclosing directory with a license file, and ``none`` otherwise.

    Every line and paragraph is a candidate notice, and license files are also scored as a whole. A template
    is rejected if the passage contains one of the ``distinguishing_terms`` that the template lacks, or
    mentions only other versions. The result is ``NOASSERTION``, with no inheritance, when a passage matches
    only rejected templates, or when no template matches a license file or a text containing
    ``declaration_pattern``.

    When a file has several notices, "all rights reserved" ranks last, then the notice with the most matched
    text wins, and ties are broken by license name. The same ranking applies to license files in one directory.
    Null or empty text declares no license, a null path inherits none, and runtime is linear in the text length.
    All rows are preserved, including duplicates, and empty input yields empty output. Input columns pass
    through unless an output column has the same name.
    """
    is_license_file = coalesce(col("path").rlike(_LICENSE_FILE_PATTERN), lit(False))
    prepared_df = files.select(
        struct("*").alias("file"),
        "path",
        sanitized_text().alias("text"),
        text_digest().alias("digest"),
        is_license_file.alias("is_license_file"),
        (is_license_file | sanitized_text().rlike(declaration_pattern)).alias(
            "declares"
        ),
    )
    join_keys = ["digest", "is_license_file"]
    vectors = _build_template_vectors(files.sparkSession, templates)
    pruned_df = with_column_evaluated_once(
        prepared_df.withColumn("passages", _extract_passages()),
        "passages",
        _prune_passages(vectors, threshold),
    )
    candidates_df = stage(
        pruned_df.where("is_license_file OR size(passages) > 0").select(
            "path", *join_keys, "passages"
        )
    )
    findings_df = stage(
        _find_best_matches(
            candidates_df, join_keys, vectors, threshold, distinguishing_terms
        )
    )
    license_files_df = lookup(
        candidates_df.where("is_license_file").select("path", *join_keys),
        findings_df,
        join_keys,
    )
    inherited_df = stage(
        _find_nearest_license_files(
            files.select(_parent_directory().alias("directory")).distinct(),
            license_files_df,
        )
    )

    declared_license = coalesce(
        "finding.license", when(col("declares"), UNKNOWN_LICENSE)
    )
    origin = (
        when(col("is_license_file"), "license_file")
        .when(declared_license.isNotNull(), "notice")
        .when(col("nearest").isNotNull(), "inherited")
        .otherwise("none")
    )
    output_exprs = {
        "license": coalesce(declared_license, "nearest.license"),
        "origin": origin,
        "similarity": when(
            declared_license.isNull(), col("nearest.similarity")
        ).otherwise(col("finding.similarity")),
        "license_path": when(declared_license.isNull(), col("nearest.path")).otherwise(
            col("path")
        ),
    }
    joined_df = join_with_auto_broadcast(
        prepared_df, findings_df, join_keys, "left"
    ).withColumn("directory", _parent_directory())
    passthrough_cols = [
        col("file")[name].alias(name)
        for name in files.columns
        if name.lower() not in output_exprs
    ]
    output_cols = [expr.alias(name) for name, expr in output_exprs.items()]
    return lookup(joined_df, inherited_df, ["directory"]).select(
        *passthrough_cols, *output_cols
    )


def _ascii_lower(text: Column | str) -> Column:
    return translate(text, ascii_uppercase, ascii_lowercase)


def _extract_passages() -> Column:
    """Extract lowercased passages: lines, paragraphs, runs of notice paragraphs, and a license file's full text."""

    def split_passages(text: Column) -> Column:
        clauses = transform(
            split(text, _PARAGRAPH_BREAK_PATTERN),
            lambda paragraph: when(
                paragraph.rlike(_NOTICE_KEYWORD_PATTERN), paragraph
            ).otherwise(""),
        )
        notice_blocks = split(array_join(clauses, "\n"), r"\n\n++|\A\n|\n\z")
        passages = concat(
            split(text, "\n"), split(text, r"\n[ \t\r]*+\n"), notice_blocks
        )
        return array_distinct(
            array_append(passages, when(col("is_license_file"), text).otherwise(""))
        )

    return let(_ascii_lower("text"), split_passages)


def _prune_passages(vectors: _TemplateVectors, threshold: float) -> Column:
    """Filter out ``passages`` whose cosine similarity to every template is provably below the threshold.

    Similarity cannot exceed the fraction of the passage vector's norm that lies in the template vocabulary.
    That fraction is bounded above by giving each vocabulary term the maximum IDF, or half of it for common terms.
    """
    idf_by_term = dict(vectors.terms.select("term", "idf").distinct().collect())
    common_terms = [
        term for term, idf in idf_by_term.items() if idf <= vectors.unseen_idf / 2
    ]
    squared_threshold = max(threshold - 1e-6, 0) ** 2

    def filter_terms_sql(terms_expr: str, vocabulary: Iterable[str]) -> str:
        # Terms contain no quotes or backslashes, so they are safe to inline as SQL.
        # Building thousands of literals as Columns would cost one JVM call each.
        return f"array(filter({terms_expr}, term -> term IN ({', '.join(map(repr, ['', *vocabulary]))})))"

    def squared_tf_bound_sql(terms_expr: str) -> str:
        return f"({_REPEAT_SQUARED_TF_GAIN}D * size({terms_expr}) - {_REPEAT_SQUARED_TF_GAIN - 1}D * size(array_distinct({terms_expr})))"

    return F.expr(
        f"""filter(passages, passage -> exists(array(regexp_extract_all(passage, r'{_TERM_PATTERN}', 0)), terms ->
            exists({filter_terms_sql("terms", idf_by_term)}, known -> size(known) > 0 AND exists({filter_terms_sql("known", common_terms)}, common ->
                {1 - squared_threshold}D * ({squared_tf_bound_sql("known")} - 0.75D * {squared_tf_bound_sql("common")})
                    >= {squared_threshold}D * size(array_except(terms, known))))))"""
    )


def _find_best_matches(
    candidates_df: DataFrame,
    keys: list[str],
    vectors: _TemplateVectors,
    threshold: float,
    distinguishing_terms: Sequence[str],
) -> DataFrame:
    """Return the best ``finding`` for each text with a match. Passages are deduplicated across files before scoring."""
    passages_df = candidates_df.select(
        *keys, explode("passages").alias("text")
    ).withColumn("passage", text_digest())
    distinct_passages_df = passages_df.select("passage", "text").dropDuplicates(
        ["passage"]
    )
    matches_df = _match_templates(
        distinct_passages_df, vectors, threshold, distinguishing_terms
    )
    finding = struct(
        (col("license") == ALL_RIGHTS_RESERVED).alias("reserves"),
        (-col("evidence")).alias("doubt"),
        "license",
        "similarity",
    )
    matched_passages_df = lookup(
        passages_df.drop("text"), matches_df, ["passage"], "inner"
    )
    return matched_passages_df.groupBy(*keys).agg(F.min(finding).alias("finding"))


def _term_frequencies(texts_df: DataFrame, *keys: str) -> DataFrame:
    terms_df = texts_df.select(
        *keys, explode(regexp_extract_all("text", lit(_TERM_PATTERN), 0)).alias("term")
    )
    return terms_df.groupBy(*keys, "term").agg((1 + log(count("*"))).alias("tf"))


def _is_version_term() -> Column:
    return col("term").rlike(r"\A[0-9]+\.[0-9]+\z")


def _build_template_vectors(
    spark: SparkSession, templates: Sequence[tuple[str, str]]
) -> _TemplateVectors:
    """Build a normalized TF-IDF vector for each template.

    IDF is computed over licenses rather than templates, so it measures how well a term distinguishes licenses.
    """
    n_licenses = len({name for name, _ in templates})
    template_window = Window.partitionBy("template")
    names, texts = (
        lit([entry[i] for entry in templates]).cast("array<string>") for i in (0, 1)
    )
    templates_df = spark.range(1, numPartitions=1).select(
        posexplode(texts).alias("template", "text")
    )
    terms_df = _term_frequencies(
        templates_df.withColumn("text", _ascii_lower("text")), "template"
    )
    n_licenses_with_term = size(collect_set("license").over(Window.partitionBy("term")))
    terms_df = terms_df.withColumn("license", names[col("template")]).withColumn(
        "idf", log(1 + n_licenses / n_licenses_with_term)
    )
    weight = col("tf") * col("idf")
    derived_cols = {
        "unit": weight / sqrt(F.sum(weight**2).over(template_window)),
        "versioned": F.max(_is_version_term()).over(template_window),
    }
    return _TemplateVectors(
        stage(terms_df.withColumns(derived_cols).drop("tf")), math.log(1 + n_licenses)
    )


def _match_templates(
    passages_df: DataFrame,
    vectors: _TemplateVectors,
    threshold: float,
    distinguishing_terms: Sequence[str],
) -> DataFrame:
    """Return each passage's best template match. ``evidence`` is the passage's dot product with its unit vector."""
    idf_df = vectors.terms.select("term", "idf").distinct()
    terms_df = join_with_auto_broadcast(
        _term_frequencies(passages_df, "passage"), idf_df, ["term"], "left"
    )
    weight = col("tf") * coalesce("idf", lit(vectors.unseen_idf))
    weights_df = terms_df.select("passage", "term", weight.alias("weight"))
    key_term_counts = struct(
        count_if(col("term").isin(list(distinguishing_terms))).alias("deciding"),
        count_if(_is_version_term()).alias("versions"),
    )
    norms_df = weights_df.groupBy("passage").agg(
        sqrt(F.sum(col("weight") ** 2)).alias("norm"), key_term_counts.alias("own")
    )
    # A distinguishing term only qualifies a license. Identifying one requires another term used by at most half of all licenses.
    has_identifying_term = bool_or(
        ~col("term").isin(list(distinguishing_terms)) & (col("idf") >= math.log(3))
    ).alias("is_named")
    dot_products_df = (
        join_with_auto_broadcast(weights_df, vectors.terms, ["term"], "inner")
        .groupBy("passage", "template", "license", "versioned")
        .agg(
            F.sum(col("weight") * col("unit")).alias("product"),
            key_term_counts.alias("shared"),
            has_identifying_term,
        )
        .where("is_named OR shared.deciding = 0")
    )
    # Round so that floating-point summation order does not affect tie-breaking.
    similarities_df = dot_products_df.join(norms_df, "passage").selectExpr(
        *(
            "passage",
            "license",
            "round(product / norm, 6) AS similarity",
            "round(product, 6) AS evidence",
        ),
        "shared.deciding < own.deciding OR (versioned AND own.versions > 0 AND shared.versions = 0) AS refused",
    )
    resolved_license = (
        when(col("refused"), UNKNOWN_LICENSE).otherwise(col("license")).alias("license")
    )
    best_match = F.min(
        struct(
            "refused",
            (-col("similarity")).alias("distance"),
            resolved_license,
            "similarity",
            "evidence",
        )
    )
    matches_df = similarities_df.where(col("similarity") >= threshold)
    return (
        matches_df.groupBy("passage")
        .agg(best_match.alias("best"))
        .select("passage", "best.*")
    )


def _parent_directory() -> Column:
    """Return the path up to and including its last slash, or an empty string at the root."""
    return left("path", length("path") - length(substring_index("path", "/", -1)))


def _find_nearest_license_files(
    directories_df: DataFrame, license_files_df: DataFrame
) -> DataFrame:
    """Return the license, similarity and path of the ``nearest`` license file in or above each directory.

    Directories without one are omitted.
    """
    candidate = struct(
        (coalesce("finding.license", lit(UNKNOWN_LICENSE)) == UNKNOWN_LICENSE).alias(
            "unknown"
        ),
        "finding.reserves",
        "finding.doubt",
        coalesce("finding.license", lit(UNKNOWN_LICENSE)).alias("license"),
        "finding.similarity",
        "path",
    )
    directory_licenses_df = license_files_df.groupBy(
        _parent_directory().alias("ancestor")
    ).agg(F.min(candidate).alias("candidate"))

    def ancestor_at_depth(depth: Column) -> Column:
        prefix = call_function("substring_index", col("directory"), lit("/"), depth)
        return when(depth > 0, concat(prefix, lit("/"))).otherwise("")

    ancestors = transform(
        sequence(lit(0), regexp_count("directory", lit("/"))), ancestor_at_depth
    )
    ancestors_df = directories_df.select(
        "directory", explode(ancestors).alias("ancestor")
    )
    ancestor_licenses_df = lookup(
        ancestors_df, directory_licenses_df, ["ancestor"], "inner"
    )
    return ancestor_licenses_df.groupBy("directory").agg(
        max_by("candidate", length("ancestor")).alias("nearest")
    )
