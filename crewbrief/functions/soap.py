"""Parse and build SOAP 1.1 envelopes with Spark's built-in XML functions."""

import re
from functools import cache
from xml.sax.saxutils import quoteattr

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    col,
    concat,
    expr,
    from_xml,
    isnull,
    lit,
    regexp_replace,
    when,
)

from crewbrief.functions.parsing import WRAPPER_NAME, with_column_evaluated_once

ENVELOPE_NAMESPACE = "http://schemas.xmlsoap.org/soap/envelope/"

_BYTE_ORDER_MARK = "\ufeff"
_XML_DECLARATION_PATTERN = rf"\A{_BYTE_ORDER_MARK}?(?:<\?xml\s[^>]*\?>)?"
_XML_MISC_PATTERN = r"\s|<!--.*?-->|<\?.*?\?>"
_QUOTED_LITERAL_PATTERN = r"""(?:"[^"]*+"|'[^']*+')"""
_INTERNAL_SUBSET_PATTERN = rf"""\[(?>{_XML_MISC_PATTERN}|%[\w.:-]+;|<!(?:ELEMENT|ATTLIST|ENTITY|NOTATION)\s(?:[^<>"']++|{_QUOTED_LITERAL_PATTERN})*+>)*+]"""
_DOCTYPE_PATTERN = (
    rf"(?s)\A((?>{_XML_MISC_PATTERN})*+)<!DOCTYPE\s++[\p{{L}}_][\p{{L}}\w.:-]*+"
    rf"(?:\s++(?:SYSTEM|PUBLIC\s++{_QUOTED_LITERAL_PATTERN})\s++{_QUOTED_LITERAL_PATTERN})?\s*+(?:{_INTERNAL_SUBSET_PATTERN}\s*+)?>"
)
_MARKUP_PATTERN = (
    r"""(?s)<!\[CDATA\[.*?]]>|<!--.*?-->|<\?.*?\?>|<(?:[^>"']++|"[^"]*+"|'[^']*+')*+>"""
)
_XML_OPTIONS = {
    "ignoreNamespace": "true",
    "ignoreSurroundingSpaces": "false",
    "excludeAttribute": "true",
}
_SINGLE_BODY_SQL = r"""CASE
    WHEN _reply._corrupt_record IS NOT NULL OR size(_reply.Envelope) <> 1 THEN NULL
    WHEN size(_reply.xs_any) > 0 OR array_join(_reply._VALUE, '') RLIKE r'\S' THEN NULL
    ELSE get(_reply.Envelope, 0).Body END"""


def with_soap_body(responses_df: DataFrame, body_fields: str) -> DataFrame:
    """Add a ``soap`` column with the Body as ``struct<body_fields>``; null unless ``body`` is a well-formed envelope.

    Responses with a non-null ``error`` are not parsed.
    """
    parsed_df = with_column_evaluated_once(
        responses_df, "_reply", _parse_wrapped_response(body_fields)
    )
    return with_column_evaluated_once(parsed_df, "soap", expr(_SINGLE_BODY_SQL)).drop(
        "_reply"
    )


@cache
def _parse_wrapped_response(body_fields: str) -> Column:
    """Parse the ``body`` column as XML inside a wrapper element.

    ``from_xml`` does not validate the root element's name and ignores trailing content. The wrapper
    exposes both: it must contain one Envelope and no other elements (``xs_any``) or text (``_VALUE``).
    Any DOCTYPE is stripped before parsing, so the entities it declares are never fetched or expanded.
    """
    text = col("body")
    has_prolog = text.startswith("<?xml") | text.startswith(_BYTE_ORDER_MARK)
    markup = when(
        has_prolog, regexp_replace(text, _XML_DECLARATION_PATTERN, "")
    ).otherwise(text)
    markup = when(
        text.contains("<!DOCTYPE"), regexp_replace(markup, _DOCTYPE_PATTERN, "$1")
    ).otherwise(markup)
    markup = _mask_case_variant_tags(
        markup, ["Envelope", "Body", *re.findall(r"(\w+):", body_fields)]
    )
    wrapped = concat(lit(f"<{WRAPPER_NAME}>"), markup, lit(f"</{WRAPPER_NAME}>"))
    schema = f"""Envelope array<struct<Body: struct<{body_fields}>>>, xs_any array<string>,
        _VALUE array<string>, _corrupt_record string"""
    # The JVM's XML parser sometimes fails to reject a CDATA terminator that has no matching opener.
    has_unmatched_cdata_end = text.contains("]]>") & regexp_replace(
        text, _MARKUP_PATTERN, " "
    ).contains("]]>")
    return when(
        isnull("error") & ~has_unmatched_cdata_end,
        from_xml(wrapped, schema, _XML_OPTIONS),
    )


def _mask_case_variant_tags(markup: Column, tag_names: list[str]) -> Column:
    """Mask tags that differ from ``tag_names`` only in case by doubling their names, since ``from_xml`` ignores case."""
    exact_name = rf"(?:{'|'.join(tag_names)})(?=[\s/>])"
    case_variant = rf"((?:[^\s<>/:]++:)?+)(?!{exact_name})((?iu:{exact_name}))"
    tag_pattern = (
        rf"(?s)<(?:(!\[CDATA\[.*?(?:]]>|\z)|!--.*?(?:-->|\z))|(/?+){case_variant})"
    )
    # Case variants are rare, so run a much cheaper check on unrecognized opening tags before replacing.
    has_case_variant = markup.rlike(rf"<(?!/|{exact_name}){case_variant}")
    return when(
        has_case_variant, regexp_replace(markup, tag_pattern, "<$1$2$3$4$4")
    ).otherwise(markup)


def element(name: str, *markup: Column) -> Column:
    """Build an element from content that is already XML, without escaping it."""
    return concat(lit(f"<{name}>"), *markup, lit(f"</{name}>"))


def build_text_element(name: str, value: Column) -> Column:
    """Build an element containing the XML-escaped ``value``."""
    return element(
        name,
        regexp_replace(regexp_replace(value.cast("string"), "&", "&amp;"), "<", "&lt;"),
    )


def build_soap_envelope(operation: str, namespace: str, *children: Column) -> Column:
    """Build an envelope whose Body contains one namespace-qualified ``operation`` with unqualified ``children``."""
    opening_tags = (
        f'<soap:Envelope xmlns:soap="{ENVELOPE_NAMESPACE}" xmlns:op={quoteattr(namespace)}>'
        f"<soap:Body><op:{operation}>"
    )
    return concat(
        lit(opening_tags),
        *children,
        lit(f"</op:{operation}></soap:Body></soap:Envelope>"),
    )
