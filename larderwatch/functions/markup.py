"""Extract links and text from HTML using built-in string functions, so processing stays in the JVM.

The patterns use possessive quantifiers to avoid backtracking and recursion on long pages.
"""

from __future__ import annotations

from html.entities import html5, name2codepoint

from pyspark.sql import Column
from pyspark.sql import functions as F

from larderwatch.functions.literals import collection_literal

# All named entities. Spark map lookups are linear scans, so the common HTML 4 entities come first.
_ENTITIES = {
    name: html5[f"{name};"]
    for name in (*name2codepoint, *(name.rstrip(";") for name in html5))
}
_ENTITY = r"&#?\w++;"

_QUOTED = "\"[^\"]*+\"|'[^']*+'"
# _ATTRIBUTE matches a name with an optional quoted or unquoted value. _HREF captures a quoted href value.
_ATTRIBUTE = rf"[\s/]*+[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:{_QUOTED}|[^\s>]*+))?+"
_HREF = rf"[\s/]*+(?i:href)\s*+=\s*+({_QUOTED})"

# The patterns below match what follows a '<'. Markup inside comments, scripts and styles is ignored.
_HIDDEN = r"!--.*?(?:-->|\z)|(?i:script\b.*?(?:</script\s*+>|\z)|style\b.*?(?:</style\s*+>|\z))"
# A start tag ends at the first '>' outside a quoted value. End tags and declarations end at the first '>'.
_START_TAG = rf"[A-Za-z][^>=]*+(?:=\s*+(?:{_QUOTED})?+[^>=]*+)*+>?"
_ANY_TAG = rf"[/?][^>]*+>?|{_HIDDEN}|![^>]*+>?|{_START_TAG}"
_TAG_WITH_HREF = rf"{_HIDDEN}|[A-Za-z][^\s/>]*+(?:{_HREF}|{_ATTRIBUTE})++"


def _decode_leading_entity(piece: Column) -> Column:
    decimal = F.regexp_extract(piece, r"\A&#0*(\d{1,7});", 1)
    hexadecimal = F.conv(
        F.regexp_extract(piece, r"\A&#[xX]0*(\p{XDigit}{1,6});", 1), 16, 10
    )
    code_point = F.coalesce(decimal.try_cast("int"), hexadecimal.try_cast("int"))
    is_valid_code_point = code_point.between(1, 0xD7FF) | code_point.between(
        0xE000, 0x10FFFF
    )
    numeric = F.when(
        is_valid_code_point,
        F.decode(F.unhex(F.lpad(F.hex(code_point), 8, "0")), "UTF-32"),
    )
    named = F.try_element_at(
        collection_literal(_ENTITIES, "map<string, string>"),
        F.regexp_extract(piece, r"\A&(\w++);", 1),
    )
    suffix = F.substr(piece, F.instr(piece, ";") + 1)
    return F.coalesce(F.concat(F.coalesce(numeric, named), suffix), piece)


def decode_entities(text: Column) -> Column:
    """Decode named and numeric character entities in a single pass. Unknown entities are left unchanged."""
    decoded = F.array_join(
        F.transform(F.split(text, f"(?={_ENTITY})"), _decode_leading_entity), ""
    )
    return F.when(text.rlike("&(?!amp;)"), decoded).otherwise(
        F.replace(text, F.lit("&amp;"), F.lit("&"))
    )


def link_targets(html: Column) -> Column:
    """Extract and decode a page's quoted ``href`` values, in document order."""
    quoted_hrefs = F.array_remove(
        F.regexp_extract_all(html, F.lit(f"(?s)<(?:{_TAG_WITH_HREF})"), 1), ""
    )
    return F.transform(
        quoted_hrefs,
        lambda href: decode_entities(F.substr(href, F.lit(2), F.length(href) - 2)),
    )


def extract_text_runs(
    html: Column, alphabet: str = "^<&", min_length: int = 1
) -> Column:
    """Extract and decode the text nodes between tags that contain only entities and ``alphabet`` characters.

    ``alphabet`` is the body of a regex character class, and ``min_length`` applies before decoding.
    Restricting either one skips most of a page before any text is copied.
    """
    text_pattern = (
        rf"((?=[^<]{{{min_length}}})(?:[{alphabet}]++|{_ENTITY}|&)++(?=<[A-Za-z/!?]))?"
    )
    text_runs = F.array_remove(
        F.regexp_extract_all(
            html, F.lit(f"(?s)(?:<(?:{_ANY_TAG}))++{text_pattern}"), 1
        ),
        "",
    )
    return F.transform(text_runs, decode_entities)
