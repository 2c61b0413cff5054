"""Parse the sections of an alert's XML into a nested column.

This step uses a Python Arrow UDF because quarantining requires a strict well-formedness check, which
``from_xml`` does not provide: it stops at the root's end tag, so it accepts trailing content and
concatenated downloads; it matches tags case-insensitively; and it rejects valid text between elements.
The UDF only extracts text from the tree. All validation and cleaning rules are column expressions.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from xml.etree import ElementTree

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, MapType, StructType
from pyspark.sql.pandas.types import to_arrow_type

from larderwatch.schemas import TEXT, schema

# Documents use several times more memory as Python objects than in Arrow, so each batch is parsed in chunks.
_PARSE_BATCH_SIZE = 256


def _string_schema(tags: Sequence[str]) -> StructType:
    return schema(**dict.fromkeys(tags, TEXT))


def parse_alert_sections(
    xml_text: Column,
    detail_tags: Sequence[str] | None,
    row_sections: Mapping[str, Sequence[str]],
) -> Column:
    """Parse a document once into a struct. Return null if the XML is null or malformed.

    The ``Details`` field holds the text of each child of ``Notification/Details``, as a struct of
    ``detail_tags`` or, if that is None, a map of all tags found. Repeated tags use the last value. Each entry
    in ``row_sections`` (section name to child tags) adds an array with one struct per ``row`` element. Empty
    elements yield empty strings and missing elements yield null. Text inside nested tags is preserved.
    """
    details_type = (
        MapType(TEXT, TEXT) if detail_tags is None else _string_schema(detail_tags)
    )
    row_section_types = {
        name: ArrayType(_string_schema(tags)) for name, tags in row_sections.items()
    }
    sections_type = schema(Details=details_type, **row_section_types)
    arrow_type = to_arrow_type(sections_type)

    # Nested functions are pickled by value, so executors don't need this package installed.
    def get_text(element: ElementTree.Element | None) -> str | None:
        return None if element is None else "".join(element.itertext())

    def parse_sections(text: str) -> tuple | None:
        try:
            root = ElementTree.fromstring(text)
        except ElementTree.ParseError:
            return None
        details = {}
        rows = {name: [] for name in row_sections}
        for notification in root.findall("Notification"):
            for section in notification:
                if section.tag == "Details":
                    details.update({child.tag: get_text(child) for child in section})
                elif tags := row_sections.get(section.tag):
                    rows[section.tag] += [
                        tuple(map(get_text, map(row.find, tags)))
                        for row in section.findall("row")
                    ]
        selected_details = (
            list(details.items())
            if detail_tags is None
            else tuple(map(details.get, detail_tags))
        )
        return (selected_details, *rows.values())

    def parse_alert_xml(texts: pa.Array) -> pa.Array:
        # Alerts are often re-downloaded unchanged, so parse each distinct document only once per batch.
        encoded = texts.dictionary_encode()
        parsed_chunks = [pa.array([], arrow_type)]
        for start in range(0, len(encoded.dictionary), _PARSE_BATCH_SIZE):
            chunk = encoded.dictionary.slice(start, _PARSE_BATCH_SIZE)
            parsed_chunks.append(
                pa.array(
                    [parse_sections(text) for text in chunk.to_pylist()], arrow_type
                )
            )
        return pa.concat_arrays(parsed_chunks).take(encoded.indices)

    # Mark the UDF non-deterministic; otherwise filtering on its result makes Spark parse every document twice.
    return F.arrow_udf(parse_alert_xml, sections_type).asNondeterministic()(xml_text)
