"""Parse the attributes of individual XML elements with built-in Spark expressions.

``from_xml`` requires attribute names up front and ignores invalid trailing content, so tags are validated against
the XML grammar with an anchored regex instead. Possessive quantifiers keep matching linear in the input length.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    array_join,
    concat,
    conv,
    decode,
    exists,
    from_xml,
    isnull,
    length,
    lit,
    lpad,
    ltrim,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    unhex,
    when,
)

from askedbefore.functions.arrays import let

# Line break references used in dumps, plus XML's predefined entities. The ampersand is last to avoid double decoding.
ENTITIES = {
    "&#xA;": "\n",
    "&#xD;": "\r",
    "&lt;": "<",
    "&gt;": ">",
    "&quot;": '"',
    "&apos;": "'",
    "&amp;": "&",
}

WHITESPACE_PATTERN = r"[ \t\r\n]"
NAME_PATTERN = r"[A-Za-z_:\p{L}][\w:.\-\p{L}\p{M}\p{Nd}\xB7]*+"
_ILLEGAL_CHARS = r"<&\x00-\x08\x0B\x0C\x0E-\x1F\x{FFFE}\x{FFFF}"
_REFERENCE_PATTERN = r"&(?:lt|gt|quot|apos|amp|#\d++|#x\p{XDigit}++);"
_VALUE_PATTERN = rf"""(?:"(?:[^"{_ILLEGAL_CHARS}]++|{_REFERENCE_PATTERN})*+"|'(?:[^'{_ILLEGAL_CHARS}]++|{_REFERENCE_PATTERN})*+')"""
ATTRIBUTES_PATTERN = rf"(?:{WHITESPACE_PATTERN}++{NAME_PATTERN}{WHITESPACE_PATTERN}*+={WHITESPACE_PATTERN}*+{_VALUE_PATTERN})*+{WHITESPACE_PATTERN}*+"
_COMMENT_PATTERN = r"<!--(?:[^-]++|-(?!-))*+-->"
_NEXT_ATTRIBUTE_PATTERN = (
    r"""(?:\A\s*+<[^\s/>]++|\G)\s++([^\s=/>]++)\s*+=\s*+("[^"]*+"|'[^']*+')"""
)
_SIMPLE_VALUE_PATTERN = (
    rf'"[^"<&\x00-\x1F]*+(?:(?:{"|".join(ENTITIES)})[^"<&\x00-\x1F]*+)*+(?<!=)"'
)


def parse_element_attributes(text: Column, tag_name: str) -> Column:
    """Return the attribute map if ``text`` is a single well-formed ``tag_name`` element, or null otherwise.

    Self-closing elements that use only double quotes, single spaces and common entities take a fast path.
    """
    is_simple = text.rlike(
        rf"\A *+<\Q{tag_name}\E(?: [A-Za-z]\w*+={_SIMPLE_VALUE_PATTERN})++ ?/>\z"
    )
    has_valid_chars = ~text.contains("\ufffe") & ~text.contains("\uffff")
    parsed = when(
        is_simple & has_valid_chars, _parse_attributes_fast(text, tag_name)
    ).otherwise(_parse_attributes_general(text, tag_name))

    def to_validated_map(names_and_values: Column) -> Column:
        names = names_and_values[0]
        values = names_and_values[1]
        is_valid = (size(array_distinct(names)) == size(names)) & (
            size(values) == size(names)
        )
        return when(is_valid, map_from_arrays(names, values))

    return let(parsed, to_validated_map)


def _parse_attributes_fast(text: Column, tag_name: str) -> Column:
    """Extract arrays of attribute names and values using only replace and split.

    The delimiter is a control character that cannot appear in a value.
    """
    attribute_text = replace(ltrim(text), lit(f"<{tag_name} "))
    delimited = replace(
        replace(attribute_text, lit('="'), lit("\x01")), lit('" '), lit('"')
    )
    delimited = replace(delimited, lit('"'), lit("\x01"))
    tokens = split(
        when(text.contains("&"), _decode_entities(delimited)).otherwise(delimited),
        "\x01",
    )

    def split_names_and_values(items: Column) -> Column:
        interleaved = F.slice(items, 1, size(items) - 1)
        return array(
            F.filter(interleaved, lambda _, i: i % 2 == 0),
            F.filter(interleaved, lambda _, i: i % 2 == 1),
        )

    return let(tokens, split_names_and_values)


def _parse_attributes_general(text: Column, tag_name: str) -> Column:
    """Extract arrays of attribute names and valid values, returning null if the element is malformed."""
    prefix = rf"\A\s*+<\Q{tag_name}\E{ATTRIBUTES_PATTERN}"
    suffix = rf"(?:{WHITESPACE_PATTERN}++|{_COMMENT_PATTERN})*+\z"
    closing_tag = rf"</\Q{tag_name}\E{WHITESPACE_PATTERN}*+>"
    content = regexp_extract(text, rf"(?s){prefix}>(.+){closing_tag}{suffix}", 1)
    is_well_formed = when(
        text.rlike(rf"{prefix}(?:/>|>{closing_tag}){suffix}"), True
    ).when(content != "", _is_well_formed_content(content))
    # XML normalizes tabs and line breaks in attribute values to spaces.
    normalized = regexp_replace(text, r"\r\n?|[\t\n]", " ")
    names = regexp_extract_all(text, lit(_NEXT_ATTRIBUTE_PATTERN), 1)
    values = transform(
        regexp_extract_all(normalized, lit(_NEXT_ATTRIBUTE_PATTERN), 2),
        _decode_attribute_value,
    )
    return when(is_well_formed, array(names, array_compact(values)))


def _is_well_formed_content(content: Column) -> Column:
    """Validate ``content`` by appending a sentinel element that ``from_xml`` only reaches after well-formed XML."""
    wrapped = concat(
        lit("<whole><checked.content>"),
        content,
        lit("</checked.content><mark>1</mark></whole>"),
    )
    return from_xml(wrapped, "mark int")["mark"].isNotNull()


def _decode_attribute_value(quoted: Column) -> Column:
    """Unquote a value and decode its references, returning null if any refers to an illegal XML character."""
    raw = quoted.substr(lit(2), length(quoted) - 2)
    decoded_segments = transform(
        regexp_extract_all(raw, lit(r"(?:[^&]++|&(?!#)|(?<!\G)&#x[AD];)++|&#\w++;"), 0),
        lambda segment: when(
            segment.startswith("&#"), _decode_char_reference(segment)
        ).otherwise(_decode_entities(segment)),
    )
    decoded = let(
        decoded_segments,
        lambda segments: when(~exists(segments, isnull), array_join(segments, "")),
    )
    return when(~raw.contains("&"), raw).otherwise(decoded)


def _decode_entities(text: Column) -> Column:
    for entity, character in ENTITIES.items():
        text = replace(text, lit(entity), lit(character))
    return text


def _decode_char_reference(reference: Column) -> Column:
    digits = regexp_extract(reference, r"\A&#x?0*+(\w{1,7});", 1)
    code_point = (
        when(reference.startswith("&#x"), conv(digits, 16, 10))
        .otherwise(digits)
        .try_cast("int")
    )

    def decode_if_valid(code: Column) -> Column:
        in_valid_range = (
            code.between(0x20, 0xD7FF)
            | code.between(0xE000, 0xFFFD)
            | code.between(0x10000, 0x10FFFF)
        )
        # Prepend a byte-order mark (BOM) so the decoder does not consume a literal U+FEFF as the BOM.
        encoded = unhex(concat(lit("0000FEFF"), lpad(F.hex(code), 8, "0")))
        return when(
            code.isin(0x9, 0xA, 0xD) | in_valid_range, decode(encoded, "UTF-32")
        )

    return let(code_point, decode_if_valid)
