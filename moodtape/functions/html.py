"""HTML-to-text extraction for short posts and full article pages."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    btrim,
    coalesce,
    concat,
    concat_ws,
    contains,
    conv,
    decode,
    get,
    left,
    length,
    lit,
    lpad,
    map_from_arrays,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substr,
    substring_index,
    transform,
    try_element_at,
    unhex,
    when,
)

from moodtape.functions.columns import ColumnOrName, as_column
from moodtape.functions.text import strip

# Named entities to decode. All others are left unchanged.
ENTITIES = {"amp": "&", "lt": "<", "gt": ">", "quot": '"', "apos": "'", "nbsp": "\xa0"}

# Tag names grouped by role. Containers are ordered from most to least specific.
CODE_TAGS = ("script", "style")
CONTAINER_TAGS = ("article", "main", "body")
BOILERPLATE_TAGS = ("nav", "header", "footer", "aside", "form")
BLOCK_TAGS = ("p", "div", "br", "li", "tr", "h1", "h2", "h3", "h4", "h5", "h6")

# An unclosed "<" and everything after it are treated as text. Patterns consume that remainder in one step,
# because rescanning it for ">" at every "<" would let a malicious page stall the task.
_UNCLOSED_TAG = r"<[^>]*\z"

_CHAR_REFERENCE = rf"\A({'|'.join(ENTITIES)}|#\d+|#[xX]\p{{XDigit}}+);"


def _decode_numeric_reference(reference: Column) -> Column:
    """Decode a numeric reference such as ``#233`` or ``#xE9``. Invalid code points become U+FFFD."""
    decimal_as_hex = F.hex(substr(reference, lit(2)).try_cast("int"))
    hex_digits = coalesce(
        decimal_as_hex, regexp_extract(reference, r"\A#[xX]0*(\p{XDigit}{1,6})\z", 1)
    )
    code_point = conv(hex_digits, 16, 10).try_cast("int")
    is_valid = code_point.between(1, 0x10FFFF) & ~code_point.between(0xD800, 0xDFFF)
    utf32 = unhex(concat(lit("0000FEFF"), lpad(hex_digits, 8, "0")))
    return when(is_valid, decode(utf32, "UTF-32")).otherwise("\ufffd")


def decode_entities(text: ColumnOrName) -> Column:
    """Decode character references in a single pass, so ``&amp;lt;`` becomes ``&lt;``."""
    entity_map = map_from_arrays(lit(list(ENTITIES)), lit(list(ENTITIES.values())))

    def decode_segment(segment: Column, position: Column) -> Column:
        reference = regexp_extract(segment, _CHAR_REFERENCE, 1)
        decoded = coalesce(
            try_element_at(entity_map, reference), _decode_numeric_reference(reference)
        )
        return (
            when(position == 0, segment)
            .when(reference == "", concat(lit("&"), segment))
            .otherwise(concat(decoded, substr(segment, length(reference) + 2)))
        )

    return array_join(transform(split(text, "&"), decode_segment), "")


def _unclosed_comments_to_tags(html: ColumnOrName) -> Column:
    """Rewrite each unclosed ``<!--`` as a plain tag, to avoid repeatedly scanning for ``-->``."""
    tail = substring_index(html, "-->", -1)
    trailing_text = substring_index(tail, ">", -1)
    tail_markup = replace(
        left(tail, length(tail) - length(trailing_text)), lit("<!--"), lit("<!")
    )
    rewritten = concat(
        left(html, length(html) - length(tail)), tail_markup, trailing_text
    )
    return when(contains(html, lit("<!--")), rewritten).otherwise(as_column(html))


def html_to_text(html: ColumnOrName) -> Column:
    """Extract a post's text nodes, then decode, trim and join them with single spaces. Never returns null."""
    text_node_pattern = (
        rf"\G((?:[^<]++|<(?![A-Za-z/!])|{_UNCLOSED_TAG})*+)(?s:<!--.*?-->|<[^>]*+>|\z)"
    )
    text_nodes = regexp_extract_all(
        _unclosed_comments_to_tags(html), lit(text_node_pattern)
    )

    def clean_node(node: Column) -> Column:
        return strip(when(node.contains("&"), decode_entities(node)).otherwise(node))

    return concat_ws(
        " ", array_remove(transform(array_remove(text_nodes, ""), clean_node), "")
    )


def _tag_name_pattern(*names: str) -> str:
    """Build a case-insensitive regex that matches any of the tag names, but not as a prefix of a longer name."""
    return rf"(?i:{'|'.join(names)})(?=[\s/>])"


def _until_tag_pattern(name: str) -> str:
    """Build a regex that matches everything up to the next tag with this name, or to the end of input."""
    return f"(?>[^<]*(?:<(?!{_tag_name_pattern(name)})[^<]*|{_UNCLOSED_TAG})*+)"


def _remove_elements(
    markup: ColumnOrName, names: tuple[str, ...], comments: bool = False
) -> Column:
    """Remove the named elements left to right. Each ends at its next closing tag, or at the end of input."""
    content = _until_tag_pattern(r"/\1")
    element = f"<({_tag_name_pattern(*names)})[^>]*>{content}(?:<[^>]*>)?"
    comment = r"|<!--.*?(?:-->|\z)" if comments else ""
    return regexp_replace(
        markup,
        f"(?s)(?=<)(?:{element}{comment}|(?=<{_tag_name_pattern(*names)})({_UNCLOSED_TAG}))",
        "$2",
    )


def _extract_main_content(page: Column) -> Column:
    """Return the inner HTML of the most specific container, or the whole page if there is none."""
    container_pattern = "|".join(
        f"{_until_tag_pattern(name)}<[^>]*>({_until_tag_pattern('/' + name)})"
        for name in CONTAINER_TAGS
    )
    group_refs = "".join(f"${group + 1}" for group in range(len(CONTAINER_TAGS)))
    return regexp_replace(page, rf"(?s)\A(?:{container_pattern}).*", group_refs)


def _tags_to_lines(markup: Column) -> Column:
    """Replace block tags with newlines, using ``<>`` as a placeholder, and remove all other tags."""
    tag_pattern = f"(?=<)(?:(<)/?{_tag_name_pattern(*BLOCK_TAGS)}[^>]*(>)|<[^>]*>|({_UNCLOSED_TAG}))"
    return replace(regexp_replace(markup, tag_pattern, "$1$2$3"), lit("<>"), lit("\n"))


def _normalize_whitespace(text: Column) -> Column:
    """Collapse whitespace within lines and drop blank lines. Returns null if the result is empty."""
    # Replace each whitespace run, except a single space, with a space plus a newline if the run contained one.
    collapsed = regexp_replace(
        text, r"(?U)\s(?:(?<=(\n))|(?<! (?=\S))[^\S\n]*+(\n?))\s*+", " $1$2"
    )
    lines = btrim(replace(collapsed, lit(" \n"), lit("\n")), lit(" \n"))
    # nullif would evaluate the whole extraction twice.
    return get(array_remove(array(lines), ""), 0)


def article_text(html: ColumnOrName) -> Column:
    """Extract the article text, one line per block, without scripts, styles or boilerplate. Null if empty."""
    article = _remove_elements(
        _extract_main_content(_remove_elements(html, CODE_TAGS, comments=True)),
        BOILERPLATE_TAGS,
    )
    return _normalize_whitespace(decode_entities(_tags_to_lines(article)))
