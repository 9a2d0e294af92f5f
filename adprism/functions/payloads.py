"""Parse JSON payloads from the ad platform."""

from adprism.functions.numbers import to_number
from adprism.functions.sql import let, literal

ACTION_FIELDS = "action_type string, value string"
# The parser limits strings to 20 million characters by default, and an entire export can be a single string.
MAX_JSON_STRING_LENGTH = str(2**31 - 1)

_PARSER_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "maxStringLen": MAX_JSON_STRING_LENGTH,
}
_QUOTE_BEFORE_BRACE_PATTERN = literal(r'"(?=\{|\\u007[bB])')


def parse_object(text: str, fields: str) -> str:
    """Parse `text` as a struct of `fields`; null unless the entire input is a single JSON object.

    A type mismatch nulls only the affected field, and a field declared as a string receives nested JSON as text.
    """
    return _parse_json_strict(
        text, f"struct<{fields}, _seal string>", '{"_seal":"#"}', "pair[1]._seal"
    )


def parse_array(text: str) -> str:
    """Parse `text` into (`text`, `is_object`) structs; null unless the entire input is a single JSON array."""

    def parse_elements(json_array: str) -> str:
        return _parse_json_strict(
            json_array, "array<string>", '["#"]', "get(pair[1], 0)"
        )

    escaped_elements = f"if(whole RLIKE {_QUOTE_BEFORE_BRACE_PATTERN}, {parse_elements(escape_object_like_strings('whole'))}, texts)"
    flagged_elements = f"zip_with(texts, {escaped_elements}, (text, told) -> struct(text, {is_object('told')} AS is_object))"
    return let("whole", text, let("texts", parse_elements("whole"), flagged_elements))


def escape_object_like_strings(text: str) -> str:
    """Prepend a space to each JSON string that could be mistaken for an object once parsed as text."""
    return f"""regexp_replace({text}, {_QUOTE_BEFORE_BRACE_PATTERN}, '" ')"""


def is_object(value: str) -> str:
    """Check whether a value parsed as text is an object. Apply `escape_object_like_strings` to the JSON first."""
    return f"startswith({value}, '{{')"


def _parse_json_strict(
    text: str, data_type: str, sentinel_template: str, parsed_sentinel: str
) -> str:
    """Parse JSON, returning null for malformed input or trailing content.

    `from_json` alone ignores anything after the first value and turns malformed input into a struct of nulls.
    The text is therefore parsed as the first of exactly two array elements. The second is a sentinel holding
    the text's hash, which proves that the parser reached the end and cannot be spoofed by the input.
    """
    wrapped_json = f"concat('[', raw, ',', replace({literal(sentinel_template)}, '#', string(xxhash64(raw))), ']')"
    options = ", ".join(
        literal(part) for option in _PARSER_OPTIONS.items() for part in option
    )
    parsed = (
        f"from_json({wrapped_json}, {literal(f'array<{data_type}>')}, map({options}))"
    )
    validated = f"if(size(pair) = 2 AND {parsed_sentinel} = string(xxhash64(raw)), pair[0], NULL)"
    return let("raw", text, let("pair", parsed, validated))


def parse_actions_elementwise(payload_text: str, key: str) -> str:
    """Parse a payload's array of actions, returning null for each element that is not an object.

    This is slower than parsing with a typed array schema, where one invalid element nulls the entire array.
    """
    elements = (
        parse_object(escape_object_like_strings(payload_text), f"{key} array<string>")
        + f".{key}"
    )
    action = (
        f"if({is_object('element')}, {parse_object('element', ACTION_FIELDS)}, NULL)"
    )
    return f"transform({elements}, element -> {let('action', action, 'struct(action.action_type, action.value)')})"


def first_action_value(actions: str, action_type: str | None = None) -> str:
    """Return the numeric value of the first action, optionally by type. If invalid, later actions are not tried."""
    if action_type is None:
        return to_number(f"get({actions}, 0).value")
    position = f"int(array_position({actions}.action_type, {literal(action_type)}))"
    return to_number(f"get({actions}, {position} - 1).value")
