"""SQL expressions for text cleaning and quoting."""

from collections.abc import Mapping

# The code points with the Unicode White_Space property.
WHITE_SPACE = (
    *range(0x0009, 0x000E),
    *(0x0020, 0x0085, 0x00A0, 0x1680),
    *range(0x2000, 0x200B),
    *(0x2028, 0x2029, 0x202F, 0x205F, 0x3000),
)

_PRINTABLE_ASCII = r"\A[ -~]*\z"


def strip(text: str) -> str:
    """Remove leading and trailing Unicode whitespace.

    Spark's ``trim`` removes only ASCII spaces but is several times faster, so it is used for printable ASCII text.
    """
    escapes = "".join(f"\\u{code_point:04X}" for code_point in WHITE_SPACE)
    return f"IF({text} RLIKE {quoted(_PRINTABLE_ASCII)}, trim({text}), btrim({text}, '{escapes}'))"


def quoted(value: str) -> str:
    """Quote a Python string as a SQL literal, also escaping Spark's variable substitution syntax."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def concat_matching_names(conditions: Mapping[str, str]) -> str:
    """Return the comma-separated names whose conditions are true, in order, or an empty string if none match."""
    name_exprs = ", ".join(
        f"CASE WHEN {condition} THEN {quoted(name)} END"
        for name, condition in conditions.items()
    )
    return f"concat_ws(',', {name_exprs})"
