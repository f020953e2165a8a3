"""String helpers for trimming, lookup key normalization and formatting."""

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    btrim,
    coalesce,
    concat,
    concat_ws,
    lit,
    ltrim,
    nullif,
    regexp_extract,
    replace,
    to_json,
    when,
)
from pyspark.sql.types import StringType

# All Unicode whitespace, including no-break spaces and U+001C to U+001F. U+3000 is the highest such code point.
WHITE_SPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def empty_to_null(text: Column | str) -> Column:
    """Replace an empty string with null."""
    return nullif(text, lit(""))


def trimmed(text: Column | str) -> Column:
    """Strip leading and trailing Unicode whitespace. Null becomes ''."""
    return btrim(null_to_empty(text), lit(WHITE_SPACE))


def is_filled(text: Column | str) -> Column:
    """Check for any non-whitespace character, returning null for null. Cheaper than trimming both ends."""
    return ltrim(text, lit(WHITE_SPACE)) != ""


def _normalize_keys(texts: pa.Array) -> pa.Array:
    # Labels repeat heavily, so dictionary-encode the batch to normalize each distinct value only once.
    encoded = texts.fill_null("").dictionary_encode()
    decomposed = pc.utf8_normalize(encoded.dictionary, "NFKD")
    ascii_only = pc.replace_substring_regex(decomposed, r"[^\x00-\x7f]+", "")
    single_spaced = pc.replace_substring_regex(ascii_only, r"[\t-\r\x1c- ]+", " ")
    return pc.ascii_upper(pc.ascii_trim(single_spaced, " ")).take(encoded.indices)


def label_key(text: Column | str) -> Column:
    """Normalize a label into a lookup key: ASCII, uppercase, single-spaced and never null.

    Uses an Arrow UDF because Spark has no Unicode decomposition. `null_to_empty` marks the result as
    non-nullable, so that a join does not evaluate the UDF a second time for its null check.
    """
    return null_to_empty(arrow_udf(_normalize_keys, StringType())(text))


def constant_key(text: str) -> str:
    """Apply `label_key` normalization to a config value, such as a plan name."""
    return _normalize_keys(pa.array([text]))[0].as_py()


def labelled(label: str, value: Column | str, unit: str = "") -> Column:
    """Format as 'label : value' followed by the unit. The space after the colon is kept for an empty value."""
    return concat(lit(f"{label} : "), value, *([lit(unit)] if unit else []))


def label_value(text: Column | str) -> Column:
    """Extract the text after the first ' : ' of a `labelled` string, or '' if it is null or has no separator."""
    return regexp_extract(null_to_empty(text), r"(?s) : (.*)", 1)


def json_string(text: Column) -> Column:
    """Encode text as a JSON string, with non-ASCII characters unescaped and hex escapes in lowercase."""
    # Spark writes uppercase hex escapes. While lowercasing them, use newlines as placeholders for escaped backslashes.
    hex_escapes = [
        (f"\\u{code:04X}", f"\\u{code:04x}")
        for code in (0x0B, 0x0E, 0x0F, *range(0x1A, 0x20))
    ]
    escaped = btrim(to_json(array(text)), lit("[]"))
    for old, new in [("\\\\", "\n"), *hex_escapes, ("\n", "\\\\")]:
        escaped = replace(escaped, lit(old), lit(new))
    quote = lit('"')
    return when(text.rlike(r'["\\\x00-\x1f]'), escaped).otherwise(
        concat(quote, text, quote)
    )


def matching_names(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted array."""
    return array_compact(
        array(*(when(conditions[name], name) for name in sorted(conditions)))
    )


def matching_names_csv(conditions: dict[str, Column]) -> Column:
    """Return the names of the true conditions as a sorted, comma-separated string."""
    return concat_ws(
        ",", *(when(conditions[name], name) for name in sorted(conditions))
    )
