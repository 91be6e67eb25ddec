"""Strict JSON parsing and serialization for order book sides.

Spark's JSON readers accept quoted numbers and ignore trailing content after the first value. Both
indicate a broken feed, so the text is validated before it is parsed.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from depthline.functions import ColumnOrName, as_column, let
from depthline.functions.levels import level
from depthline.schemas import STRING, build_schema

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}

# JSON whitespace and numbers. All quantifiers are possessive, so matching never backtracks and
# stack usage does not grow with the length of a side.
_SPACE = r"[ \t\r\n]*+"
_UNSIGNED = r"(?:0|[1-9][0-9]*+)(?:\.[0-9]++)?+"
_NUMBER = rf"-?+{_UNSIGNED}(?:[eE][+-]?+[0-9]++)?+"


def _array_pattern(item: str, quantifier: str = "*+") -> str:
    """Build a regex for a non-empty JSON array. ``quantifier`` applies to items after the first."""
    return rf"\[{_SPACE}{item}{_SPACE}(?:,{_SPACE}{item}{_SPACE}){quantifier}\]"


_EMPTY = rf"\[{_SPACE}\]"
# Fast path: try the most common format first, because it matches in half the time.
_PLAIN_PAIR = rf"\[{_UNSIGNED}, ?+{_UNSIGNED}\]"
_PAIRS = rf"\[{_PLAIN_PAIR}(?:, ?+{_PLAIN_PAIR})*+\]|{_array_pattern(_array_pattern(_NUMBER, '{1}+'))}"

# Schema of a variant holding nested numeric arrays. Nulls and empty arrays do not affect it.
_NUMBER_ARRAYS = r"\AARRAY<(VOID|ARRAY<(BIGINT|DOUBLE|DECIMAL\(\d+,\d+\))>)>\z"


def _matches_any(text: ColumnOrName, *patterns: str) -> Column:
    return as_column(text).rlike(rf"\A{_SPACE}(?:{'|'.join(patterns)}){_SPACE}\z")


def _seal(text: ColumnOrName) -> Column:
    return F.xxhash64(text).cast("string")


def _wrap_with_hash(text: ColumnOrName) -> Column:
    """Wrap text in a JSON array, followed by a sentinel object containing its hash.

    The sentinel parses as the second element only if the text is one value with no trailing data.
    """
    return F.concat(
        F.lit("["), as_column(text), F.lit(',{"_seal":"'), _seal(text), F.lit('"}]')
    )


def is_json(text: ColumnOrName) -> Column:
    """Check whether text is exactly one JSON value. Never returns null."""

    def parses_wrapped(prefix: str, suffix: str) -> Column:
        return parse_json_object(
            F.concat(F.lit(prefix), text, F.lit(suffix)), build_schema()
        ).isNotNull()

    # Only a single value is valid both as an object field's value and as the contents of an array.
    return parses_wrapped('{"value":', "}") & parses_wrapped('{"value":[', "]}")


def parse_json_object(text: ColumnOrName, schema: StructType) -> Column:
    """Parse text with the given schema, or return null if it is not exactly one JSON object."""
    items = F.from_json(
        _wrap_with_hash(text),
        ArrayType(build_schema(*schema, _seal=STRING)),
        _STRICT_JSON_OPTIONS,
    )

    def unwrap_if_hash_matches(parsed: Column) -> Column:
        return F.when(F.get(parsed, 1)["_seal"] == _seal(text), F.get(parsed, 0))

    return let(items, unwrap_if_hash_matches)


def is_pair_array(text: ColumnOrName) -> Column:
    """Check whether text is a non-empty JSON array of numeric ``[price, size]`` pairs."""
    return _matches_any(text, _PAIRS)


def parse_pairs(text: ColumnOrName) -> Column:
    """Parse levels from text already validated as a JSON array of numeric arrays."""
    return _levels(F.from_json(text, "array<array<double>>"))


def parse_exact_pairs(text: ColumnOrName, number_type: str) -> Column:
    """Parse levels from text that passes :func:`is_pair_array`. Values that overflow are null."""

    def parse_level(pair: Column) -> Column:
        return level(
            *(
                F.substring_index(pair, ",", end).try_cast(number_type)
                for end in (1, -1)
            )
        )

    return F.transform(
        F.regexp_extract_all(text, F.lit(r"\[([^\[\]]++)\]")), parse_level
    )


def parse_first_pair(text: ColumnOrName, number_type: str) -> Column:
    """Parse only the first level from text that passes :func:`is_pair_array`."""
    pair = F.substring_index(F.substring_index(text, "]", 1), "[", -1)
    return level(
        *(F.substring_index(pair, ",", end).try_cast(number_type) for end in (1, -1))
    )


def decode_side(text: ColumnOrName) -> Column:
    """Decode a stored side into levels, or null if it is not a JSON array of numeric pairs."""
    return F.when(_matches_any(text, _PAIRS, _EMPTY), parse_pairs(text))


def decode_feed_side(variant: ColumnOrName) -> Column:
    """Decode a variant into levels; null unless it is an array of arrays of two or more numbers."""

    def to_levels_if_valid(tuples: Column) -> Column:
        is_valid = F.forall(
            tuples, lambda x: (F.array_size(x) >= 2) & F.forall(x, F.isnotnull)
        )
        return F.when(is_valid, _levels(tuples))

    tuples = F.try_variant_get(variant, "$", "array<array<double>>")
    return F.when(
        F.schema_of_variant(variant).rlike(_NUMBER_ARRAYS),
        let(tuples, to_levels_if_valid),
    )


def encode_side(side: ColumnOrName) -> Column:
    """Serialize a side of finite levels as JSON: ``[[price, size], ...]``."""
    return F.to_json(
        F.transform(side, lambda entry: F.array(entry["price"], entry["size"]))
    )


def _levels(tuples: Column) -> Column:
    return F.transform(tuples, lambda values: level(F.get(values, 0), F.get(values, 1)))
