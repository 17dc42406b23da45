"""Strict JSON parsing built on Spark's variant type: parse each string once, then read members with typed accessors."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from throngmeter.functions.columns import as_column, optimization_barrier
from throngmeter.functions.text import parse_integer

ALLOW_DUPLICATE_KEYS_CONF = "spark.sql.variant.allowDuplicateKeys"
# Patterns for JSON strings and whitespace. They never backtrack, which avoids stack overflows on long inputs.
STRING_PATTERN = r'"(?:[^"\\]++|\\.)*+"'
WHITESPACE_PATTERN = r"[ \t\n\r]*+"

# Spark's parser limits are 1,000 digits, 1,000 nesting levels and 50,000-character keys. Shorter inputs cannot hit any.
_MIN_OVERSIZED_LENGTH = 1000
_MAX_NESTING_DEPTH = 500
_MAX_KEY_LENGTH = 25_000
_UNLIMITED_PARSER_OPTIONS = {
    **dict.fromkeys(["maxNumLen", "maxNestingDepth", "maxStringLen"], str(2**31 - 1)),
    **dict.fromkeys(["allowSingleQuotes", "allowNonNumericNumbers"], "false"),
}


def allow_repeated_members(spark: SparkSession) -> None:
    """Allow duplicate JSON keys, keeping the last value as browsers do. Spark only supports this per session."""
    spark.conf.set(ALLOW_DUPLICATE_KEYS_CONF, "true")


def replace_outside_strings(text: Column, pattern: str, replacement: str) -> Column:
    """Replace the matches of ``pattern`` that begin outside JSON strings."""
    return F.regexp_replace(
        text,
        rf'\G((?:(?!{pattern})(?:{STRING_PATTERN}|[^"]))*+){pattern}',
        f"$1{replacement}",
    )


def _shorten_key(literal: Column) -> Column:
    """Replace a JSON key literal with a digest if it is too long for the parser; otherwise return it unchanged.

    The digest is computed from the decoded key and padded past ``_MAX_KEY_LENGTH`` to avoid colliding with short keys.
    """
    key = F.from_json(
        F.concat(F.lit("["), literal, F.lit("]")),
        "array<string>",
        _UNLIMITED_PARSER_OPTIONS,
    )[0]
    digest = F.concat(
        F.lit('"'), F.rpad(F.sha2(key, 256), _MAX_KEY_LENGTH + 1, "."), F.lit('"')
    )
    return F.when(F.length(key) > _MAX_KEY_LENGTH, digest).otherwise(literal)


def _shorten_long_keys(text: Column) -> Column:
    """Replace long keys in a JSON array with digests, and append an element mapping digests to the original keys."""
    char_pattern = r'(?:[^"\\\x00-\x1F]|\\["\\/bfnrt]|\\u[0-9a-fA-F]{4})'
    long_key_pattern = f'"{char_pattern}{{{_MAX_KEY_LENGTH}}}+{char_pattern}++"(?={WHITESPACE_PATTERN}:)'
    chunk_pattern = (
        rf'\G((?:[^"]++|(?!{long_key_pattern}){STRING_PATTERN})*+)({long_key_pattern})'
    )
    prefixes, keys = (
        F.regexp_extract_all(text, F.lit(chunk_pattern), group) for group in (1, 2)
    )
    chunks = F.zip_with(
        prefixes, keys, lambda prefix, key: F.concat(prefix, _shorten_key(key))
    )
    entries = F.transform(
        keys, lambda key: F.concat(_shorten_key(key), F.lit(":"), key)
    )
    suffix = F.regexp_replace(F.left(text, F.length(text) - 1), chunk_pattern, "")
    shortened = F.concat(
        F.array_join(chunks, ""),
        suffix,
        F.lit(",{"),
        F.array_join(entries, ","),
        F.lit("}]"),
    )
    return F.when(F.octet_length(text) > _MAX_KEY_LENGTH, shortened).otherwise(text)


def _truncate_nesting(text: Column) -> Column:
    """Empty arrays and objects nested deeper than ``_MAX_NESTING_DEPTH``. The input must be valid JSON."""
    chunks = F.regexp_extract_all(
        text, F.lit(rf'\G(?:[^"\[\]{{}}]++|{STRING_PATTERN})*+[\[\]{{}}]'), 0
    )

    def scan_chunk(acc: Column, chunk: Column) -> Column:
        is_opening = F.right(chunk, F.lit(1)).isin("[", "{")
        end = acc.end + F.length(chunk)
        level = acc.level + F.when(is_opening, 1).otherwise(-1)
        at_depth_limit = F.least(level, acc.level) == _MAX_NESTING_DEPTH
        output = F.concat(acc.kept, F.substring(text, acc.start, end - acc.start + 1))
        return F.struct(
            level.alias("level"),
            F.when(at_depth_limit & ~is_opening, end)
            .otherwise(acc.start)
            .alias("start"),
            end.alias("end"),
            F.when((at_depth_limit & is_opening) | (level == 0), output)
            .otherwise(acc.kept)
            .alias("kept"),
        )

    return F.aggregate(
        chunks,
        F.expr("struct(0 AS level, 1 AS start, 0 AS end, '' AS kept)"),
        scan_chunk,
    ).kept


def _parse_oversized(text: Column) -> Column:
    """Parse a JSON array that exceeds the default parser limits.

    The parser validates the full input by skipping over it, which avoids stack overflows at any depth. Long keys are
    replaced with digests, which :meth:`Json.members` restores. Arrays and objects deeper than ``_MAX_NESTING_DEPTH``
    are emptied, which does not affect keys, types or scalars at shallower levels.
    """

    def parse(shortened: Column) -> Column:
        validation = F.from_json(
            F.concat(F.lit('{"skip":'), shortened, F.lit(',"end":true}')),
            "end boolean",
            _UNLIMITED_PARSER_OPTIONS,
        )
        return F.when(
            validation.end,
            F.from_json(
                _truncate_nesting(shortened), "variant", _UNLIMITED_PARSER_OPTIONS
            ),
        )

    return F.transform(F.array(_shorten_long_keys(text)), parse)[0]


def with_parsed_json(
    df: DataFrame, text: Column | str, output_col: str, allow_trailing: bool = False
) -> DataFrame:
    """Parse ``text`` into the column ``output_col``, to be read through :class:`Json`.

    Spark's parser stops after the first value and ignores trailing content. The input is therefore parsed
    as ``[text, checksum]``: the checksum is the second element only if the input is exactly one value. With
    ``allow_trailing``, content after a complete leading object is ignored instead. Long inputs that fail
    to parse are retried without the parser's size limits.
    """
    if df.sparkSession.conf.get(ALLOW_DUPLICATE_KEYS_CONF).lower() != "true":
        raise RuntimeError(
            f"parsing JSON needs {ALLOW_DUPLICATE_KEYS_CONF}; use build_session or allow_repeated_members"
        )
    text = as_column(text)
    checksum = F.xxhash64(text)
    wrapped = F.concat(
        F.lit("["), text, F.lit(","), checksum.cast("string"), F.lit("]")
    )
    fallback = F.when(
        F.octet_length(text) >= _MIN_OVERSIZED_LENGTH, _parse_oversized(wrapped)
    )
    pair = F.coalesce(F.try_parse_json(wrapped), fallback)
    if allow_trailing:
        leading = F.when(
            text.rlike(rf"\A{WHITESPACE_PATTERN}\{{"), F.try_parse_json(text)
        )
        pair = F.when(
            leading.isNotNull(),
            F.array(leading, checksum.cast("variant")).cast("variant"),
        ).otherwise(pair)
    parsed = F.struct(pair.alias("pair"), checksum.alias("checksum"))
    return df.withColumn(output_col, optimization_barrier(parsed))


def json_type(value: Column) -> Column:
    """Return the JSON type name of a variant: null, boolean, number, string, array or object."""
    sql_type = F.schema_of_variant(value)
    # Keyed by the first two letters of VOID, BOOLEAN, BIGINT, DECIMAL, DOUBLE, STRING, ARRAY and OBJECT.
    type_names = F.expr(
        "map('VO', 'null', 'BO', 'boolean', 'BI', 'number', 'DE', 'number', 'DO', 'number',"
        " 'ST', 'string', 'AR', 'array', 'OB', 'object')"
    )
    return F.try_element_at(type_names, F.substring(sql_type, 1, 2))


@dataclass(frozen=True)
class Json:
    """A path into a column created by :func:`with_parsed_json`, such as ``Json("payload")["data"]["subscribers"]``.

    The accessors return null if a member is missing or has the wrong type. Their results are only meaningful
    for rows where :meth:`is_valid` is true.
    """

    column: str
    path: tuple[str, ...] = ()

    def __getitem__(self, key: str) -> Json:
        return Json(self.column, (*self.path, key))

    def _cast(self, sql_type: str) -> Column:
        pair = f"{self.column}.pair"
        parent_path = "$[0]" + "".join(f"['{key}']" for key in self.path[:-1])
        if not self.path:
            return F.try_variant_get(pair, parent_path, sql_type)
        # Read the member as a field of its parent, because a missing path triggers a costly exception inside Spark.
        return F.try_variant_get(
            pair, parent_path, f"struct<`{self.path[-1]}`: {sql_type}>"
        )[self.path[-1]]

    def is_valid(self) -> Column:
        """Return whether the entire input was exactly one strict JSON value. Never null."""
        parsed = F.col(self.column)
        return F.try_variant_get(parsed.pair, "$[1]", "bigint").eqNullSafe(
            parsed.checksum
        )

    def is_present(self) -> Column:
        """Return whether the member exists, even if it is JSON ``null``. Never null."""
        return self._cast("variant").isNotNull()

    def has_value(self) -> Column:
        """Return whether the member exists and is not JSON ``null``. Never null."""
        value = self._cast("variant")
        return value.isNotNull() & ~F.is_variant_null(value)

    def type(self) -> Column:
        """Return the JSON type name, as in :func:`json_type`."""
        return json_type(self._cast("variant"))

    def members(self) -> Column:
        """Read an object as a map from key to variant, restoring any shortened keys."""
        long_keys = F.try_variant_get(
            f"{self.column}.pair", "$[2]", "map<string, string>"
        )

        def restore_key(key: Column, _: Column) -> Column:
            is_long = F.octet_length(key) > _MAX_KEY_LENGTH
            return F.coalesce(F.when(is_long, F.try_element_at(long_keys, key)), key)

        return F.transform_keys(self._cast("map<string, variant>"), restore_key)

    def string(self) -> Column:
        """Read a string, decoding its escapes. An unpaired surrogate has no UTF-8 encoding and becomes ``?``."""
        return F.when(self.type() == "string", self._cast("string"))

    def plain_int(self) -> Column:
        """Read a 32-bit integer written without a fraction or an exponent."""
        return F.when(
            F.schema_of_variant(self._cast("variant")) == "BIGINT", self._cast("int")
        )

    def count(self) -> Column:
        """Read a 64-bit integer from a number (truncated) or a string of digits with an optional minus sign."""
        # The cast would clamp the double 2 ** 63 to the maximum bigint, which no double represents exactly.
        sql_type = F.substring(F.schema_of_variant(self._cast("variant")), 1, 2)
        number = self._cast("bigint")
        return (
            F.when(sql_type.isin("BI", "DE"), number)
            .when(sql_type == "DO", F.when(number < 2**63 - 1, number))
            .otherwise(parse_integer(self._cast("string")))
        )

    def flag(self) -> Column:
        """Read a boolean from ``true``, ``false``, or the number 1 or 0."""
        literal = F.to_json(self._cast("variant"))
        return F.when(literal.isin("false", "0", "0.0", "-0.0"), False).when(
            literal.isin("true", "1", "1.0"), True
        )

    def loose_number(self) -> Column:
        """Read a double from a number or a numeric string in decimal notation."""
        text = self._cast("string")
        is_decimal = text.rlike(
            r"\A\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*\z"
        )
        return F.when(is_decimal, text.try_cast("double"))
