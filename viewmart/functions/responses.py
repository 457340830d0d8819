"""Strict two-step parsing of the search service's JSON response bodies.

The whole body is validated first, then its first result is parsed separately. Parsing all results
with one schema would let a type mismatch in a later result invalidate the first.
"""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    concat,
    from_json,
    get,
    get_json_object,
    lit,
    schema_of_variant,
    size,
    struct,
    transform,
    when,
    xxhash64,
)

from viewmart.functions.dates import parse_date

BODY_SCHEMA = "count: bigint"

# The slug is declared as a variant because Spark would coerce any JSON value to a string.
RESULT_SCHEMA = (
    "id: bigint, slug: variant, released: string, rating: double, ratings_count: int"
)

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}


def parse_body(body: Column) -> Column:
    """Parse a body with ``BODY_SCHEMA``; null unless the entire text is a single JSON object.

    Spark ignores trailing content after the first JSON value. To detect it, the body is wrapped in
    an array, followed by a sentinel object holding its hash. The body is accepted only if the
    sentinel is parsed intact as the second and last element.
    """
    checksum = xxhash64(body)
    wrapped_json = concat(
        lit("["), body, lit(',{"seal":'), checksum.cast("string"), lit("}]")
    )
    items = from_json(
        wrapped_json,
        f"array<struct<{BODY_SCHEMA}, seal: bigint>>",
        _STRICT_JSON_OPTIONS,
    )

    def extract_verified_body(parsed: Column) -> Column:
        return when(
            (size(parsed) == 2) & (get(parsed, 1)["seal"] == checksum), get(parsed, 0)
        )

    return transform(array(items), extract_verified_body)[0]


def parse_first_result(body: Column) -> Column:
    """Parse the first search result; null unless it is an object with an id.

    The corrupt record column ``mistyped`` is set if any field has the wrong type or overflows it.
    """
    has_id = get_json_object(body, "$.results[0].id").isNotNull()
    result_json = when(has_id, get_json_object(body, "$.results[0]"))
    options = _STRICT_JSON_OPTIONS | {"columnNameOfCorruptRecord": "mistyped"}
    return from_json(result_json, f"struct<{RESULT_SCHEMA}, mistyped: string>", options)


def extract_valid_game(result: Column) -> Column:
    """Build a game struct from a result; null if invalid. Only the id and slug are required."""
    release_date = parse_date(result["released"])
    is_valid = (
        result["mistyped"].isNull()
        & result["id"].isNotNull()
        & (schema_of_variant(result["slug"]) == "STRING")
        & (result["released"].isNull() | release_date.isNotNull())
    )
    game = struct(
        result["id"].cast("string").alias("game_id"),
        result["slug"].cast("string").alias("game_slug"),
        release_date.alias("release_date"),
        result["rating"].try_cast("decimal(38,10)").alias("rating"),
        result["ratings_count"].alias("rating_count"),
    )
    return when(is_valid, game)
