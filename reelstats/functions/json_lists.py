"""Extract names from the JSON arrays that hold a film's genres, keywords, cast and crew."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    size,
    substr,
    try_parse_json,
    try_variant_get,
    xxhash64,
)


def parse_json_objects(text: Column, *fields: str) -> Column:
    """Parse a JSON array into structs of ``name`` and ``fields``; null for any other input.

    Non-object elements become null. Spark's parsers ignore trailing text after the closing bracket.
    To detect it, the input is wrapped in an outer array and followed by a sentinel: its own hash,
    which the input cannot forge.
    """
    sentinel = xxhash64(text).cast("string")
    wrapped_json = concat(lit("["), text, lit(',[{"name":"'), sentinel, lit('"}]]'))
    fields_ddl = ", ".join(f"{name}: string" for name in ("name", *fields))
    schema = f"array<array<struct<{fields_ddl}>>>"

    def extract_payload(parsed: Column) -> Column:
        def has_sentinel(wrapper: Column) -> Column:
            return (size(wrapper) == 2) & (get(get(wrapper, 1), 0)["name"] == sentinel)

        return get(get(F.filter(array(parsed), has_sentinel), 0), 0)

    # from_json is faster but fails on non-object elements, so fall back to the variant parser.
    typed_result = from_json(wrapped_json, schema, {"allowSingleQuotes": "false"})
    variant_result = try_variant_get(try_parse_json(wrapped_json), "$", schema)
    return coalesce(extract_payload(typed_result), extract_payload(variant_result))


def leading_names(text: Column, limit: int = 5) -> Column:
    """Join the first ``limit`` names with ``|``; empty if any is null or the JSON is malformed."""
    entries = F.slice(parse_json_objects(text), 1, limit)
    # concat propagates a null name, whereas array_join would skip it.
    joined = aggregate(
        entries, lit(""), lambda acc, entry: concat(acc, lit("|"), entry["name"])
    )
    return coalesce(substr(joined, lit(2)), lit(""))


def get_first_name_by_job(text: Column, job: str) -> Column:
    """Return the name of the first crew member with exactly this job; empty if it is missing."""
    crew = parse_json_objects(text, "job")
    first_match = get(F.filter(crew, lambda member: member["job"] == job), 0)
    return coalesce(first_match["name"], lit(""))
