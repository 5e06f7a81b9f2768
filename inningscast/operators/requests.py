"""Parse and normalize forecast requests, and validate them against the training data."""

import logging
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from inningscast.functions.json_text import (
    has_member,
    member_value,
    object_members,
    with_fallback_parse,
    parse_marked_json,
)
from inningscast.functions.logic import all_of
from inningscast.operators.columns import add_pushdown_barrier, require_columns
from inningscast.operators.joins import join_lookup, materialize_with_size
from inningscast.rules import OK, REQUEST_DEFAULTS, REQUEST_TO_DELIVERY

logger = logging.getLogger(__name__)

Defaults = Mapping[str, str | float | int]


def normalize_requests(
    requests: DataFrame, defaults: Defaults = REQUEST_DEFAULTS, strict: bool = False
) -> DataFrame:
    """Rename and cast request columns as needed to match the models' input schema.

    A missing column gets its default with a warning, or raises an error if ``strict``. Nulls are
    preserved, and non-numeric strings in numeric columns become null.
    """
    renames = {
        argument: REQUEST_TO_DELIVERY.get(argument, argument) for argument in defaults
    }
    renamed_df = requests.withColumnsRenamed(renames)
    if strict:
        require_columns(renamed_df, renames.values())

    typed_columns = {}
    for argument, name in renames.items():
        value, default = F.col(name), defaults[argument]
        if name not in renamed_df.columns:
            logger.warning(
                "The requests have no %s; it defaults to %r", argument, default
            )
            value = F.lit(default)
        typed_columns[name] = value.try_cast(
            "string" if isinstance(default, str) else "double"
        )
    return renamed_df.withColumns(typed_columns)


def parse_request_payloads(
    messages: DataFrame, defaults: Defaults = REQUEST_DEFAULTS
) -> DataFrame:
    """Parse each JSON ``payload`` into typed argument columns and a validation ``status``.

    The status is ``malformed`` for anything but a single JSON object, ``bad_key`` for an unknown or
    duplicate key, ``bad_value`` for a value that is null or not of its default's type, and ``ok``
    otherwise. Valid requests get defaults for omitted arguments; invalid requests get null for all
    arguments. Supports batch and streaming DataFrames.
    """
    members = F.col("members")
    is_present = {name: has_member(members, name) for name in defaults}
    arguments = {
        name: F.when(
            is_present[name], member_value(members, name, type(default))
        ).otherwise(default)
        for name, default in defaults.items()
    }
    known_key_count = sum(flag.cast("int") for flag in is_present.values())
    status = (
        F.when(members.isNull(), "malformed")
        .when(F.size(members) != known_key_count, "bad_key")
        .when(all_of(F.col(name).isNotNull() for name in defaults), OK)
        .otherwise("bad_value")
    )
    validated_df = (
        add_pushdown_barrier(
            messages.withColumn("parsed", parse_marked_json(F.col("payload")))
        )
        .withColumn(
            "members",
            with_fallback_parse(object_members(F.col("parsed")), F.col("payload")),
        )
        .withColumns(arguments)
        .withColumn("status", status)
    )
    arguments_if_valid = [
        F.when(F.col("status") == OK, F.col(name)).alias(name) for name in defaults
    ]
    return add_pushdown_barrier(
        validated_df.select(*messages.columns, "status", *arguments_if_valid)
    )


def find_out_of_range_values(
    requests: DataFrame, train_df: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return one row per request value outside its feature's range in the training data."""
    bounds = [
        F.array(F.min(name), F.max(name)).cast("array<double>") for name in columns
    ]
    train_ranges = train_df.agg(*bounds).first()

    def build_range_check(
        name: str, train_min: float | None, train_max: float | None
    ) -> Column:
        return F.struct(
            F.lit(name).alias("feature"),
            F.col(name).cast("double").alias("request_value"),
            F.lit(train_min).cast("double").alias("train_min"),
            F.lit(train_max).cast("double").alias("train_max"),
        )

    checks = F.array(
        *(
            build_range_check(name, *min_max)
            for name, min_max in zip(columns, train_ranges, strict=True)
        )
    )
    value = F.col("request_value")
    return (
        normalize_requests(requests)
        .select("request_id", F.inline(checks))
        .filter(
            ~F.isnan(value) & ~value.between(F.col("train_min"), F.col("train_max"))
        )
        .distinct()
    )


def with_results(forecasts: DataFrame, results: DataFrame) -> DataFrame:
    """Add each forecast's ``actual`` total and an ``in_band`` flag; null if the total is unknown."""
    actuals = results.select("mid", F.col("final_runs").alias("actual")).dropDuplicates(
        ["mid"]
    )
    joined_df = join_lookup(forecasts, materialize_with_size(actuals), ["mid"])
    return joined_df.withColumn(
        "in_band", F.col("actual").between(F.col("low"), F.col("high"))
    )
