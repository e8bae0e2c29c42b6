"""Load saved run states and choose between a delta run and a full rebuild."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_contains,
    array_except,
    col,
    desc,
    explode,
    json_object_keys,
    lit,
    map_keys,
    size,
    sort_array,
    when,
)

from recordlake.functions.documents import (
    flatten_nested_arrays,
    variant_as_type,
    parse_json_object,
)
from recordlake.functions.expressions import first_true_key
from recordlake.functions.packed import pack
from recordlake.functions.text import is_non_empty
from recordlake.operators.change_log import summarize_log_window
from recordlake.state import CURSOR_KEY, DEFAULT_STATE, RunState

MODES = ("auto", "full", "delta")


def get_latest_state(states: DataFrame) -> RunState:
    """Return the latest saved state, or the defaults if it is missing or unreadable."""
    latest = states.orderBy(desc("state_no")).first()
    return RunState.from_json(latest.body if latest else None)


def load_states(states: DataFrame) -> DataFrame:
    """Parse every saved state and apply the defaults.

    Missing keys get their default value. Values of the wrong type become null.
    """
    field_types = dict.fromkeys(DEFAULT_STATE, "variant") | {
        "shards": "map<string, variant>"
    }
    schema = ", ".join(f"{key}: {data_type}" for key, data_type in field_types.items())
    state, keys = col("state"), col("keys")

    def get_or_default(key: str, data_type: str = "string") -> Column:
        saved_value = variant_as_type(state[key], data_type)
        return when(array_contains(keys, key), saved_value).otherwise(
            DEFAULT_STATE[key]
        )

    unknown_keys = sort_array(array_except(keys, lit(list(DEFAULT_STATE))))
    return (
        states.withColumn("state", parse_json_object("body", schema))
        .withColumn(
            "keys",
            flatten_nested_arrays(when(state.isNotNull(), json_object_keys("body"))),
        )
        .select(
            "state_no",
            state.isNotNull().alias("readable"),
            get_or_default("schema_version", "bigint").alias("schema_version"),
            get_or_default("last_run_utc").alias("last_run_utc"),
            get_or_default(CURSOR_KEY).alias("saved_cursor"),
            get_or_default("run_mode_last").alias("run_mode_last"),
            get_or_default("total_rows", "bigint").alias("total_rows"),
            get_or_default("kev_catalog_date").alias("kev_catalog_date"),
            size(flatten_nested_arrays(map_keys(state.shards))).alias("shard_count"),
            pack(unknown_keys).alias("unknown_keys"),
        )
    )


def choose_mode(
    requested_mode: Column, has_data: Column, cursor: Column, oldest_log_time: Column
) -> list[Column]:
    """Return the `run_mode` and `reason` columns, given the oldest timestamp retained in the log.

    A delta run is safe only if the cursor is within the log's retention window. Otherwise changes
    may have expired before being processed, and only a full rebuild recovers them.
    """
    reason = first_true_key(
        {
            "requested": requested_mode != "auto",
            "no_data": ~has_data,
            "no_cursor": ~is_non_empty(cursor),
            "empty_log": oldest_log_time.isNull(),
            "gap": cursor < oldest_log_time,
        },
        otherwise="in_window",
    )
    mode = when(reason == "requested", requested_mode).when(
        reason == "in_window", "delta"
    )
    return [mode.otherwise("full").alias("run_mode"), reason.alias("reason")]


def decide_modes(states: DataFrame, change_log: DataFrame) -> DataFrame:
    """Return the run mode and reason for each combination of saved state and requested mode."""
    oldest_log_time = (
        summarize_log_window(change_log, cursor=None).select("oldest").scalar()
    )
    parsed_states = load_states(states).withColumn("oldest", oldest_log_time)
    decision_cols = choose_mode(
        col("requested"), col("shard_count") > 0, col("saved_cursor"), col("oldest")
    )
    return parsed_states.withColumn("requested", explode(lit(list(MODES)))).select(
        "state_no", "requested", *decision_cols
    )
