"""Reusable DataFrame operators."""

from millrace.operators.asof import latest_before
from millrace.operators.catalog import (
    append_rows,
    create_table,
    describe_columns,
    drop_table,
    list_tables,
    refresh,
    register_external_text,
    rename_column,
    rename_table,
    save_table,
)
from millrace.operators.graph import (
    connected_components,
    distances_from,
    link_components,
    two_sided_rank,
)
from millrace.operators.lists import joined_lists
from millrace.operators.merge import latest_per_key, upsert_latest
from millrace.operators.rows import (
    broadcast_if_small,
    distinct_by_key,
    numbered,
    top_k,
    top_k_per_group,
)
from millrace.operators.sessions import session_starts, sessionize
from millrace.operators.sketch import approx_distinct, approx_quantiles, heavy_hitters

__all__ = [
    "append_rows", "approx_distinct", "approx_quantiles", "broadcast_if_small",
    "connected_components", "create_table", "describe_columns", "distances_from",
    "distinct_by_key", "drop_table", "heavy_hitters", "joined_lists", "latest_before", "latest_per_key", "link_components", "list_tables",
    "numbered", "refresh", "register_external_text", "rename_column", "rename_table",
    "save_table", "session_starts", "sessionize", "top_k", "top_k_per_group", "two_sided_rank",
    "upsert_latest",
]
