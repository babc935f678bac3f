"""Writing staged tables and marts."""

from docmarts.sinks.tables import (
    table_exists,
    replace_table,
    append_table,
    append_new_keys,
    Layout,
    LOAD_ID,
    new_load_id,
)
from docmarts.sinks.jdbc import jdbc_frame, deliver_jdbc

__all__ = ["table_exists", "replace_table", "append_table", "append_new_keys", "Layout", "LOAD_ID", "new_load_id",
           "jdbc_frame", "deliver_jdbc"]
