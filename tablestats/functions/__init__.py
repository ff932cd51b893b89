"""Column expressions shared by the operators; all of them run inside the JVM."""

from tablestats.functions.design import (
    DESIGN_TERMS,
    RESPONSE,
    WEEKDAY_LEVELS,
    design_columns,
    screen_condition,
)
from tablestats.functions.keys import composite_key, route_key, route_key_from_text
from tablestats.functions.lines import (
    field_at,
    fields,
    first_field,
    integer_field_ok,
    is_header,
    malformed_reason,
    replace_missing_fields,
    typed_fields,
)

__all__ = [
    "DESIGN_TERMS", "RESPONSE", "WEEKDAY_LEVELS", "composite_key", "design_columns",
    "field_at", "fields", "first_field", "integer_field_ok", "is_header",
    "malformed_reason", "replace_missing_fields", "route_key", "route_key_from_text",
    "screen_condition", "typed_fields",
]
