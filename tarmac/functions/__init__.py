"""Column expressions shared by the operators; all run inside Spark's codegen."""

from tarmac.functions.columns import (
    causes_recorded,
    city_name,
    decimal_text_to_double,
    link_weight,
    node_label,
    node_size,
    not_nan,
)

__all__ = [
    "causes_recorded",
    "city_name",
    "decimal_text_to_double",
    "link_weight",
    "node_label",
    "node_size",
    "not_nan",
]
