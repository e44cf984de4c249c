"""Column expressions shared by the operators; all run inside the JVM."""

from clicktrail.functions.fields import (
    absent_text,
    id_list,
    is_strict_long,
    percent_text,
    strict_long,
)

__all__ = ["absent_text", "id_list", "is_strict_long", "percent_text", "strict_long"]
