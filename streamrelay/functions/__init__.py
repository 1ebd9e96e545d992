"""Column expressions shared by the operators; all run inside the JVM."""

from streamrelay.functions.text import (
    is_not_blank,
    java_trim,
    normalize_enum,
)
from streamrelay.functions.numbers import integer_from_variant
from streamrelay.functions.topics import is_valid_topic

__all__ = [
    "is_not_blank",
    "java_trim",
    "normalize_enum",
    "integer_from_variant",
    "is_valid_topic",
]
