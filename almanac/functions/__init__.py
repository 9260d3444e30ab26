"""Column-expression helpers shared by the operators."""

from almanac.functions.parse import (
    finite_or_null,
    is_finite,
    strict_double,
    strict_year,
    trim_ws,
)
