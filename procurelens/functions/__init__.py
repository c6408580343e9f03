"""Column expressions shared by the operators."""

from procurelens.functions.rounding import round_exact, round_money
from procurelens.functions.text import strip_whitespace, title_case

__all__ = ["round_exact", "round_money", "strip_whitespace", "title_case"]
