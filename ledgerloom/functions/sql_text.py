"""Helpers for safely building SQL expressions and statements as strings."""

import json
from typing import Any


def quote_name(name: str) -> str:
    """Escape and quote a SQL identifier."""
    return "`" + name.replace("`", "``") + "`"


def quote_literal(text: str) -> str:
    """Escape and quote a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def complex_literal(value: Any, data_type: str) -> str:
    """Encode nested lists and dicts as one SQL expression that the optimizer constant-folds."""
    return f"from_json({quote_literal(json.dumps(value, default=str))}, {quote_literal(data_type)})"


def let(name: str, value: str, body: str) -> str:
    """Build SQL that evaluates ``value`` once and binds it to ``name`` within ``body``."""
    return f"transform(array({value}), {name} -> {body})[0]"
