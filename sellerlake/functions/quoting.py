"""Quoting helpers for Spark SQL identifiers and string literals."""


def quote_name(name: str) -> str:
    """Quote an identifier, such as a report header, that may contain spaces, dots or special characters."""
    return "`" + name.replace("`", "``") + "`"


def quote_text(text: str) -> str:
    """Escape and quote ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
