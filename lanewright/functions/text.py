"""Helpers for rendering email templates."""

from pyspark.sql import Column
from pyspark.sql.functions import lit, replace

# The ampersand must come first to avoid double-escaping the other entities.
HTML_ENTITIES = (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;"))


def escape_html(text: Column) -> Column:
    """Escape text for use between HTML tags."""
    for character, entity in HTML_ENTITIES:
        text = replace(text, lit(character), lit(entity))
    return text


def fill_template(template: str, placeholder: str, value: Column) -> Column:
    """Replace every literal ``placeholder`` in ``template``, leaving other braces unchanged."""
    return replace(lit(template), lit(placeholder), value)
