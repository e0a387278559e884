"""Text helpers."""

from collections.abc import Collection

from pyspark.sql import Column
from pyspark.sql.functions import expr


def to_sql_literals(*values: str) -> str:
    """Format values as comma-separated SQL string literals.

    Braces are escaped too, because Spark substitutes ``${...}`` even inside a literal.
    """
    escapes = str.maketrans({"\\": "\\\\", "'": "\\'", "{": "\\{"})
    return ", ".join(f"'{value.translate(escapes)}'" for value in values)


def is_one_of(text: str, values: Collection[str]) -> Column:
    """Check whether text is in ``values``, which may be empty or have hundreds of entries."""
    return expr(f"{text} IN ({to_sql_literals(*values)})" if values else "false")


def normalized_name_key(name: str) -> Column:
    """Build a matching key by trimming, NFC-normalizing and lowercasing a name.

    Spark has no Unicode normalization function, but it bundles ICU, which keeps this in the JVM.
    """
    normalized = (
        f"java_method('com.ibm.icu.text.Normalizer', 'compose', trim({name}), false)"
    )
    return expr(f"CASE WHEN {name} IS NOT NULL THEN lower({normalized}) END")
