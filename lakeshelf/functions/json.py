"""JSON text columns: path lookups and typed parsing.

Path lookups use ``get_json_object``: keys are case-sensitive, and a missing
key, a JSON null, broken text or a NULL input all give NULL.  Parsing to a
struct uses ``from_json`` with a schema inferred from one sample document.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A sample customer profile; its inferred schema is the profile structure
# (schema_of_json sorts fields by name).
PROFILE_SAMPLE = (
    '{"first_name":"Ada","last_name":"Reader","gender":"Female",'
    '"address":{"street":"1 Main St","city":"Springfield","country":"France"}}'
)


def json_path(text: Column | str, path: str) -> Column:
    """The value at ``path`` (``a.b.c``) in JSON text, as a string."""
    return F.get_json_object(F.col(text) if isinstance(text, str) else text, "$." + path)


def is_json(text: Column | str) -> Column:
    """True when the text is one complete JSON value (NULL or broken text gives false)."""
    col = F.col(text) if isinstance(text, str) else text
    return F.get_json_object(col, "$").isNotNull()


def profile_struct(text: Column | str, sample: str = PROFILE_SAMPLE) -> Column:
    """JSON text parsed into the structure of ``sample``; NULL for NULL or broken text.

    ``from_json`` keeps the fields it read before a parse error (a profile cut
    off inside ``address`` still yields its names), so broken text is
    detected separately and gives a NULL struct, making every field NULL.
    """
    col = F.col(text) if isinstance(text, str) else text
    return F.when(is_json(col), F.from_json(col, F.schema_of_json(F.lit(sample))))
