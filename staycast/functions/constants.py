"""Array and map literals sent to the JVM in a single call, regardless of size."""

import json
from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit, map_from_arrays


def constant_array(values: Iterable, element_type: str) -> Column:
    """Build an array expression that Catalyst constant-folds into a single literal."""
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")


def constant_map(entries: Mapping, key_type: str, value_type: str) -> Column:
    """Build a map expression that Catalyst constant-folds into a single literal."""
    return map_from_arrays(
        constant_array(entries, key_type), constant_array(entries.values(), value_type)
    )
