"""Fields of JSON texts whose structure nobody declared."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Distinct fields that a task counts before it passes them on.
_COUNTED = 100_000


def _type(value: object) -> str:
    if value is None:
        return "null"
    return {tuple: "object", list: "array", str: "string", float: "number", bool: "boolean"}[type(value)]


def _no_number(text: str) -> None:
    raise ValueError(f"{text} is not JSON")


def fields_of(text: str) -> set[tuple[str, str]]:
    """Path and type of every value in a JSON object; nothing for any other text, or one nested too deep to be parsed."""
    try:
        # objects become tuples of (name, value), so that a repeated name keeps all its values
        body = json.loads(text, object_pairs_hook=tuple, parse_int=float, parse_constant=_no_number)
    except (ValueError, RecursionError):
        return set()
    found, todo = set(), list(body) if isinstance(body, tuple) else []
    while todo:
        path, value = todo.pop()
        found.add((path, _type(value)))
        if isinstance(value, tuple):
            todo += [(f"{path}.{name}", inner) for name, inner in value]
        elif isinstance(value, list):
            todo += [(f"{path}[]", inner) for inner in value]
    return found


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    seen: Counter[tuple[str, str]] = Counter()

    def counted() -> pa.RecordBatch:
        # half a surrogate pair, which JSON can escape, has no form in UTF-8
        paths = [path.encode("utf-8", "replace").decode() for path, _ in seen]
        return pa.RecordBatch.from_arrays([pa.array(paths, pa.string()), pa.array([t for _, t in seen], pa.string()), pa.array(list(seen.values()), pa.int64())],
                                          names=["path", "type", "documents"])

    for batch in batches:
        for text in batch.column(0):
            seen.update(fields_of(text.as_py() or ""))
            if len(seen) > _COUNTED:
                yield counted()
                seen.clear()
    yield counted()


def count_fields(docs: DataFrame, column: str) -> DataFrame:
    """``path, type, documents`` for the JSON objects in ``column``, one row of ``docs`` for each document.

    Fields of an inner object are named ``object.field`` and elements of an array ``array[]``. Each document counts
    once for a path and type. Counting starts where the texts are read, so only one row for each field and task moves.
    """
    counts = docs.select(column).mapInArrow(_count, "path string, type string, documents long")
    return counts.groupBy("path", "type").agg(F.sum("documents").alias("documents"))
