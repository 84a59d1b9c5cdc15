"""Run a caller's own Python logic over DataFrame rows.

These are the entry points for logic Spark's built-in functions cannot
express. Each ships the caller's function to the tasks and moves data in
Arrow batches, never one pickled row at a time; the function itself still
runs in Python, so prefer built-in column expressions where they exist.

* :func:`map_values` - a one-value function applied to every row.
* :func:`fold_by_key` - an associative, commutative two-value function
  folded per key, first inside each task and then across tasks.
* :func:`flat_map_rows` - a mapper with per-task setup emitting 0..n rows per
  input row.
* :func:`reduce_groups` - a reducer that sees one key and all its values, with
  an optional combiner that pre-reduces inside each task.
* :func:`filter_rows` - a row predicate.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import sys

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructType

# Ship this package's code with the functions that use it, so the Python
# workers need not have it installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__.split(".")[0]])


# Keys whose partial results a task keeps in memory at once.
MAX_HELD_KEYS = 100_000


def map_values(df: DataFrame, column: str, fn: Callable, return_type: DataType | str,
               name: str = "result") -> DataFrame:
    """Add ``name`` = ``fn(value)`` for every row; null values give null."""

    type_name = return_type if isinstance(return_type, str) else return_type.simpleString()
    result_type = _arrow_schema(_as_struct(df, f"result {type_name}")).field(0).type

    @F.arrow_udf(return_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array([None if v is None else fn(v) for v in values.to_pylist()], result_type)

    return df.withColumn(name, apply(F.col(column)))


def fold_by_key(df: DataFrame, key: str, value: str, fn: Callable, value_type: str,
                name: str = "total") -> DataFrame:
    """Fold ``fn`` over the values of each key: ``key, name``.

    ``fn`` must be associative and commutative. Every task first folds its
    own rows per key, so a key's values never travel one by one; the partial
    results are then folded per key, streamed to the final fold in batches. A
    task holds at most ``MAX_HELD_KEYS`` keys and hands on its partial results
    when there are more. Null values are skipped; a key with no other has a
    null total.
    """
    partial_schema = f"`{key}` {df.schema[key].dataType.simpleString()}, `{name}` {value_type}"

    arrow_partial = _arrow_schema(_as_struct(df, partial_schema))

    def fold_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        acc: dict = {}
        for batch in batches:
            for k, v in zip(*(column.to_pylist() for column in batch.columns)):
                held = acc.get(k)
                acc[k] = v if held is None else held if v is None else fn(held, v)
            if len(acc) > MAX_HELD_KEYS:
                yield _pairs(acc, arrow_partial)
                acc = {}
        if acc:
            yield _pairs(acc, arrow_partial)

    partials = df.select(key, value).mapInArrow(fold_task, partial_schema)

    def fold_key(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for v in batch.column(name).to_pylist():
                total = v if total is None else total if v is None else fn(total, v)
        yield pa.RecordBatch.from_pydict({key: [keys[0].as_py()], name: [total]},
                                         schema=arrow_partial)

    return partials.groupBy(key).applyInArrow(fold_key, partials.schema)


def flat_map_rows(df: DataFrame, setup: Callable[[], object],
                  fn: Callable[[object, dict], Iterable[tuple]],
                  schema: StructType | str) -> DataFrame:
    """Run ``fn(context, row)`` on every row; it returns zero or more rows.

    ``setup()`` runs once per task, before its first row, and its result is
    passed to every call (a lookup table, a compiled pattern, a model).
    Output rows are tuples in ``schema`` order.
    """
    out_schema = _as_struct(df, schema)
    arrow_out = _arrow_schema(out_schema)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        context = setup()
        for batch in batches:
            yield _batch([tuple(r) for row in batch.to_pylist() for r in fn(context, row)], arrow_out)

    return df.mapInArrow(run, out_schema)


def reduce_groups(df: DataFrame, key: str, value: str,
                  reducer: Callable[[object, Iterator], Iterable[tuple]],
                  schema: StructType | str,
                  combiner: Callable[[object, Iterator], object] | None = None) -> DataFrame:
    """Hand each key with all of its values to ``reducer(key, values)``.

    ``values`` is an iterator that streams the key's values in Arrow batches,
    so a key with very many values is never held in memory at once. When a
    ``combiner(key, values) -> value`` is given (as for a sum), every task
    first combines its own values per key, which also splits a hot key's work
    across all tasks. A task holds at most ``MAX_HELD_KEYS`` keys and hands on
    its combined values when there are more.
    """
    out_schema = _as_struct(df, schema)
    pairs = df.select(key, value)
    if combiner is not None:
        pair_schema = pairs.schema
        arrow_pairs = _arrow_schema(pair_schema)

        def combine_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            held: dict = {}
            for batch in batches:
                grouped: dict = {}
                for k, v in zip(*(column.to_pylist() for column in batch.columns)):
                    grouped.setdefault(k, [held[k]] if k in held else []).append(v)
                for k, vs in grouped.items():
                    held[k] = combiner(k, iter(vs)) if len(vs) > 1 else vs[0]
                if len(held) > MAX_HELD_KEYS:
                    yield _pairs(held, arrow_pairs)
                    held = {}
            if held:
                yield _pairs(held, arrow_pairs)

        pairs = pairs.mapInArrow(combine_task, pair_schema)

    arrow_out = _arrow_schema(out_schema)

    def reduce_key(keys: tuple, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values = (v for batch in batches for v in batch.column(value).to_pylist())
        yield _batch(list(reducer(keys[0].as_py(), values)), arrow_out)

    return pairs.groupBy(key).applyInArrow(reduce_key, out_schema)


def filter_rows(df: DataFrame, predicate: Callable[[dict], bool],
                columns: list[str] | None = None) -> DataFrame:
    """Keep the rows for which ``predicate(row)`` is true; rows are unchanged.

    ``row`` is a dict of the named ``columns`` (all columns by default).
    """
    columns = columns or df.columns

    @F.arrow_udf("boolean")
    def keep(rows: pa.Array) -> pa.Array:
        return pa.array([bool(predicate(r)) for r in rows.to_pylist()], pa.bool_())

    return df.filter(keep(F.struct(*[F.col(c) for c in columns])))


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows) if rows else ([] for _ in schema)
    return pa.RecordBatch.from_arrays(
        [pa.array(c, type=f.type) for c, f in zip(columns, schema)], schema=schema)


def _pairs(values: dict, schema: pa.Schema) -> pa.RecordBatch:
    return _batch(list(values.items()), schema)


def _as_struct(df: DataFrame, schema: StructType | str) -> StructType:
    if isinstance(schema, StructType):
        return schema
    return df.sparkSession.createDataFrame([], schema).schema


def _arrow_schema(schema: StructType) -> pa.Schema:
    from pyspark.sql.pandas.types import to_arrow_schema

    return to_arrow_schema(schema)
