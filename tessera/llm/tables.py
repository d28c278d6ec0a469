"""Tables of a job in the folders that the cluster shares, and per-text computations."""

from __future__ import annotations

import functools
from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType, _parse_datatype_string

from tessera.llm.texts import Texts, blocks
from tessera.session import work_dir


def stored(frame: DataFrame, job: str) -> DataFrame:
    """Write a frame once to the shared work folder and read it from there.

    Later jobs then neither repeat the work nor depend on executors that may be lost.
    """
    path = work_dir(frame.sparkSession, job)
    frame.write.parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def hashed_sample(frame: DataFrame, key: str, most: int) -> DataFrame:
    """``most`` rows of smallest hashed ``key``, all rows if there are fewer; ties go by the other columns.

    Only rows with hashes below a bound that lets about twice as many through are sorted, so the task
    that picks the rows gets no more of them from a large table than from a small one.  Where few
    keys hold most rows, the sample can be smaller.
    """
    rows = frame.count()
    share = F.pmod(F.xxhash64(key, F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    near = frame if rows <= 4 * most else frame.where(share < 2 * most / rows)
    return near.orderBy(share, *frame.columns).limit(most)


def free_name(frame: DataFrame, name: str) -> str:
    """``name``, with underscores in front until no column of the frame has it, whatever the case."""
    taken = {c.lower() for c in frame.columns}
    while name.lower() in taken:
        name = f"_{name}"
    return name


def carries_other_columns(*inputs: str) -> Callable:
    """Let an operator carry columns of any name beside those it reads from its first argument.

    Inside the operator the others have neutral names, so they never meet its own.  In the result
    they have their names back; one that is called like an added column gets underscores in front.
    """
    def wrap(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @functools.wraps(operator)
        def run(frame: DataFrame, *args, **options) -> DataFrame:
            names = frame.columns
            read = {i if i in names else next((n for n in names if n.lower() == i), i) for i in inputs}
            others = {f"other_column_{i}": name for i, name in enumerate(names) if name not in read}
            if not others:
                return operator(frame, *args, **options)
            found = operator(frame.toDF(*(f"other_column_{i}" if n not in read else n for i, n in enumerate(names))),
                             *args, **options)
            taken = {c.lower() for c in found.columns if c not in others} | {n.lower() for n in others.values()}
            added = {c.lower() for c in found.columns if c not in others}
            back = []
            for column in found.columns:
                name = others.get(column, column)
                if column in others and name.lower() in added:
                    while name.lower() in taken:
                        name = f"_{name}"
                    taken.add(name.lower())
                back.append(name)
            return found.toDF(*back)
        return run
    return wrap


def per_text(frame: DataFrame, text: str, schema: str,
             compute: Callable[[Texts], list]) -> DataFrame:
    """Replace column ``text`` by the columns of ``schema``, computed block by block.

    ``compute`` gets a block of texts and returns one array per new column; the other
    columns of the frame stay as they are.
    """
    keys = [f for f in frame.schema.fields if f.name != text]
    added: list[StructField] = _parse_datatype_string(schema).fields
    names = [f.name for f in (*keys, *added)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rest = [batch.column(i) for i, name in enumerate(batch.schema.names) if name != text]
            for block in blocks(batch.column(batch.schema.names.index(text))):
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(block.first, len(block)) for c in rest), *(c if isinstance(c, pa.Array) else pa.array(c) for c in compute(block))], names)

    return frame.mapInArrow(run, StructType([*keys, *added]))
