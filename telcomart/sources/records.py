"""Records of large delimited text files whose quoted fields hold line breaks.

A file is read line by line, in as many tasks as it has blocks. Whether a line
begins a record depends on the quotes before it: with an odd number, the line
continues a quoted field. So every block's quotes are counted first. One row
per block then tells each task whether its block begins inside quotes, and
which record it begins with; only records that cross a block's edge are put
together in a second step. Rows and numbers are the same however a file is cut.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from telcomart.session import checkpoint_dir

QUOTE = '"'


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[tuple, pa.Array]]:
    """(file, start) and lines of every stretch of one block in a batch."""
    for batch in batches:
        files, starts = batch["file"], batch["start"]
        if not len(batch):
            continue
        same = pc.and_(pc.equal(files[1:], files[:-1]), pc.equal(starts[1:], starts[:-1]))
        cuts = np.flatnonzero(~same.to_numpy(zero_copy_only=False)) + 1
        for a, b in zip([0, *cuts], [*cuts, len(batch)]):
            yield (files[a].as_py(), starts[a].as_py()), batch["value"][a:b]


def _quotes_before(lines: pa.Array) -> tuple[np.ndarray, int]:
    """Quotes before each line of a stretch, and in all of it."""
    counts = np.cumsum(pc.count_substring(lines, QUOTE).to_numpy(zero_copy_only=False))
    return np.concatenate([[0], counts[:-1]]), int(counts[-1])


def _blank(lines: pa.Array) -> np.ndarray:
    return pc.is_in(lines, pa.array(["", "\r"])).to_numpy(zero_copy_only=False)


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per block: its quotes, and the records that begin in it if it does not
    begin inside quotes, and if it does."""
    counted = []
    for block, stretches in groupby(_blocks(batches), key=lambda b: b[0]):
        quotes, outside, inside = 0, 0, 0
        for _, lines in stretches:
            before, more = _quotes_before(lines)
            odd = (before + quotes) % 2 == 1
            filled = ~_blank(lines)
            outside, inside, quotes = outside + (filled & ~odd).sum(), inside + (filled & odd).sum(), quotes + more
        counted.append((*block, quotes, int(outside), int(inside)))
    columns = list(zip(*counted)) or [[]] * 5
    types = [pa.string(), *[pa.int64()] * 4]
    names = ["file", "start", "quotes", "outside", "inside"]
    yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)


def _assembler(begins: dict[tuple, tuple[bool, int]]):
    """Turns lines into records; ``begins`` tells for every block whether it
    begins inside quotes, and the number of the first record after that.

    A record that crosses the block's edge comes out in ``broken`` pieces."""

    def rows(block: tuple, number: int, records, broken: bool = False) -> pa.RecordBatch:
        n = len(records)
        return pa.RecordBatch.from_pydict(
            {
                "file": pa.array([block[0]] * n, pa.string()),
                "start": pa.array([block[1]] * n, pa.int64()),
                "number": pa.array(np.arange(number, number + n)),
                "record": pa.array(records, pa.string()),
                "broken": pa.array([broken] * n, pa.bool_()),
            }
        )

    def assemble(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block, stretches in groupby(_blocks(batches), key=lambda b: b[0]):
            continues, number = begins[block]
            held = [] if continues else None  # lines of a record that has not ended yet
            quotes = int(continues)
            for _, lines in stretches:
                before, more = _quotes_before(lines)
                odd = [*((before + quotes) % 2 == 1), (quotes + more) % 2 == 1]
                quotes += more
                if not any(odd):  # every line is a record
                    whole = lines.filter(pa.array(~_blank(lines)))
                    yield rows(block, number, whole)
                    number += len(whole)
                    continue
                done = []
                for line, goes_on in zip(lines.to_pylist(), odd[1:]):
                    if held is None:
                        if line in ("", "\r"):
                            continue
                        held = []
                    held.append(line)
                    if goes_on:
                        continue
                    if continues:
                        yield rows(block, number - 1, ["\n".join(held)], True)
                        continues = False
                    else:
                        done.append("\n".join(held))
                    held = None
                yield rows(block, number, done)
                number += len(done)
            if held is not None:
                yield rows(block, number - continues, ["\n".join(held)], True)

    return assemble


def read_records(spark: SparkSession, paths: Sequence[str]) -> DataFrame:
    """Every record of the files as text: ``file``, its ``number`` in the file
    (from 1, the header included) and the ``record`` itself.

    Line breaks inside quotes are kept as they are; empty lines outside are no
    records. A quote that is never closed ends with its file."""
    checkpoint_dir(spark)
    lines = (
        spark.read.option("lineSep", "\n")
        .text(list(paths))
        .select("value", F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"))
        .checkpoint()  # how files are cut can change between two reads
    )
    layout = "file string, start bigint, quotes bigint, outside bigint, inside bigint"
    begins, file, inside, number = {}, None, False, 1
    # One row for each block.
    for block in sorted(map(tuple, lines.mapInArrow(_count, layout).collect())):
        if block[0] != file:
            file, inside, number = block[0], False, 1
        begins[block[:2]] = (inside, number)
        number += block[4] if inside else block[3]
        inside ^= block[2] % 2 == 1
    rows = lines.mapInArrow(_assembler(begins), "file string, start bigint, number bigint, record string, broken boolean")
    whole = rows.where(~F.col("broken")).select("file", "number", "record")
    if any(inside for inside, _ in begins.values()) or inside:
        pieces = F.transform(F.sort_array(F.collect_list(F.struct("start", "record"))), lambda p: p.record)
        joined = rows.where("broken").groupBy("file", "number").agg(F.array_join(pieces, "\n").alias("record"))
        whole = whole.unionByName(joined)
    return whole.withColumn("record", F.regexp_replace("record", "\r$", ""))
