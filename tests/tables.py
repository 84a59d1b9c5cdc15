"""Build small line tables in a folder, the way the jobs expect to read them."""

from __future__ import annotations

import os


def line_rows(files: dict[str, list[str]]):
    """``(path, offset, value)`` rows: offsets are UTF-8 byte positions."""
    rows = []
    for path, lines in files.items():
        offset = 0
        for line in lines:
            rows.append((path, offset, line))
            offset += len(line.encode("utf-8")) + 1
    return rows


def write_line_table(spark, folder: str, name: str, files: dict[str, list[str]]) -> None:
    df = spark.createDataFrame(line_rows(files), "path string, offset bigint, value string")
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"{name}.parquet"))
