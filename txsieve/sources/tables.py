"""Layer tables stored as Parquet directories: read, append, overwrite, CSV export.

Plain Parquet lacks four guarantees a transactional table format gives, and the
writers here restore them for a single writer:

* an append whose column types conflict with the stored table is refused before
  anything is written (new or missing columns are fine and read as NULL);
* a batch appended under a name is in the table once, however often its run is
  started;
* an overwrite writes a complete staged copy first and only then swaps it in, so
  a failed write leaves the old table intact, and a table may be overwritten with
  a result computed from itself;
* the metrics table can be overwritten only by a frame of identical schema.

The swap is two renames through the Hadoop FileSystem API, with run-unique names
for the staged and the set-aside copy. It is not atomic on object stores; readers
use ``read_table``, which falls back to the set-aside copy if it finds the table
between the two renames, and ``recover`` restores it after a stop at that point.
A write only ever deletes the copy it set aside itself.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from txsieve.sources.landing import parse_records
from txsieve.schema import TRANSACTION_COLUMNS

_PREVIOUS = ".__previous"


class SchemaConflict(ValueError):
    """A write whose columns do not fit the stored table."""


def filesystem(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = filesystem(spark, path)
    return bool(fs.exists(p))


def _rename(spark: SparkSession, src: str, dst: str) -> None:
    fs, s = filesystem(spark, src)
    _, d = filesystem(spark, dst)
    if not fs.rename(s, d):
        raise OSError(f"could not rename {src} to {dst}")


def _delete(spark: SparkSession, path: str) -> None:
    fs, p = filesystem(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a scratch folder that the calling job created in this run."""
    _delete(spark, path)


def _previous_copies(spark: SparkSession, path: str) -> list[str]:
    """Copies a swap set aside under ``<path>.__previous-*``, newest first."""
    fs, _ = filesystem(spark, path)
    jvm = spark.sparkContext._jvm
    found = fs.globStatus(jvm.org.apache.hadoop.fs.Path(path + _PREVIOUS + "-*")) or []
    ordered = sorted(found, key=lambda st: st.getModificationTime(), reverse=True)
    return [st.getPath().toString() for st in ordered]


def recover(spark: SparkSession, path: str) -> None:
    """Restore a table left between the two renames of an overwrite."""
    if not exists(spark, path):
        copies = _previous_copies(spark, path)
        if copies:
            _rename(spark, copies[0], path)


def read_table(spark: SparkSession, path: str, merge_schema: bool = True) -> DataFrame:
    """Current contents of a table; batches with different columns are merged by name.

    Batches kept in folders of their own (``append_once``) are part of the table.
    """
    if not exists(spark, path):
        copies = _previous_copies(spark, path)
        if copies:
            path = copies[0]
    reader = spark.read.option("mergeSchema", str(merge_schema).lower())
    return reader.option("recursiveFileLookup", "true").parquet(path)


def stored_schema(spark: SparkSession, path: str) -> StructType | None:
    """Columns of a table, or None when there is no table or only stopped first writes."""
    if not exists(spark, path) and not _previous_copies(spark, path):
        return None
    if exists(spark, path) and not _visible(spark, path):
        return None
    return read_table(spark, path).schema


def _visible(spark: SparkSession, path: str) -> bool:
    """Whether a folder holds anything that readers don't ignore."""
    fs, root = filesystem(spark, path)
    return any(not s.getPath().getName().startswith(("_", ".")) for s in fs.listStatus(root))


def check_append(stored: StructType | None, incoming: StructType) -> None:
    """Refuse a batch that changes the type of a stored column."""
    if stored is None:
        return
    types = {f.name: f.dataType for f in stored.fields}
    for f in incoming.fields:
        if f.name in types and types[f.name] != f.dataType:
            raise SchemaConflict(
                f"column {f.name} is {types[f.name].simpleString()} in the table "
                f"but {f.dataType.simpleString()} in the batch"
            )


def append(df: DataFrame, path: str) -> None:
    """Append a batch. New columns extend the schema; a type change is refused.

    The check runs before any file is written; Spark's commit protocol makes the
    write itself all or nothing.
    """
    spark = df.sparkSession
    recover(spark, path)
    check_append(stored_schema(spark, path), df.schema)
    df.write.mode("append").parquet(path)


def batch_folder(path: str, batch: str) -> str:
    """Where ``append_once`` keeps the rows of ``batch``."""
    return f"{path}/batch-{batch}"


def append_once(df: DataFrame, path: str, batch: str) -> bool:
    """Append a batch under a name of its own; a second append of that name adds nothing.

    The rows are written to a folder that readers ignore and become visible, all at
    once, by one rename. So a run that was stopped, or wrongly taken for failed, can
    be started again: a stopped write was never visible, and a finished one is found
    by its name. Files of earlier batches aren't touched. Returns whether rows were
    appended.
    """
    spark = df.sparkSession
    recover(spark, path)
    target = batch_folder(path, batch)
    if exists(spark, target):
        return False
    check_append(stored_schema(spark, path), df.schema)
    staging = f"{path}/_staging-{uuid.uuid4().hex[:12]}"
    df.write.mode("errorifexists").parquet(staging)
    _rename(spark, staging, target)
    return True


def overwrite(df: DataFrame, path: str) -> None:
    """Replace the rows and schema of a table, keeping the old one until the new is complete."""
    staging = f"{path}.__staging-{uuid.uuid4().hex[:12]}"
    recover(df.sparkSession, path)
    df.write.mode("errorifexists").parquet(staging)
    _swap_in(df.sparkSession, staging, path)


def _swap_in(spark: SparkSession, staging: str, path: str) -> None:
    """Put a completely written folder in a table's place."""
    recover(spark, path)
    previous = f"{path}{_PREVIOUS}-{uuid.uuid4().hex[:12]}"
    had_table = exists(spark, path)
    if had_table:
        _rename(spark, path, previous)
    _rename(spark, staging, path)
    if had_table:
        _delete(spark, previous)


_DECIDED = "_decided-"


def overwrite_together(changed: dict[str, DataFrame], root: str) -> None:
    """Replace several tables under ``root``, given by name, all or none.

    All new tables are written to one folder first, and one rename of it decides that
    they replace the old ones. A run stopped before that has changed nothing; one stopped
    after it is completed by ``finish_overwrites``.
    """
    if not changed:
        return
    spark = next(iter(changed.values())).sparkSession
    run_id = uuid.uuid4().hex[:12]
    staging, decided = f"{root}/_staging-{run_id}", f"{root}/{_DECIDED}{run_id}"
    for name, df in changed.items():
        df.write.mode("errorifexists").parquet(f"{staging}/{name}")
    _rename(spark, staging, decided)
    finish_overwrites(spark, root)
    _delete(spark, decided)


def finish_overwrites(spark: SparkSession, root: str) -> None:
    """Swap in the tables that a stopped ``overwrite_together`` had decided on but not yet replaced."""
    fs, _ = filesystem(spark, root)
    for folder in fs.globStatus(spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{root}/{_DECIDED}*")) or []:
        for table in fs.listStatus(folder.getPath()):
            _swap_in(spark, table.getPath().toString(), f"{root}/{table.getPath().getName()}")


def _plain(schema: StructType) -> list[tuple[str, str]]:
    return [(f.name, f.dataType.simpleString()) for f in schema.fields]


def overwrite_enforcing_schema(df: DataFrame, path: str) -> None:
    """Overwrite only with a frame whose column names and types equal the stored ones."""
    stored = stored_schema(df.sparkSession, path)
    if stored is not None and _plain(stored) != _plain(df.schema):
        raise SchemaConflict(
            f"frame schema {df.schema.simpleString()} differs from table schema {stored.simpleString()}"
        )
    overwrite(df, path)


# --- CSV ------------------------------------------------------------------------------

# Writer options that keep text exactly: doubled quotes for quotes inside a field, and
# no trimming of leading or trailing spaces (the CSV writer trims them by default).
CSV_WRITE_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


_NO_SEPARATOR = "\u0001\u0002\u0001"


def write_csv(df: DataFrame, path: str) -> None:
    """Write UTF-8 CSV files, one header each, that ``read_csv_strict`` reads back unchanged."""
    df.write.mode("errorifexists").options(**CSV_WRITE_OPTIONS).csv(path)


def read_csv_strict(spark: SparkSession, path: str) -> DataFrame:
    """Read CSV files as one load of transaction records; any malformed record fails the read.

    Files are read line by line, so large files split across tasks. The first line of
    each file is its header, whatever it says; blank lines are skipped. A separator
    that no line holds keeps each line whole, and ``parse_records`` takes it apart.
    """
    lines = (
        spark.read.schema("line string")
        .options(header="true", sep=_NO_SEPARATOR, quote="")
        .csv(path)
        .withColumn("file_name", F.col("_metadata.file_path"))
    )
    parsed = parse_records(lines)
    guard = F.when(
        F.col("_malformed"),
        F.raise_error(F.concat(F.lit("malformed CSV record in "), F.col("file_name"))),
    ).isNull()
    return parsed.where(guard).select(*TRANSACTION_COLUMNS)
