"""Reading and writing the stored tables.

A table lives at ``{root}/{name}.parquet``: either plain Parquet (a file or folder landed by
another system) or a folder that this module writes. Written bar and indicator tables are
partitioned by the year of ``date`` and sorted by symbol and date inside each file, so
date-range reads prune whole folders and one symbol's rows sit together in row groups.

Files are never changed once written. Each write adds a folder and then, by one rename, a
version file that lists the folders the table now consists of. A change to some years leaves the
folders of the others listed as they are. A reader keeps the version it began with; a stop
leaves the old version, and a rerun writes anew. Rows that a change sets aside are written with
the others and become readable with them, as a table of their own. One writer at a time is supported: a second one
fails when it finishes. Folders that no version needs any more are listed by ``unused_folders``.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Iterable

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pricebars.schemas import INPUT_TABLES, REQUIRED, STORED_TABLES

YEAR = "year"
_YEAR_PARTITIONED = {"raw_prices", "technical_indicators", "watchlist_alerts", "bar_versions"}
_VERSIONS = "_versions"
ASIDE = "set_aside"


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def exists(spark: SparkSession, root: str, name: str) -> bool:
    fs, p = _fs(spark, table_path(root, name))
    return bool(fs.exists(p))


def _version(spark: SparkSession, path: str) -> tuple[int, list[dict]]:
    """The newest version's number and folders, each with its ``path`` and ``year`` (null when it
    may hold any). Plain Parquet is version 0, an absent table version -1."""
    fs, p = _fs(spark, path)
    _, versions = _fs(spark, f"{path}/{_VERSIONS}")
    if not fs.exists(versions):
        return (0, [{"path": path, "year": None}]) if fs.exists(p) else (-1, [])
    found = [f.getPath() for f in fs.listStatus(versions) if f.getPath().getName().isdigit()]
    if not found:
        return -1, []
    newest = max(found, key=lambda f: int(f.getName()))
    lines = spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream := fs.open(newest), "UTF-8").splitlines()
    stream.close()
    folders = [json.loads(line) for line in lines]
    for f in folders:
        f["path"] = f["path"] if ":/" in f["path"] or f["path"].startswith("/") else f"{path}/{f['path']}"
    return int(newest.getName()), folders


def _commit(spark: SparkSession, path: str, version: int, folders: list[dict]) -> None:
    """Make ``folders`` the content of the version after ``version``."""
    fs, target = _fs(spark, f"{path}/{_VERSIONS}/{version + 1}")
    _, staged = _fs(spark, f"{path}/{_VERSIONS}/_{uuid.uuid4().hex[:12]}")
    lines = [json.dumps(f | {"path": f["path"].removeprefix(f"{path}/")}) for f in folders]
    out = fs.create(staged)
    out.write(bytearray("\n".join(lines).encode()))
    out.close()
    if fs.exists(target) or not fs.rename(staged, target):
        raise RuntimeError(f"{path} was changed by another writer")


def _read_folders(spark: SparkSession, path: str, name: str, folders: list[dict]) -> DataFrame:
    """Rows of some folders, with the declared columns and types where there are any."""
    schema = INPUT_TABLES.get(name)
    own = [f["path"] for f in folders if f["path"].startswith(f"{path}/")]
    frames = [spark.read.parquet(*own)] if own else []
    frames += [spark.read.parquet(f["path"]) for f in folders if f["path"] not in own]
    if not frames and schema is None:
        raise ValueError(f"{path} has no rows and no declared columns")
    if schema is not None:
        frames = [f.select(*[F.col(c.name).cast(c.dataType).alias(c.name) for c in schema.fields]) for f in frames]
    out = frames[0] if frames else spark.createDataFrame([], schema)
    for more in frames[1:]:
        out = out.unionByName(more)
    return out


def read_table(spark: SparkSession, root: str, name: str, since=None, set_aside: bool = False) -> DataFrame:
    """Load a table with its declared column order and types.

    ``since`` (a date) leaves out the folders of years before it. ``set_aside`` reads the rows that
    changes of the table have set aside.
    """
    path = table_path(root, name)
    version, folders = _version(spark, path) if name in STORED_TABLES else (0, [{"path": path, "year": None}])
    if version < 0:
        raise FileNotFoundError(path)
    folders = [f for f in folders if f.get(ASIDE, False) == set_aside]
    if since is not None:
        folders = [f for f in folders if f["year"] is None or f["year"] >= since.year]
    return _read_folders(spark, path, name, folders)


def unused_folders(spark: SparkSession, root: str, name: str) -> list[str]:
    """Folders of a table that its newest version doesn't need. They can be deleted once no
    reader is at work on an older version; the library itself deletes none."""
    path = table_path(root, name)
    version, folders = _version(spark, path)
    used = {f["path"] for f in folders}
    if version < 1:
        return []
    found = [f"{path}/{d}/{part}" for d in _subfolders(spark, path) if not d.startswith("_")
             for part in _subfolders(spark, f"{path}/{d}")]
    return sorted(f for f in found if not any(u == f or u.startswith(f"{f}/") for u in used))


TOUCHED = "_touched"


def conform(df: DataFrame, name: str) -> DataFrame:
    """Select and cast the declared columns of a stored table, in order (plus the
    ``_touched`` flag of a merge, which is counted and dropped on write, and ``set_aside``)."""
    schema = STORED_TABLES[name]
    missing = [f.name for f in schema.fields if f.name not in df.columns]
    if missing:
        raise ValueError(f"{name}: missing columns {missing}")
    cols = [F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    cols += [F.col(c) for c in (TOUCHED, ASIDE) if c in df.columns]
    return df.select(*cols)


def check_required(df: DataFrame, name: str) -> DataFrame:
    """Fail the write (at run time, before any file is committed) when a required
    column holds NULL. The check rides along the write instead of a second scan."""
    cols = REQUIRED.get(name, [])
    if not cols:
        return df
    bad = F.lit(False)
    for c in cols:
        bad = bad | F.col(c).isNull()
    message = F.lit(f"{name}: NULL in a required column ({', '.join(cols)})")
    return df.where(F.when(bad, F.raise_error(message)).otherwise(F.lit(True)))


def _layout(df: DataFrame, name: str) -> tuple[DataFrame, list[str]]:
    """Year folders; inside them, files hold (year, symbol) series sorted by date.

    A rebalance by (year, symbol) needs no sampling pass over the input (which
    would compute the whole upstream plan twice, as range partitioning does);
    adaptive execution merges small partitions and splits a skewed one, so a
    symbol-year stored many times is written by several tasks.
    """
    if name not in _YEAR_PARTITIONED:
        return df, []
    laid = (df.withColumn(YEAR, F.year("date"))
            .hint("rebalance", YEAR, "symbol")
            .sortWithinPartitions(YEAR, "symbol", "date"))
    return laid, [YEAR]


def _subfolders(spark: SparkSession, folder: str) -> list[str]:
    fs, p = _fs(spark, folder)
    return sorted(d.getPath().getName() for d in fs.listStatus(p) if d.isDirectory())


def _write(df: DataFrame, path: str, name: str) -> tuple[list[dict], int | None]:
    """Write rows to a new folder of a table. Returns the folders that hold them, by year, and
    the number of ``_touched`` rows when the frame carries that flag. The count is observed
    after the layout shuffle, so that no row is counted twice."""
    spark = df.sparkSession
    laid, part_cols = _layout(df, name)
    obs = None
    if TOUCHED in laid.columns:
        obs = Observation(f"touched-{uuid.uuid4().hex[:8]}")
        laid = laid.observe(obs, F.count(F.when(F.col(TOUCHED), 1)).alias("n")).drop(TOUCHED)
    folder = f"{path}/data-{uuid.uuid4().hex[:12]}"
    if part_cols:
        part_cols += [ASIDE] if ASIDE in laid.columns else []
        laid.write.partitionBy(*part_cols).parquet(folder)
        folders = [{"path": f"{folder}/{year}", "year": int(year.partition("=")[2])} for year in _subfolders(spark, folder)]
        if ASIDE in part_cols:
            folders = [{"path": f"{f['path']}/{kind}", "year": f["year"], ASIDE: kind.endswith("=true")}
                       for f in folders for kind in _subfolders(spark, f["path"])]
    else:
        laid.write.parquet(f"{folder}/all")
        folders = [{"path": f"{folder}/all", "year": None}]
    return folders, int(obs.get["n"]) if obs is not None else None


def write_table(df: DataFrame, root: str, name: str, mode: str = "append") -> None:
    """Append to (or create) a stored table after checking its schema and required
    columns. Use ``replace_table`` to rewrite a table."""
    if mode not in ("append", "ignore", "error", "errorifexists"):
        raise ValueError("use replace_table to overwrite a stored table")
    spark, path = df.sparkSession, table_path(root, name)
    version, folders = _version(spark, path)
    if version >= 0 and mode != "append":
        if mode == "ignore":
            return
        raise FileExistsError(path)
    if version == 0:
        raise ValueError(f"{path} belongs to another system")
    added, _ = _write(check_required(conform(df, name), name), path, name)
    _commit(spark, path, max(version, 0), folders + added)


def replace_table(df: DataFrame, root: str, name: str) -> int | None:
    """Make ``df`` the content of a table, which it may read. Returns the count of
    ``_touched`` rows when ``df`` carries that flag."""
    return change_years(df.sparkSession, root, name, None, lambda old: df)


def change_years(spark: SparkSession, root: str, name: str, years: Iterable[int] | None,
                 change: Callable[[DataFrame], DataFrame]) -> int | None:
    """Replace the rows of some years (all when null) by what ``change`` makes of them.

    Folders of other years stay as they are. A folder that may hold any year, as another system
    writes it, is always given to ``change`` whole. Returns the count of ``_touched`` rows when
    the new rows carry that flag. Rows with a true ``set_aside`` leave the table; ``read_table`` can
    read them apart.
    """
    path = table_path(root, name)
    version, folders = _version(spark, path)
    if version == 0:
        raise ValueError(f"{path} belongs to another system")
    years = None if years is None else set(years)
    hit = [f for f in folders if not f.get(ASIDE) and (years is None or f["year"] is None or f["year"] in years)]
    new = check_required(conform(change(_read_folders(spark, path, name, hit)), name), name)
    added, touched = _write(new, path, name)
    _commit(spark, path, max(version, 0), [f for f in folders if f not in hit] + added)
    return touched


def share_table(spark: SparkSession, source_root: str, root: str, name: str) -> None:
    """Begin a table in ``root`` with the rows that it has in ``source_root``, without copying
    them: the new table lists the source's files until it changes them."""
    version, folders = _version(spark, table_path(source_root, name))
    if version < 0:
        raise FileNotFoundError(table_path(source_root, name))
    if exists(spark, root, name):
        raise FileExistsError(table_path(root, name))
    _commit(spark, table_path(root, name), 0, folders)


def append_new(df: DataFrame, root: str, name: str, key: list[str], since=None) -> None:
    """Append the rows of ``df`` whose key isn't stored yet, so that a rerun adds nothing. ``since``
    is the earliest date among them, if known; older years are then left unread."""
    stored = read_table(df.sparkSession, root, name, since)
    write_table(df.join(stored.select(*key).distinct(), key, "left_anti"), root, name)


def create_tables(spark: SparkSession, root: str) -> None:
    """Create the stored tables as empty tables where absent; existing tables are left
    untouched."""
    for name in STORED_TABLES:
        if not exists(spark, root, name):
            _commit(spark, table_path(root, name), 0, [])


def typed_empty(spark: SparkSession, schema: T.StructType) -> DataFrame:
    return spark.createDataFrame([], schema)
