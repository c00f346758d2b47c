"""Real files below a folder: a listing of all of them, the numbered lines of text files, the layouts of Parquet files."""

from __future__ import annotations

import re
from collections import Counter
from concurrent.futures import ThreadPoolExecutor

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedcheck.functions.joins import checked_broadcast
from feedcheck.session import new_work_dir
from feedcheck.sources.sinks import materialize

#: Blocks of text files, of 128 MB each, whose line numbers are broadcast as 16 bytes a block.
MAX_BLOCKS = 2_000_000
#: Files whose columns are looked up at the same time.
LOOKUPS = 16
#: Largest Parquet file that a task reads to compare its columns, and the bytes at its end that tell them.
SMALL_FILE, FOOTER_BYTES = 32 * 1024 * 1024, 16 * 1024
PARQUET_NAMES = "*.[pP][aA][rR][qQ][uU][eE][tT]"


def _address(path) -> str:
    """A file's address, encoded as Spark reports it in ``_metadata.file_path``."""
    return re.sub("^([^:/]+):///", r"\1:/", path.toUri().toString())


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), path


def list_folder(spark: SparkSession, folder: str, prefix: str) -> DataFrame:
    """``path, file, size_bytes, modified_at`` of every file below ``folder``, empty and hidden ones included.

    ``path`` is the file's place below the folder behind ``prefix``, such as ``s3://bucket/``; ``file`` is
    its full address as Spark reports it. Spark's own readers would leave out empty and hidden files.
    """
    fs, path = _file_system(spark, folder)
    path = fs.makeQualified(path)
    start, found = len(path.toString().rstrip("/")) + 1, []
    folders = [path] if fs.exists(path) else []
    while folders:
        # Listing a whole tree at once also asks for each file's permissions, which is slow on local disks.
        for status in fs.listStatus(folders.pop()):
            full = status.getPath()
            if status.isDirectory():
                folders.append(full)
            else:
                found.append((prefix + full.toString()[start:], _address(full), status.getLen(),
                              status.getModificationTime() / 1000))
    schema = "path string, file string, size_bytes long, modified_at double"
    return materialize(spark.createDataFrame(found, schema).withColumn("modified_at", F.timestamp_seconds("modified_at")))


def with_readable_names(files: DataFrame) -> DataFrame:
    """``files`` with copies in place of those that Spark's readers skip or misread because of their name.

    Names that start with ``_`` or ``.`` are skipped, and only those that end in ``.gz`` in lower case are
    decompressed. Such files are rare; each is copied as a stream.
    """
    spark = files.sparkSession
    name = F.element_at(F.split("file", "/"), -1)
    odd = files.where(name.rlike(r"^[_.]") | (name.rlike(r"(?i)\.gz\z") & ~name.endswith(".gz"))).select("path", "file").collect()
    if not odd:
        return files
    work, copies = new_work_dir(spark, "renamed_files"), []
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    for i, row in enumerate(odd):
        source = jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(row["file"]))
        fs, target = _file_system(spark, f"{work}/{i}{re.sub(r'(?i)[.]gz$', '.gz', source.getName())}")
        jvm.org.apache.hadoop.fs.FileUtil.copy(source.getFileSystem(conf), source, fs, target, False, conf)
        copies.append((row["path"], _address(fs.makeQualified(target))))
    renamed = spark.createDataFrame(copies, "path string, _copy string")
    return files.join(renamed, "path", "left").withColumn("file", F.coalesce("_copy", "file")).drop("_copy")


def _reader_path(spark: SparkSession, address: str) -> str:
    """The path to give to Spark's readers for a file's address: decoded, with wildcards escaped."""
    jvm = spark.sparkContext._jvm
    return re.sub(r"([\\{}\[\]*?])", r"\\\1", jvm.org.apache.hadoop.fs.Path(jvm.java.net.URI(address)).toString())


def numbered_lines(files: DataFrame, names: str = "*") -> DataFrame:
    """``path, line_no, line`` of text files given as ``path, file``; only a line feed ends a line.

    All of the files' names match the wildcard ``names``; others beside them that don't are never opened.
    Large files are read in blocks by many tasks. Each block's lines are counted, and a line's number is
    its place in the block plus the lines of all earlier blocks. The lines are written once, so that both
    steps see the same blocks and later ones don't parse text again.
    """
    spark = files.sparkSession
    folders = [r[0] for r in files.select(F.regexp_replace("file", "/[^/]*$", "")).distinct().collect()]
    if not folders:
        return spark.createDataFrame([], "path string, line_no long, line string")
    text = spark.read.options(lineSep="\n", pathGlobFilter=names).text([_reader_path(spark, x) for x in folders])
    rows = text.select(F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("start"),
                       F.monotonically_increasing_id().alias("at"), F.col("value").alias("line"))
    rows = rows.join(checked_broadcast(files.select("file", "path")), "file")
    rows = materialize(rows.select("path", "start", F.xxhash64("path", "start").alias("block"), "at", "line"))
    blocks = rows.groupBy("path", "start", "block").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    earlier = Window.partitionBy("path").orderBy("start").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.select("block", (F.coalesce(F.sum("n").over(earlier), F.lit(0)) + 1 - F.col("first")).alias("shift"))
    return rows.join(checked_broadcast(materialize(blocks), MAX_BLOCKS), "block").select(
        "path", (F.col("at") + F.col("shift")).alias("line_no"), "line")


def parquet_layouts(files: DataFrame) -> list[tuple[StructType, list[tuple[str, str]]]]:
    """Parquet files, given as ``path, file``, by their columns' names, types and order.

    Files read together would take the columns of one of them. Unreadable files are left out. Tasks compare
    the ends of files up to ``SMALL_FILE``; Spark looks up the columns of one file of each kind and of larger ones.
    """
    spark = files.sparkSession

    def layout(file: str) -> StructType | None:
        try:
            return spark.read.option("ignoreCorruptFiles", True).parquet(_reader_path(spark, file)).schema
        except AnalysisException:
            return None

    @F.arrow_udf("string")
    def declared(tails: pa.Array) -> pa.Array:
        """The columns that the ends of Parquet files declare; null for an end that can't be read by itself."""
        found = []
        for tail in tails.to_pylist():
            try:
                end = pq.read_metadata(pa.BufferReader(tail))
                own = (end.metadata or {}).get(b"org.apache.spark.sql.parquet.row.metadata", b"")
                found.append(str(end.schema).partition("\n")[2] + own.decode())
            except (pa.ArrowException, OSError):
                found.append(None)
        return pa.array(found, pa.string())

    rows = files.select("path", "file").orderBy("path").collect()
    if not rows:
        return []
    folders = sorted({r["file"].rpartition("/")[0] for r in rows})
    small = spark.read.format("binaryFile").option("pathGlobFilter", PARQUET_NAMES).load([_reader_path(spark, x) for x in folders])
    small = small.where(F.col("length") <= SMALL_FILE).select(
        F.col("_metadata.file_path").alias("file"), F.substring("content", -FOOTER_BYTES, FOOTER_BYTES).alias("tail"))
    told = small.join(checked_broadcast(files.select("file")), "file", "left_semi").select(
        "file", declared("tail").alias("kind"))
    kinds = {r["file"]: r["kind"] for r in told.where("kind is not null").collect()}
    # A file without a kind stands for itself.
    first = {kinds.get(r["file"], r["file"]): r["file"] for r in reversed(rows)}
    with ThreadPoolExecutor(LOOKUPS) as pool:
        schemas = dict(zip(first, pool.map(layout, first.values())))
    groups: dict[str, tuple[StructType, list[tuple[str, str]]]] = {}
    for row in rows:
        schema = schemas[kinds.get(row["file"], row["file"])]
        if schema is not None:
            groups.setdefault(schema.json(), (schema, []))[1].append((row["path"], row["file"]))
    return sorted(groups.values(), key=lambda group: -len(group[1]))


def _whole_folders(listed: DataFrame, files: list[str]) -> set[str]:
    """Folders, none below them, whose filled Parquet files are all among ``files``."""
    folder = F.regexp_replace("file", "/[^/]*$", "")
    filled = F.col("file").rlike(r"(?i)/[^/_.][^/]*\.parquet$") & (F.col("size_bytes") > 0)
    counts = {r["folder"]: r["n"] for r in listed.groupBy(folder.alias("folder")).agg(F.count_if(filled).alias("n")).collect()}
    above = {x[:i] for x in counts for i, c in enumerate(x) if c == "/"}
    own = Counter(x.rpartition("/")[0] for x in files)
    return {x for x, n in own.items() if counts.get(x) == n and x not in above}


def read_layout(spark: SparkSession, schema: StructType, files: list[tuple[str, str]], source: str, listed: DataFrame) -> DataFrame:
    """The rows of Parquet files of one layout, each with its file's listed path as column ``source``.

    ``listed`` has all files, as ``list_folder`` gives them: a folder without others is read as one path.
    """
    names = spark.createDataFrame(files, f"`{source}` string, _file string")
    whole = _whole_folders(listed, [x for _, x in files])
    paths = [*sorted(whole), *(x for _, x in files if x.rpartition("/")[0] not in whole)]
    rows = spark.read.schema(schema).option("pathGlobFilter", PARQUET_NAMES).parquet(*[_reader_path(spark, x) for x in paths])
    rows = rows.select("*", F.col("_metadata.file_path").alias("_file"))
    return rows.join(checked_broadcast(names), "_file").drop("_file")
