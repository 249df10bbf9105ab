"""Small Hadoop file-system helpers: listing version folders and removing a job's own output."""

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p)


def make_dirs(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.mkdirs(p)


def is_dir(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


COMMIT_MARKER = "_COMMITTED"


def mark_committed(spark: SparkSession, folder: str) -> None:
    """Record that a folder was written completely (independent of the output committer)."""
    fs, p = _fs(spark, folder)
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(p, COMMIT_MARKER)
    fs.create(marker, True).close()


def committed_versions(spark: SparkSession, root: str, prefix: str) -> list[int]:
    """Numbers N of sub-folders `<prefix>=N` under `root` that hold the commit marker."""
    fs, p = _fs(spark, root)
    if not fs.exists(p):
        return []
    out = []
    for status in fs.listStatus(p):
        name = status.getPath().getName()
        if status.isDirectory() and name.startswith(prefix + "="):
            marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(status.getPath(), COMMIT_MARKER)
            if fs.exists(marker):
                out.append(int(name.split("=", 1)[1]))
    return sorted(out)


def remove_own(spark: SparkSession, path: str) -> None:
    """Delete a folder this job wrote earlier in the same run."""
    fs, p = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def names(spark: SparkSession, folder: str) -> list[str]:
    """Names of what lies directly in `folder`; none if it does not exist."""
    fs, p = _fs(spark, folder)
    return [x.getPath().getName() for x in fs.listStatus(p)] if fs.exists(p) else []


def create_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a new small file; fails if it exists."""
    fs, p = _fs(spark, path)
    out = fs.create(p, False)
    out.write(bytearray(text.encode()))
    out.close()


def read_text(spark: SparkSession, path: str) -> str:
    fs, p = _fs(spark, path)
    source = fs.open(p)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(source, "UTF-8")
    finally:
        source.close()


def data_files(spark: SparkSession, folder: str) -> list[tuple[str, int]]:
    """Path and size of every file below `folder`, markers and hidden files aside."""
    fs, p = _fs(spark, folder)
    found = []
    if fs.exists(p):
        listed = fs.listFiles(p, True)
        while listed.hasNext():
            status = listed.next()
            if status.getPath().getName()[0] not in "._":
                found.append((status.getPath().toString(), status.getLen()))
    return found


def input_bytes(df: DataFrame) -> int:
    """Size of the files that `df` reads; 0 if it reads none."""
    return sum(size for path in df.inputFiles() for _, size in data_files(df.sparkSession, unquote(path)))
